"""Standardisation with statistics fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solwind.schema import SCALED_COLUMNS


def scaler_fit(df: DataFrame, columns=SCALED_COLUMNS, split_col: str = "split",
               train_label: str = "train") -> DataFrame:
    """One row per column: mean and population std over train rows;
    ``scale`` is the std, or 1 when it is 0 (or undefined).

    One aggregate pass; the result is a small table (one row per column).
    """
    train = df.filter(F.col(split_col) == train_label)
    stats = train.agg(*[
        expr
        for c in columns
        for expr in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                     F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))
    ])
    stack = ", ".join(f"'{c}', `m_{c}`, `s_{c}`" for c in columns)
    long = stats.selectExpr(f"stack({len(columns)}, {stack}) as (column, mean, std)")
    return long.select(
        "column",
        F.col("mean").cast("double").alias("mean"),
        F.when(F.col("std").isNull() | (F.col("std") == 0.0), F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def collect_scaler(scaler: DataFrame) -> dict:
    """The fitted statistics as {column: (mean, scale)}; one row per column."""
    return {r["column"]: (r["mean"], r["scale"]) for r in scaler.collect()}


def scaler_frame(spark: SparkSession, params: dict) -> DataFrame:
    rows = [(c, float(m) if m is not None else None, float(s)) for c, (m, s) in params.items()]
    return spark.createDataFrame(rows, "column string, mean double, scale double")


def standard_scale(df: DataFrame, params: dict) -> DataFrame:
    """Replace each fitted column by ``(x - mean) / scale`` as a double;
    null stays null; other columns unchanged."""
    return df.withColumns({
        c: ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) if m is not None
        else F.lit(None).cast("double")
        for c, (m, s) in params.items()
    })
