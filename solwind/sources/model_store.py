"""Fitted models as tables: the scaler, the isolation forest (with feature
names, site codes, contamination and threshold) and the forecaster weights.

Each model is written as Parquet and read back by a loader that returns a
usable model.  Every model is small and bounded by its parameters (columns,
trees x nodes, weights), so loading one to the driver is safe.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solwind.operators import lstm
from solwind.operators.iforest import Forest


@dataclass
class StoredDetector:
    forest: Forest
    threshold: float | None
    contamination: float
    codes: DataFrame          # location_id, location_code


@dataclass
class StoredForecaster:
    params: dict
    scaler: dict              # column: (mean, scale)
    codes: DataFrame          # location_id, location_code


def save_scaler(scaler: DataFrame, path: str) -> None:
    scaler.select("column", "mean", "scale").write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> dict:
    return {r["column"]: (r["mean"], r["scale"]) for r in spark.read.parquet(path).collect()}


def save_detector(spark: SparkSession, forest: Forest, threshold: float | None, contamination: float,
                  codes: DataFrame, path: str) -> None:
    forest.nodes.write.mode("overwrite").parquet(os.path.join(path, "nodes"))
    codes.select("location_id", "location_code").write.mode("overwrite").parquet(os.path.join(path, "site_codes"))
    meta = spark.createDataFrame(
        [(list(forest.feature_names), forest.sample_size, forest.n_features, threshold, contamination)],
        "feature_names array<string>, sample_size int, n_features int, threshold double, contamination double")
    meta.write.mode("overwrite").parquet(os.path.join(path, "meta"))


def load_detector(spark: SparkSession, path: str) -> StoredDetector:
    meta = spark.read.parquet(os.path.join(path, "meta")).first()
    nodes = spark.read.parquet(os.path.join(path, "nodes"))
    forest = Forest(nodes=nodes, sample_size=meta["sample_size"], n_features=meta["n_features"],
                    feature_names=list(meta["feature_names"]))
    codes = spark.read.parquet(os.path.join(path, "site_codes"))
    return StoredDetector(forest, meta["threshold"], meta["contamination"], codes)


def save_weights(spark: SparkSession, params: dict, path: str) -> None:
    lstm.weights_frame(spark, params).write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str) -> dict:
    return lstm.params_from_frame(spark.read.parquet(path))


def save_forecaster(spark: SparkSession, params: dict, scaler: DataFrame, codes: DataFrame, path: str) -> None:
    """Everything that serving a forecast needs: weights, scaler and site codes."""
    save_weights(spark, params, os.path.join(path, "weights"))
    save_scaler(scaler, os.path.join(path, "scaler"))
    codes.select("location_id", "location_code").write.mode("overwrite").parquet(os.path.join(path, "site_codes"))


def load_forecaster(spark: SparkSession, path: str) -> StoredForecaster:
    return StoredForecaster(load_weights(spark, os.path.join(path, "weights")), load_scaler(spark, os.path.join(path, "scaler")),
                            spark.read.parquet(os.path.join(path, "site_codes")))


def save_day_ahead(spark: SparkSession, weights: np.ndarray, scaler: DataFrame, path: str) -> None:
    """The weights of the day-ahead models, one row for each hour ahead, and the scaler."""
    rows = [(h, w.tolist()) for h, w in enumerate(weights, 1)]
    spark.createDataFrame(rows, "horizon_h int, weights array<array<double>>").write.mode("overwrite").parquet(os.path.join(path, "weights"))
    save_scaler(scaler, os.path.join(path, "scaler"))


def load_day_ahead(spark: SparkSession, path: str) -> tuple[np.ndarray, dict]:
    rows = spark.read.parquet(os.path.join(path, "weights")).orderBy("horizon_h").collect()
    return np.array([r["weights"] for r in rows]), load_scaler(spark, os.path.join(path, "scaler"))


def stored_items(spark: SparkSession, scaler_path: str, detector_path: str, weights_path: str) -> DataFrame:
    """Everything stored, one row per item: kind, name, n_values, values."""
    def item(kind, name, values):
        return F.struct(F.lit(kind).alias("kind"), name.alias("name"), values.alias("values"))

    scaler = spark.read.parquet(scaler_path).select(
        item("scaler", F.col("column"), F.array(F.col("mean"), F.col("scale")).cast("array<double>")).alias("i"))
    nodes = spark.read.parquet(os.path.join(detector_path, "nodes")).select(item(
        "forest", F.concat_ws(":", F.col("tree_id").cast("string"), F.col("node_id").cast("string")),
        F.array(*[F.col(c).cast("double") for c in ("feature", "cut", "left_id", "right_id", "n_rows", "depth")])
    ).alias("i"))
    codes = spark.read.parquet(os.path.join(detector_path, "site_codes")).select(item(
        "forest", F.concat(F.lit("site_code:"), F.col("location_id")),
        F.array(F.col("location_code").cast("double"))).alias("i"))
    meta = spark.read.parquet(os.path.join(detector_path, "meta"))
    settings = meta.select(F.explode(F.array(
        item("forest", F.lit("threshold"), F.array(F.col("threshold"))),
        item("forest", F.lit("contamination"), F.array(F.col("contamination"))),
        item("forest", F.lit("sample_size"), F.array(F.col("sample_size").cast("double"))),
    )).alias("i"))
    names = meta.select(F.posexplode("feature_names").alias("pos", "feature")).select(item(
        "forest", F.concat(F.lit("feature:"), F.col("feature")), F.array(F.col("pos").cast("double"))).alias("i"))
    weights = spark.read.parquet(weights_path).select(item(
        "lstm", F.col("name"), F.col("data").cast("array<double>")).alias("i"))
    out = scaler
    for part in (nodes, codes, settings, names, weights):
        out = out.unionByName(part)
    return out.select("i.kind", "i.name", F.size("i.values").cast("int").alias("n_values"), "i.values")
