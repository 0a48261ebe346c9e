"""Reports: the exploratory tables from one read of the readings, and the
summary, detector and forecast reports as nested JSON documents."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solwind.functions.expressions import date_range_label, is_on_the_hour, target_label
from solwind.operators import profile as pf
from solwind.schema import CLEAN_READINGS_COLUMNS
from solwind.session import cut_lineage
from solwind.sources.ingest import latest_per_key, normalise_readings


def readings_for_report(raw: DataFrame) -> DataFrame:
    """The readings as the report sees them without a site table: ids
    normalised, NaN as null, on-the-hour rows, latest delivery per key."""
    norm = normalise_readings(raw).filter(is_on_the_hour("timestamp"))
    return latest_per_key(norm.select(*CLEAN_READINGS_COLUMNS), CLEAN_READINGS_COLUMNS)


def eda_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """Every descriptive table of the report over one saved copy of the
    readings (so the raw file is read once)."""
    saved = cut_lineage(clean)
    t0 = saved.agg(F.min("timestamp")).first()[0]
    return {
        "load_profile": pf.load_profile(saved),
        "summary_stats": pf.summary_stats(saved),
        "leading_period": pf.leading_period(saved, t0),
        "seasonal_profile": pf.seasonal_profile(saved),
        "density_histogram": pf.target_histograms(saved),
        "correlation_matrix": pf.correlation_matrix(saved),
        "anomaly_type_counts": pf.anomaly_type_counts(saved),
        "monthly_anomaly_counts": pf.monthly_anomaly_counts(saved),
        "monthly_energy": pf.monthly_energy(saved),
        "site_summary": pf.site_summary(saved),
    }


def as_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """All tables in one long frame: (table, row) with each row as JSON."""
    out = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, name))


def summary_document(summary: DataFrame) -> dict:
    """The summary report: table-wide values once, statistics per target
    (three rows, so the driver holds three rows)."""
    rows = summary.withColumn("_range", date_range_label("start_date", "end_date")) \
        .withColumn("_label", target_label("target")).collect()
    if not rows:
        return {}
    first = rows[0]
    return {
        "total_rows": first["total_rows"],
        "date_range": first["_range"],
        "anomaly_count": first["anomaly_count"],
        "anomaly_pct": first["anomaly_pct"],
        "anomaly_types": dict(first["type_counts"] or {}),
        "targets": {r["_label"]: {k: r[k] for k in ("mean", "std", "min", "max", "median")} for r in rows},
    }


def report_documents(spark: SparkSession, reports: dict[str, dict]) -> DataFrame:
    """(report, document) rows; the document is the nested JSON text."""
    return spark.createDataFrame([(k, json.dumps(v, sort_keys=True, default=str)) for k, v in reports.items()],
                                 "report string, document string")


def write_reports(docs: DataFrame, folder: str) -> None:
    """One JSON file per report (each a single small document)."""
    for r in docs.collect():
        docs.sparkSession.createDataFrame([(r["document"],)], "value string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(folder, r["report"]))
