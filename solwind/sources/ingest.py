"""Ingest of the raw telemetry feed into the clean readings table.

The raw feed arrives dirty: ids with stray case or white space, ids of
unknown sites, timestamps a little past the hour, exact repeats, and later
re-sends of a key with corrected values.  The clean table holds one row per
(site, hour): the delivery with the latest ``received_at``.  Rows that cannot
be placed (unknown site, off-hour timestamp) go to a quarantine table with a
reason instead of being silently dropped.

Layout: the de-duplication is a top-1 per (location_id, timestamp) that
Spark applies partially before the shuffle, so repeated deliveries collapse
map-side and no key or site concentrates in one task; unused columns are
pruned down to the scan.  Per-site windows then shuffle the clean rows
by ``location_id``; a site is bounded by the hours in the time span, so a
large plant with many sites does not skew them.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import is_on_the_hour, nan_to_null, normalise_location
from solwind.functions.sizing import broadcast_if_small
from solwind.schema import CLEAN_READINGS_COLUMNS, RAW_READINGS_SCHEMA, READING_COLUMNS
from solwind.sources.tables import read_table, write_clean_table

REASON_UNKNOWN_SITE = "unknown site"
REASON_OFF_HOUR = "off-hour timestamp"

_DOUBLE_COLUMNS = [f.name for f in RAW_READINGS_SCHEMA.fields if f.dataType.typeName() == "double"]


def normalise_readings(raw: DataFrame) -> DataFrame:
    """Trim and upper-case ``location_id``; NaN in any double becomes null."""
    cols = []
    for name in raw.columns:
        if name == "location_id":
            cols.append(normalise_location(name).alias(name))
        elif name in _DOUBLE_COLUMNS:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def known_site_ids(sites: DataFrame) -> DataFrame:
    """Normalised ids of the site table, with a marker column, ready to join."""
    return sites.select(normalise_location("location_id").alias("location_id")).distinct() \
        .withColumn("_known_site", F.lit(True))


def classify_readings(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Normalised readings with ``_reject_reason``: null for usable rows.

    The site table is small and its size is checked before it is broadcast,
    so this step does not shuffle the feed.
    """
    norm = normalise_readings(raw)
    known = broadcast_if_small(known_site_ids(sites))
    joined = norm.join(known, "location_id", "left")
    reason = (
        F.when(F.col("_known_site").isNull(), F.lit(REASON_UNKNOWN_SITE))
        .when(~is_on_the_hour("timestamp"), F.lit(REASON_OFF_HOUR))
    )
    return joined.withColumn("_reject_reason", reason).drop("_known_site")


def latest_per_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (location_id, timestamp): the one with the latest
    ``received_at``.

    A ``row_number() == 1`` filter over the key ordered by ``received_at``
    descending.  Spark plans it with a partial group limit before the
    shuffle, so repeated deliveries of a key collapse map-side, and the
    shuffle on both key columns spreads a large site over many tasks.  As
    a window, it lets Catalyst prune the columns a query does not use down
    to the Parquet scan.  Rows equal in key and ``received_at`` are
    identical copies, so whichever survives is the same row.
    """
    w = Window.partitionBy("location_id", "timestamp").orderBy(F.col("received_at").desc())
    return df.select(*columns).withColumn("_rn", F.row_number().over(w)) \
        .filter(F.col("_rn") == 1).drop("_rn")


def clean_readings(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """The clean readings table: 13 reading columns plus ``received_at``,
    unique on (location_id, timestamp), hash-partitioned by ``location_id``.
    Null measures stay null; no value is repaired."""
    usable = classify_readings(raw, sites).filter(F.col("_reject_reason").isNull())
    return latest_per_key(usable.select(*CLEAN_READINGS_COLUMNS), CLEAN_READINGS_COLUMNS)


def quarantined_readings(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows that cannot be placed, each with its reason."""
    return classify_readings(raw, sites).filter(F.col("_reject_reason").isNotNull()) \
        .withColumnRenamed("_reject_reason", "reason")


def ingest_counts(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """One row of counts: read, kept, quarantined (by reason) and superseded.

    ``superseded`` counts usable rows that lost to a later delivery of their
    key or were exact repeats, so read = kept + quarantined + superseded.
    """
    classified = classify_readings(raw, sites)
    totals = classified.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_reject_reason") == REASON_UNKNOWN_SITE).alias("quarantined_unknown_site"),
        F.count_if(F.col("_reject_reason") == REASON_OFF_HOUR).alias("quarantined_off_hour"),
        F.count_if(F.col("_reject_reason").isNull()).alias("_usable"),
    )
    kept = clean_readings(raw, sites).agg(F.count(F.lit(1)).alias("rows_kept"))
    return totals.crossJoin(kept).select(
        "rows_read",
        "rows_kept",
        (F.col("quarantined_unknown_site") + F.col("quarantined_off_hour")).alias("rows_quarantined"),
        "quarantined_unknown_site",
        "quarantined_off_hour",
        (F.col("_usable") - F.col("rows_kept")).alias("rows_superseded"),
    )


def stored_counts(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> dict:
    """The ingest counts from the written tables: Parquet row counts come
    from file footers, and the quarantine is grouped by reason, so no pass
    over the raw feed is repeated."""
    read = raw.count()
    kept = spark.read.parquet(clean_path).count()
    by_reason = {r["reason"]: r["n"] for r in
                 spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    unknown = int(by_reason.get(REASON_UNKNOWN_SITE, 0))
    off_hour = int(by_reason.get(REASON_OFF_HOUR, 0))
    return {"rows_read": read, "rows_kept": kept, "rows_quarantined": unknown + off_hour,
            "quarantined_unknown_site": unknown, "quarantined_off_hour": off_hour,
            "rows_superseded": read - kept - unknown - off_hour}


@dataclass
class IngestResult:
    clean_path: str
    quarantine_path: str
    counts: dict


def run_ingest(spark: SparkSession, source_dir: str, output_dir: str) -> IngestResult:
    """Full load: read ``readings`` and ``sites`` from ``source_dir``, write the
    clean table (partitioned by month), the quarantine and a counts JSON under
    ``output_dir``.

    Re-running on the same input rewrites the same tables.
    """
    raw = read_table(spark, source_dir, "readings")
    sites = read_table(spark, source_dir, "sites")
    clean_path = os.path.join(output_dir, "clean_readings")
    quarantine_path = os.path.join(output_dir, "quarantine")
    write_clean_table(clean_readings(raw, sites), clean_path)
    quarantined_readings(raw, sites).write.mode("overwrite").parquet(quarantine_path)
    counts = stored_counts(spark, raw, clean_path, quarantine_path)
    # One small row of counts.
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(
        os.path.join(output_dir, "ingest_counts"))
    return IngestResult(clean_path, quarantine_path, counts)


def read_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean readings of a folder of raw tables, built lazily."""
    return clean_readings(read_table(spark, source_dir, "readings"),
                          read_table(spark, source_dir, "sites"))


def reading_columns_only(df: DataFrame) -> DataFrame:
    return df.select(*READING_COLUMNS)


def counts_as_json(counts: dict) -> str:
    return json.dumps(counts, sort_keys=True)


# Reference SQL (DuckDB dialect, raw tables as views named after them) for
# the raw feed as scanned: ids normalised, NaN as null, every row kept.
SCAN_READINGS_BODY = """SELECT "timestamp", upper(trim(location_id)) AS location_id, plant_id,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, solar_capacity_kw, wind_capacity_kw,
  CASE WHEN isnan(ghi_w_m2) THEN NULL ELSE ghi_w_m2 END AS ghi_w_m2,
  CASE WHEN isnan(ambient_temp_c) THEN NULL ELSE ambient_temp_c END AS ambient_temp_c,
  CASE WHEN isnan(wind_speed_m_s) THEN NULL ELSE wind_speed_m_s END AS wind_speed_m_s,
  CASE WHEN isnan(solar_power_kw) THEN NULL ELSE solar_power_kw END AS solar_power_kw,
  CASE WHEN isnan(wind_power_kw) THEN NULL ELSE wind_power_kw END AS wind_power_kw,
  CASE WHEN isnan(total_power_kw) THEN NULL ELSE total_power_kw END AS total_power_kw,
  anomaly, anomaly_type, received_at FROM readings"""

# Reference SQL for the clean readings table, as a common table expression named ``clean``.
CLEAN_READINGS_CTE = """
clean AS (
  SELECT "timestamp", location_id, latitude, solar_capacity_kw, wind_capacity_kw, ghi_w_m2,
         ambient_temp_c, wind_speed_m_s, solar_power_kw, wind_power_kw, total_power_kw,
         anomaly, anomaly_type, received_at
  FROM (
    SELECT n.*, row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY received_at DESC) AS rn
    FROM (
      SELECT "timestamp", upper(trim(location_id)) AS location_id,
             CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
             solar_capacity_kw, wind_capacity_kw,
             CASE WHEN isnan(ghi_w_m2) THEN NULL ELSE ghi_w_m2 END AS ghi_w_m2,
             CASE WHEN isnan(ambient_temp_c) THEN NULL ELSE ambient_temp_c END AS ambient_temp_c,
             CASE WHEN isnan(wind_speed_m_s) THEN NULL ELSE wind_speed_m_s END AS wind_speed_m_s,
             CASE WHEN isnan(solar_power_kw) THEN NULL ELSE solar_power_kw END AS solar_power_kw,
             CASE WHEN isnan(wind_power_kw) THEN NULL ELSE wind_power_kw END AS wind_power_kw,
             CASE WHEN isnan(total_power_kw) THEN NULL ELSE total_power_kw END AS total_power_kw,
             anomaly, anomaly_type, received_at
      FROM readings
    ) n
    WHERE location_id IN (SELECT upper(trim(location_id)) FROM sites)
      AND date_trunc('hour', "timestamp") = "timestamp"
  ) ranked
  WHERE rn = 1
)
"""

CLEAN_READINGS_SQL = "WITH " + CLEAN_READINGS_CTE + " SELECT * FROM clean"


def with_clean(body: str, *ctes: str) -> str:
    """Prefix a reference query with the clean-readings expression."""
    extra = "".join(", " + c for c in ctes)
    return "WITH " + CLEAN_READINGS_CTE + extra + " " + body
