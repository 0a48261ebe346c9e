"""Quarantined readings brought back where their site and hour are beyond doubt.

A reading of an unknown site belongs to the only site with its latitude and
both capacities, and an off-hour reading to the hour it falls in.  A repaired
reading never replaces one that the clean table has.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import normalise_location
from solwind.functions.sizing import broadcast_if_small
from solwind.schema import CLEAN_READINGS_COLUMNS, KEYS
from solwind.sources.ingest import classify_readings
from solwind.sources.tables import DELETED_COLUMN, PARTITION_COLUMN, partition_value, read_table

_LIKENESS = ["latitude", "solar_capacity_kw", "wind_capacity_kw"]


def repair_quarantined(raw: DataFrame, sites: DataFrame, clean: DataFrame) -> DataFrame:
    """The distinct readings that ingest quarantines, with repaired keys.

    Added: ``sent_location_id`` and ``sent_timestamp`` as delivered, and ``reason``,
    null for recovered rows.  Others stay, because no single site is like
    theirs ('unknown site'), ``clean`` holds the hour ('hour already reported'), a
    later delivery has the same key ('superseded'), or its latest deliveries
    differ ('deliveries differ').  Exact copies count once.
    """
    sent = F.struct(*raw.columns)
    rows = classify_readings(raw.withColumn("_sent", sent), sites).filter(F.col("_reject_reason").isNotNull()).dropDuplicates(["_sent"])
    alone = sites.groupBy(*_LIKENESS).agg(F.min(normalise_location("location_id")).alias("_site"),
                                          F.count_distinct(normalise_location("location_id")).alias("_n")).filter("_n = 1")
    known = broadcast_if_small(sites.select(normalise_location("location_id").alias("location_id"), F.lit(True).alias("_known")).distinct())
    named = rows.join(broadcast_if_small(alone), _LIKENESS, "left").join(known, "location_id", "left")
    placed = named.withColumns({
        "location_id": F.when(F.col("_known"), F.col("location_id")).otherwise(F.coalesce("_site", "location_id")),
        "timestamp": F.date_trunc("hour", "timestamp").cast("timestamp_ntz"), "_placed": F.col("_known").isNotNull() | F.col("_site").isNotNull()})
    held = clean.select(*KEYS, F.lit(True).alias("_held"))
    latest = F.rank().over(Window.partitionBy(*KEYS).orderBy(F.desc("received_at")))
    equals = F.count(F.lit(1)).over(Window.partitionBy(*KEYS, "received_at"))
    reason = (F.when(~F.col("_placed"), "unknown site").when(F.col("_held"), "hour already reported")
              .when(latest > 1, "superseded").when(equals > 1, "deliveries differ"))
    return placed.join(held, KEYS, "left").select(*CLEAN_READINGS_COLUMNS, F.col("_sent.location_id").alias("sent_location_id"),
                                                  F.col("_sent.timestamp").alias("sent_timestamp"), reason.alias("reason"))


def recover_into_table(spark: SparkSession, source_dir: str, clean_path: str, output_dir: str) -> DataFrame:
    """Add the recovered readings of ``source_dir`` to the stored clean table at
    ``clean_path``; they are returned.

    All repaired rows are written to ``output_dir`` first, split by whether they
    stay in quarantine.  A run over the same readings adds nothing: the table
    then holds their hours.  Keys that a correction deleted stay deleted.
    """
    clean = spark.read.parquet(clean_path)
    path = os.path.join(output_dir, "repaired")
    repaired = repair_quarantined(read_table(spark, source_dir, "readings"), read_table(spark, source_dir, "sites"), clean)
    repaired.withColumn("recovered", F.col("reason").isNull()).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("recovered").parquet(path)
    recovered = spark.read.schema(repaired.schema.add("recovered", "boolean")).parquet(path).filter("recovered").drop("recovered", "reason")
    recovered.select(*CLEAN_READINGS_COLUMNS, F.lit(False).alias(DELETED_COLUMN), partition_value().alias(PARTITION_COLUMN)) \
        .hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(clean_path)
    return recovered


# Reference SQL (DuckDB dialect) over the clean-readings expression.
_AS_NUMBER = ["latitude", "ghi_w_m2", "ambient_temp_c", "wind_speed_m_s", "solar_power_kw", "wind_power_kw", "total_power_kw"]

RECOVER_QUARANTINED_BODY = f"""SELECT hour AS "timestamp", site AS location_id, solar_capacity_kw, wind_capacity_kw,
  {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _AS_NUMBER)}, anomaly, anomaly_type, received_at,
  location_id AS sent_location_id, "timestamp" AS sent_timestamp
  FROM (SELECT * FROM (
      SELECT r.*, date_trunc('hour', r."timestamp") AS hour, coalesce(k.site, a.site) AS site
      FROM (SELECT DISTINCT * FROM readings) r
      LEFT JOIN (SELECT DISTINCT upper(trim(location_id)) AS site FROM sites) k ON k.site = upper(trim(r.location_id))
      LEFT JOIN (SELECT latitude, solar_capacity_kw, wind_capacity_kw, min(upper(trim(location_id))) AS site FROM sites
                 GROUP BY ALL HAVING count(DISTINCT upper(trim(location_id))) = 1) a
        ON a.latitude = r.latitude AND a.solar_capacity_kw = r.solar_capacity_kw AND a.wind_capacity_kw = r.wind_capacity_kw
      WHERE k.site IS NULL OR date_trunc('hour', r."timestamp") <> r."timestamp")
    WHERE site IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.location_id = site AND c."timestamp" = hour)
    QUALIFY received_at = max(received_at) OVER (PARTITION BY site, hour))
  QUALIFY count(*) OVER (PARTITION BY site, hour) = 1"""
