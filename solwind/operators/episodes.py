"""Fault episodes: runs of successive faulty hours of one site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.functions.expressions import pv_power, wind_power
from solwind.operators.power import PV_RAW_SQL, PV_SQL, WIND_SQL
from solwind.operators.timeseries import site_window

#: What measured and expected energy are compared on.
COMPARED = ["solar_power_kw", "wind_power_kw", "ghi_w_m2", "ambient_temp_c", "wind_speed_m_s"]


def fault_episodes(clean: DataFrame) -> DataFrame:
    """One row per longest run of successive hours with a labelled fault:
    location_id, start_time, end_time, hours, fault_types (sorted),
    compared_hours, measured_kwh and expected_kwh.

    Energies cover the hours in which power and weather are all known, so
    they can be set against each other; without such an hour both are null.
    Expected energy is what the site's capacities give in that weather.  Only
    faulty rows are shuffled: within a site, hours less their position are
    equal for one run.
    """
    known = ~F.greatest(*[F.col(c).isNull() for c in COMPARED])
    faults = clean.filter(F.col("anomaly") == 1).select(
        "location_id", "timestamp", "anomaly_type", known.alias("_known"),
        F.when(known, F.col("solar_power_kw") + F.col("wind_power_kw")).alias("_measured"),
        F.when(known, pv_power("ghi_w_m2", "ambient_temp_c", "solar_capacity_kw")
               + wind_power("wind_speed_m_s", "wind_capacity_kw")).alias("_expected"),
        F.row_number().over(site_window()).alias("_position"))
    run = F.expr("timestamp - make_dt_interval(0, _position)")
    return faults.groupBy("location_id", run.alias("_run")).agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.count(F.lit(1)).alias("hours"),
        F.array_sort(F.collect_set("anomaly_type")).alias("fault_types"), F.count_if("_known").alias("compared_hours"),
        F.sum("_measured").alias("measured_kwh"), F.sum("_expected").alias("expected_kwh")).drop("_run")


# Reference SQL (DuckDB dialect) over the clean-readings expression.
_KNOWN = " AND ".join(f"{c} IS NOT NULL" for c in COMPARED)

FAULT_EPISODES_SQL = f"""SELECT location_id, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS hours,
  list_sort(list(DISTINCT anomaly_type) FILTER (anomaly_type IS NOT NULL)) AS fault_types,
  count(*) FILTER ({_KNOWN}) AS compared_hours,
  sum(solar_power_kw + wind_power_kw) FILTER ({_KNOWN}) AS measured_kwh,
  sum({PV_SQL} + {WIND_SQL}) FILTER ({_KNOWN}) AS expected_kwh
  FROM (SELECT *, {PV_RAW_SQL} AS r, "timestamp" - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY "timestamp")) AS run
        FROM clean WHERE anomaly = 1) GROUP BY location_id, run"""
