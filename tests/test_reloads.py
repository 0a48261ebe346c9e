"""Stored tables and models after a reload, and labels that fault stages must not touch."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from solwind.operators import faults
from solwind.plans import jobs
from solwind.schema import READING_COLUMNS
from solwind.sources.tables import read_table, write_clean_table


def test_full_load_leaves_no_old_month(spark, tmp_path):
    rows = spark.createDataFrame([(dt.datetime(2024, m, 1), "LOC-1") for m in (1, 2)], "timestamp timestamp_ntz, location_id string")
    path = str(tmp_path / "clean")
    write_clean_table(rows, path)
    write_clean_table(rows.filter(F.month("timestamp") == 2), path)
    assert [r[0].month for r in spark.read.parquet(path).select("timestamp").collect()] == [2]


def test_fault_stages_keep_other_labels(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(hours=h), "LOC-1", 50.0, 100, 100, 500.0, 20.0, 8.0, 10.0 + h % 7, 20.0 + h % 5, 30.0, 1, "stuck")
            for h in range(200)]
    kinds = {"anomaly": "int", "anomaly_type": "string", "timestamp": "timestamp_ntz", "location_id": "string",
             "solar_capacity_kw": "long", "wind_capacity_kw": "long"}
    names = ["timestamp", "location_id", "latitude", "solar_capacity_kw", "wind_capacity_kw", "ghi_w_m2", "ambient_temp_c",
             "wind_speed_m_s", "solar_power_kw", "wind_power_kw", "total_power_kw", "anomaly", "anomaly_type"]
    readings = spark.createDataFrame(rows, ", ".join(f"{n} {kinds.get(n, 'double')}" for n in names)).select(*READING_COLUMNS)
    spiked = faults.inject_stage(readings, "spike")
    counts = {r["anomaly_type"]: r["count"] for r in spiked.groupBy("anomaly_type").count().collect()}
    assert counts["stuck"] + counts["spike"] == 200 and 0 < counts["spike"] <= 5
    assert faults.inject_faults(readings).filter("anomaly = 0").count() > 100


def test_changed_readings_give_new_results(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    read_table(spark, small_dir, "sites").write.parquet(f"{folder}/sites.parquet")
    readings = read_table(spark, small_dir, "readings").filter("month(timestamp) < 6")
    readings.write.parquet(f"{folder}/readings.parquet")
    before = jobs.preprocess(spark, folder).count()
    assert jobs.preprocess(spark, folder).count() == before
    readings.filter("month(timestamp) < 3").write.mode("overwrite").parquet(f"{folder}/readings.parquet")
    assert 0 < jobs.preprocess(spark, folder).count() < before


def test_fault_injection_reads_the_feed_once(spark, small_dir):
    # The numbered readings are saved, so the feed itself is no longer in the plan.
    plan = jobs.inject_faults(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "readings.parquet" not in plan
