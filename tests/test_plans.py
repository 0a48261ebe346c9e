"""Physical plans: pruned scans, pushed filters, no Python outside the model
stages and no single-partition exchange over the readings."""

import datetime as dt
import os

import pytest

from solwind.operators import profile as pf
from solwind.plans import jobs
from solwind.plans import preprocess as pp
from solwind.sources.ingest import read_clean


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    """The formatted explain text (what ``df.explain("formatted")`` prints)."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_monthly_energy_reads_only_what_it_needs(spark, small_dir):
    text = _explain(jobs.monthly_energy(spark, small_dir))
    schemas = " ".join(line for line in text.splitlines() if "ReadSchema" in line)
    assert "solar_power_kw" in schemas and "received_at" in schemas
    for unused in ("ghi_w_m2", "ambient_temp_c", "anomaly_type", "latitude"):
        assert unused not in schemas


def test_time_filter_reaches_the_scan(spark, small_dir):
    clean = read_clean(spark, small_dir)
    df = pf.leading_period(clean, dt.datetime(2023, 6, 1))
    text = _explain(df)
    assert "PushedFilters" in text and "LessThan(timestamp" in text


@pytest.mark.parametrize("name", ["fill_gaps", "rolling_features", "sensor_features", "plant_energy",
                                  "inject_faults", "monthly_energy", "stuck_flags"])
def test_no_python_and_no_single_partition(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "Python" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan


def test_global_aggregate_combines_before_its_single_exchange(spark, small_dir):
    # A table-wide aggregate ends in one partition, but only after every task
    # has reduced its rows to one partial row.
    plan = _plan(jobs.correlation_matrix(spark, small_dir))
    single = plan.index("SinglePartition")
    assert "partial_" in plan[single:]
    assert "Python" not in plan


def test_site_windows_share_one_exchange(spark, small_dir):
    # Above the de-duplication exchange (on site and hour), all the sensor
    # windows together add exactly one exchange on the site.
    lines = _plan(jobs.sensor_features(spark, small_dir)).splitlines()
    dedupe = next(i for i, line in enumerate(lines)
                  if "hashpartitioning(location_id" in line and "timestamp" in line)
    above = [line for line in lines[:dedupe] if "Exchange hashpartitioning(location_id" in line]
    assert len(above) == 1


def test_scoring_is_the_only_python_stage(spark, small_dir):
    if not os.path.isdir(small_dir):
        pytest.skip("no tables")
    plan = _plan(jobs.iforest_score(spark, small_dir))
    assert "MapInPandas" in plan


def test_scoring_reads_saved_clean_readings(spark, small_dir):
    # Picking the latest delivery of each hour anew is a shuffle of the whole feed.
    assert "received_at" not in _plan(jobs.iforest_score(spark, small_dir))


def test_preprocessed_features_need_few_windows(spark, small_dir):
    # Each further window copies the wide row: one numbers the rows, the rest fill gaps.
    plan = _plan(pp.engineered(read_clean(spark, small_dir)))
    assert "MapInArrow" in plan and "stddev_samp" not in plan


def test_rolling_means_need_no_decimals(spark, small_dir):
    # Decimal division took most of the time of the processed table's features.
    assert "decimal" not in _explain(jobs.rolling_features(spark, small_dir))
