"""Each job with a SQL statement of its result is compared row by row with
DuckDB over the same raw tables, on the small tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import pytest

from solwind.plans import jobs
from tests.compare import assert_same_rows

NAMES = sorted(jobs.REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, jobs.REFERENCE_SQL[name])


@pytest.mark.parametrize("name", ["ingest_readings", "monthly_energy", "fill_gaps", "rolling_features", "fault_plan"])
def test_job_matches_reference_sql_on_small_tables(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(df, small_dir, jobs.REFERENCE_SQL[name])
