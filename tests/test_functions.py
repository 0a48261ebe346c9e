"""Column expressions at their boundaries, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solwind.functions import expressions as ex


def test_half_even_rounding_matches_numpy_ties(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(ex.round_half_even("x", 2)).collect()]
    assert got[:2] == [0.12, 0.38] and got[3] is None
    assert [r[0] for r in df.select(ex.round_half_even("x", 0)).collect()][2] == 2.0


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(-1.0,), (5.0,), (20.0,), (None,)], "x double")
    assert [r[0] for r in df.select(ex.clip("x", 0, 10)).collect()] == [0.0, 5.0, 10.0, None]


def test_power_curves_at_their_edges(spark):
    rows = [(v,) for v in (2.99, 3.0, 7.5, 12.0, 25.0, 25.01, None)]
    df = spark.createDataFrame(rows, "v double").withColumn("cap", F.lit(900))
    got = [r[0] for r in df.select(ex.wind_power("v", "cap")).collect()]
    assert got[0] == 0.0 and got[1] == 0.0
    assert got[2] == pytest.approx(900 * (4.5 / 9) ** 3)
    assert got[3:] == [900.0, 900.0, 0.0, 0.0]
    pv = spark.createDataFrame([(500.0, 20.0), (500.0, 35.0), (2000.0, 10.0), (None, 10.0), (100.0, None)],
                               "ghi double, t double").withColumn("cap", F.lit(100))
    got = [r[0] for r in pv.select(ex.pv_power("ghi", "t", "cap")).collect()]
    assert got[0] == pytest.approx(40.0) and got[1] == pytest.approx(40.0 * (1 - 0.04))
    assert got[2] == 100.0 and got[3] is None and got[4] is None


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 1, 5),), (dt.datetime(2024, 3, 4, 23),)], "ts timestamp_ntz")
    got = df.select(ex.season_of_month(F.month("ts")), ex.day_of_week_monday0("ts"),
                    ex.season_name(ex.season_of_month(F.month("ts")))).collect()
    assert [tuple(r) for r in got] == [(0, 6, "Winter"), (1, 0, "Spring")]


def test_hash_draws_are_repeatable_and_inside_the_unit_interval(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = df.select(ex.hash_uniform(42, "k", purpose="x").alias("u")).collect()
    b = df.repartition(7).select("k", ex.hash_uniform(42, "k", purpose="x").alias("u")).orderBy(
        F.col("k").cast("int")).collect()
    assert [r["u"] for r in a] == [r["u"] for r in b]
    values = [r["u"] for r in a]
    assert 0.0 < min(values) and max(values) < 1.0
    assert 0.45 < sum(values) / len(values) < 0.55


def test_labels(spark):
    df = spark.createDataFrame([("solar_power_kw", dt.date(2024, 1, 2), dt.datetime(2024, 3, 4, 5))],
                               "t string, lo date, hi timestamp_ntz")
    row = df.select(ex.target_label("t"), ex.date_range_label("lo", "hi")).first()
    assert tuple(row) == ("Solar", "2024-01-02 to 2024-03-04")


def test_on_the_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 3),), (dt.datetime(2024, 1, 1, 3, 0, 7),),
                                (dt.datetime(2024, 1, 1, 3, 5),)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(ex.is_on_the_hour("ts")).collect()] == [True, False, False]
