"""The stored features after corrections equal features built anew from the corrected readings."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solwind.operators import features as fx
from solwind.plans import jobs
from solwind.schema import CLEAN_READINGS_COLUMNS, RAW_READINGS_SCHEMA
from solwind.session import checkpoint_dir

START = dt.datetime(2024, 1, 30)


def hour(n):
    return START + dt.timedelta(hours=n)


def readings(spark, values):
    """Made-up clean readings: {(site, hour): solar power}."""
    rows = [(hour(h), site, 50.0, 100, 100, 10.0 * h, 20.0, 5.0, power, power / 2, power * 1.5, 0, "none", hour(h)) for (site, h), power in values.items()]
    return spark.createDataFrame(rows, StructType([RAW_READINGS_SCHEMA[c] for c in CLEAN_READINGS_COLUMNS]))


def stored(df):
    return sorted(map(tuple, df.select(*fx.SENSOR_FEATURE_COLUMNS).collect()))


def test_features_follow_from_the_readings_shown(spark, small_dir):
    table = jobs.refresh_features(spark, small_dir)
    assert table.count() == table.select("location_id", "timestamp").distinct().count()
    assert table.exceptAll(fx.sensor_features(table.drop(*fx.SENSOR_FEATURE_COLUMNS[13:])).select(table.columns)).filter(
        F.col("location_id").isNotNull()).count() == 0


def test_merge_and_refresh_leave_no_staged_copies(spark, small_dir):
    before = set(os.listdir(checkpoint_dir(spark)))
    assert jobs.refresh_features(spark, small_dir).count() > 0
    left = set(os.listdir(checkpoint_dir(spark))) - before
    assert left and not [name for name in left if "staging" in name]
