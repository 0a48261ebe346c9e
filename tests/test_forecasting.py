"""Recurrent forecaster, windows, sampling and forecast metrics."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from solwind.operators import sequences as sq
from solwind.operators.splits import deal_shards, epoch_batches, sample_n


def _learnable_windows(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4, 2))
    y = np.stack([x[:, -1, 0], x[:, -1, 1] * 0.5, x[:, :, 0].mean(axis=1)], axis=1)
    base = dt.datetime(2024, 1, 1)
    rows = [("S", base + dt.timedelta(hours=i), [float(v) for v in x[i].ravel()], [float(v) for v in y[i]])
            for i in range(n)]
    return spark.createDataFrame(rows, "location_id string, timestamp timestamp_ntz, x_flat array<float>, "
                                       "y array<float>")


def _panel(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for site, n in (("A", 30), ("B", 10)):
        for i in range(n):
            split = "train" if i < 20 else "val"
            rows.append((site, base + dt.timedelta(hours=i), split, float(i), float(i) * 2, float(i) + 0.5))
    return spark.createDataFrame(rows, "location_id string, timestamp timestamp_ntz, split string, "
                                       "f1 double, solar_power_kw double, total_power_kw double") \
        .withColumn("wind_power_kw", F.lit(1.0))


def test_windows_against_brute_force(spark):
    panel = _panel(spark)
    got = sq.sequence_windows(panel, features=["f1"], history=3).orderBy("location_id", "timestamp").collect()
    # Site A: 20 train rows give 17 windows, 10 val rows give 7; site B: 10 rows give 7.
    assert len(got) == 17 + 7 + 7
    first = got[0]
    assert [row[0] for row in first["x"]] == [0.0, 1.0, 2.0] and list(first["y"]) == [6.0, 1.0, 3.5]
    assert all(r["split"] != "val" or r["x"][0][0] >= 20 for r in got if r["location_id"] == "A")


def test_gathered_windows_equal_full_windows(spark):
    panel = _panel(spark)
    steps = sq.numbered_steps(panel, features=["f1"])
    keys = sq.sample_window_keys(steps, "train", 5, seed=1, history=3)
    assert keys.count() == 5
    gathered = sq.flat_to_nested(sq.gather_windows(steps, keys, history=3), n_features=1, history=3)
    full = sq.sequence_windows(panel, features=["f1"], history=3)
    rows = gathered.alias("g").join(full.alias("f"), sq.WINDOW_KEYS).select(
        F.col("g.x").alias("gx"), F.col("f.x").alias("fx"), F.col("g.y").alias("gy"), F.col("f.y").alias("fy")
    ).collect()
    assert len(rows) == 5
    assert all(r["gx"] == r["fx"] and r["gy"] == r["fy"] for r in rows)


def test_sample_is_repeatable_and_bounded(spark):
    df = spark.range(1000).select(F.lit("S").alias("location_id"), F.col("id").alias("timestamp"))
    a = {r["timestamp"] for r in sample_n(df.repartition(3), 100, seed=4).collect()}
    b = {r["timestamp"] for r in sample_n(df.repartition(9), 100, seed=4).collect()}
    assert a == b and len(a) == 100
    assert sample_n(df, 5000, seed=4).count() == 1000


def test_epoch_batches_laws(spark):
    df = spark.range(600).select(F.lit("S").alias("location_id"), F.col("id").alias("timestamp"))
    b = epoch_batches(df, epochs=2, seed=1, shards=1, batch_size=256).toPandas()
    assert (b.groupby(["epoch", "batch"]).size() == 256).all()
    assert not b.duplicated(["epoch", "timestamp"]).any()
    first = [set(b[(b.epoch == e) & (b.batch == 0)].timestamp) for e in (1, 2)]
    assert first[0] != first[1]


@pytest.mark.parametrize("rows, full", [(300, [300]), (1100, [256, 256, 256, 332]), (1300, [256, 256, 256, 532]), (0, [])])
def test_whole_batches_are_dealt_to_the_shards(spark, rows, full):
    df = spark.range(rows).select(F.lit("S").alias("location_id"), F.col("id").alias("timestamp"))
    sizes = sorted(r["count"] for r in deal_shards(df, seed=1).groupBy("shard").count().collect())
    assert sizes == full
