"""Distributed global order against brute force: running counts, exact
quantiles and the hash-bounded sample."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from solwind.functions.expressions import hash_order_key
from solwind.operators.ordering import (global_prefix, global_running_sums, grouped_exact_quantiles,
                                        smallest_by_hash)
from solwind.operators.splits import positional_split


def test_global_prefix_counts_rows_before(spark):
    df = spark.range(500).select(F.col("id"), (F.col("id") % 7).alias("w")).repartition(5)
    out, total = global_prefix(df, ["id"], weight=F.col("w"), buckets=4)
    got = {r["id"]: r["_prefix"] for r in out.collect()}
    w = [i % 7 for i in range(500)]
    assert total == sum(w)
    assert all(got[i] == sum(w[:i]) for i in range(500))


def test_running_sums_descending(spark):
    df = spark.createDataFrame([(float(v), int(v) % 2) for v in range(50)], "s double, pos int").repartition(3)
    out = global_running_sums(df, [F.col("s").desc()], {"tp": F.col("pos").cast("long")}, buckets=4).collect()
    got = {r["s"]: r["tp_cum"] for r in out}
    assert all(got[float(v)] == sum(1 for u in range(v, 50) if u % 2) for v in range(50))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    vals = rng.normal(size=1001).round(2)  # repeated values on purpose
    rows = [("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = grouped_exact_quantiles(df, "v", [0.05, 0.5, 0.95], group_col="g", buckets=5)
    for g in ("a", "b"):
        ref = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g] == pytest.approx(list(np.percentile(ref, [5, 50, 95])))


def test_hash_bounded_sample_equals_the_exact_smallest(spark):
    df = spark.range(100_000).withColumn("d", hash_order_key(3, F.col("id"), purpose="t")).repartition(16)
    got = sorted(r["id"] for r in smallest_by_hash(df, 50, F.col("d"), ["id"]).collect())
    exact = sorted(r["id"] for r in df.orderBy("d", "id").limit(50).collect())
    assert got == exact


def test_positional_split_labels_rows_by_position_without_sorting_them(spark, capsys):
    base = dt.datetime(2024, 1, 31, 20)
    keys = [(site, base + dt.timedelta(hours=h)) for site, n in (("C", 31), ("A", 40), ("B", 19)) for h in range(n)]
    df = spark.createDataFrame(keys, "location_id string, timestamp timestamp_ntz")
    split = positional_split(df.repartition(3))
    labels = {tuple(r)[:2]: r["split"] for r in split.collect()}
    assert [labels[k] for k in sorted(keys)] == ["train"] * 62 + ["val"] * 14 + ["test"] * 14
    split.explain()
    assert "Window" not in capsys.readouterr().out  # it would move and sort the whole table
    assert positional_split(df.limit(0)).count() == 0
    assert [r["split"] for r in positional_split(df.limit(1)).collect()] == ["test"]
