"""Isolation forest: structure laws, known scores, planted outliers,
repeatability and a stored round trip."""

import math
import os
import tempfile
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from solwind.operators.iforest import Forest, average_path, fit_forest, forest_trees, grow_tree, score_forest, score_matrix
from solwind.sources import model_store as ms


def _vectors(spark, x, partitions=4):
    rows = [(f"S{i % 7}", i, [float(v) for v in row]) for i, row in enumerate(x)]
    df = spark.createDataFrame(rows, "location_id string, timestamp long, features array<double>")
    return df.repartition(partitions)


def test_average_path_values():
    assert list(average_path([1, 2])) == [0.0, 1.0]
    assert average_path([256])[0] == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_identical_rows_score_one_half(spark):
    df = _vectors(spark, np.ones((256, 3)))
    forest = fit_forest(df, trees=10, sample=256, max_features=None)
    scores = [r["anomaly_score"] for r in score_forest(df, forest).collect()]
    assert scores == pytest.approx([0.5] * 256)


def test_tree_laws_and_planted_outliers(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4))
    x[:5] += 12.0  # planted outliers
    df = _vectors(spark, x)
    forest = fit_forest(df, trees=50, sample=128, max_features=3, seed=7)
    nodes = forest.nodes.toPandas()
    leaves = nodes[nodes.feature < 0]
    assert (leaves.groupby("tree_id").n_rows.sum() == 128).all()
    assert nodes.depth.max() <= math.ceil(math.log2(128))
    assert (nodes[nodes.feature >= 0].groupby("tree_id").feature.nunique() <= 3).all()
    scored = score_forest(df, forest).toPandas().sort_values("timestamp")
    top = set(scored.nlargest(5, "anomaly_score").timestamp)
    assert top == {0, 1, 2, 3, 4}
    assert scored.anomaly_score.between(0, 1).all()


def test_repeatable_whatever_the_partitioning(spark):
    x = np.random.default_rng(3).normal(size=(300, 3))
    a = fit_forest(_vectors(spark, x, 2), trees=20, sample=64, seed=5)
    b = fit_forest(_vectors(spark, x, 7), trees=20, sample=64, seed=5)
    key = ["tree_id", "node_id"]
    pa, pb = a.nodes.toPandas().sort_values(key), b.nodes.toPandas().sort_values(key)
    assert np.allclose(pa.fillna(0).to_numpy(float), pb.fillna(0).to_numpy(float))


def test_stored_forest_scores_the_same(spark):
    x = np.random.default_rng(4).normal(size=(200, 3))
    df = _vectors(spark, x)
    forest = fit_forest(df, trees=15, sample=64, seed=2, feature_names=["a", "b", "c"])
    codes = spark.createDataFrame([("S0", 0)], "location_id string, location_code int")
    folder = os.path.join(tempfile.mkdtemp(prefix="store-"), "detector")
    ms.save_detector(spark, forest, 0.6, 0.09, codes, folder)
    loaded = ms.load_detector(spark, folder)
    assert loaded.threshold == 0.6 and loaded.forest.feature_names == ["a", "b", "c"]
    before = score_forest(df, forest).select("timestamp", F.col("anomaly_score").alias("s1"))
    after = score_forest(df, loaded.forest).select("timestamp", F.col("anomaly_score").alias("s2"))
    joined = before.join(after, "timestamp").collect()
    assert len(joined) == 200 and all(r["s1"] == r["s2"] for r in joined)


class _Nodes:
    """A node table held in memory."""

    def __init__(self, rows):
        self.rows = rows

    def toPandas(self):
        return pd.DataFrame(self.rows, columns=["tree_id", "node_id", "feature", "cut", "left_id", "right_id", "n_rows", "depth"])


@pytest.mark.parametrize("sample", [1, 64, 1024])
def test_scores_equal_walking_each_tree(sample):
    rng = np.random.default_rng(sample)
    x = np.round(rng.normal(size=(sample, 5)), 1)  # values often equal a cut's neighbour
    depth = max(1, math.ceil(math.log2(sample)))
    rows = [(t, *n) for t in range(6) for n in grow_tree(x, np.arange(5), depth + 3, np.random.default_rng(t))]
    nodes = {(r[0], r[1]): r for r in rows}
    tests = np.vstack([x[:40], rng.normal(size=(40, 5)), [[r[3]] * 5 for r in rows if r[2] >= 0][:40] or x[:1], [[np.nan] * 5]])

    def path(tree, row):
        r = nodes[tree, 0]
        while r[2] >= 0:
            r = nodes[tree, r[4] if row[r[2]] < r[3] else r[5]]
        return r[7] + average_path([r[6]])[0]

    norm = average_path([sample])[0] or 1.0
    expected = [2 ** (-np.mean([path(t, row) for t in range(6)]) / norm) for row in tests]
    assert score_matrix(tests, forest_trees(Forest(_Nodes(rows), sample, 5))) == pytest.approx(expected, rel=1e-12)


def test_a_large_forest_scores_rows_within_microseconds():
    x = np.random.default_rng(0).normal(size=(20_000, 24))
    rows = [(t, *n) for t in range(400) for n in grow_tree(x[t * 40:t * 40 + 256], np.arange(24), 8, np.random.default_rng(t))]
    trees = forest_trees(Forest(_Nodes(rows), 256, 24))
    started = time.process_time()
    score_matrix(x, trees)
    assert time.process_time() - started < 20_000 * 80e-6  # following each row down takes 150 microseconds or more
