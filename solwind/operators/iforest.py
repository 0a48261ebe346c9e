"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Fitting: one repeatable pool of at most ``trees * sample`` rows is drawn by
hash order (a hash bound pre-filters the candidates, so only about the pool
is ever ordered); each tree gets
``sample`` distinct pool positions from a generator seeded by (seed, tree);
then ``groupBy("tree_id").applyInPandas`` grows every tree in parallel on its
own ``sample`` rows.  The result is a node table of at most
``trees * (2 * sample - 1)`` rows, bounded by the parameters, never by the
data.

Scoring: the node table is collected (its size is bounded as above) and
broadcast; ``mapInPandas`` finds the leaves of a batch of rows node by node, for
all rows at once.  Path length is the leaf depth plus ``c(leaf
rows)``, and the score is ``2 ** (-mean path / c(sample))``: in (0, 1],
higher is more anomalous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solwind.functions.expressions import hash_order_key
from solwind.operators.ordering import smallest_by_hash
from solwind.schema import KEYS
from solwind.session import cut_lineage

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("left_id", T.IntegerType()),
    T.StructField("right_id", T.IntegerType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path(m) -> np.ndarray:
    """c(m): the mean unsuccessful-search path length in a binary search tree
    of m keys; c(1) = 0, c(2) = 1."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def grow_tree(x: np.ndarray, features: np.ndarray, max_depth: int, rng: np.random.Generator) -> list[tuple]:
    """Grow one isolation tree on the rows ``x`` using the columns listed in
    ``features``.  Returns (node_id, feature, cut, left, right, n_rows,
    depth); leaves have feature -1."""
    nodes = []
    stack = [(0, np.arange(len(x)), 0)]
    next_id = 1
    while stack:
        node_id, idx, depth = stack.pop()
        rows = x[idx]
        feature, cut = -1, float("nan")
        if len(idx) > 1 and depth < max_depth:
            lo = rows[:, features].min(axis=0)
            hi = rows[:, features].max(axis=0)
            varying = features[hi > lo]
            if len(varying):
                pick = int(rng.integers(len(varying)))
                feature = int(varying[pick])
                a, b = float(lo[hi > lo][pick]), float(hi[hi > lo][pick])
                cut = a
                while cut <= a:
                    cut = a + (b - a) * float(rng.random())
        if feature < 0:
            nodes.append((node_id, -1, float("nan"), -1, -1, len(idx), depth))
            continue
        go_left = rows[:, feature] < cut
        left_id, right_id = next_id, next_id + 1
        next_id += 2
        nodes.append((node_id, feature, cut, left_id, right_id, len(idx), depth))
        stack.append((right_id, idx[~go_left], depth + 1))
        stack.append((left_id, idx[go_left], depth + 1))
    return nodes


def _tree_builder(n_features: int, max_features: int, max_depth: int, seed: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        rng = np.random.default_rng([seed, tree_id])
        chosen = np.sort(rng.choice(n_features, size=max_features, replace=False)) \
            if max_features < n_features else np.arange(n_features)
        # Rows arrive in any order; sort by position so the tree is repeatable.
        pdf = pdf.sort_values("pos")
        x = np.stack(pdf["features"].to_numpy()).astype(float)
        nodes = grow_tree(x, chosen, max_depth, rng)
        out = pd.DataFrame(nodes, columns=["node_id", "feature", "cut", "left_id", "right_id", "n_rows", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32", "left_id": "int32",
                           "right_id": "int32", "n_rows": "int32", "depth": "int32"})
    return build


@dataclass
class Forest:
    """A fitted forest: the node table and its settings."""
    nodes: DataFrame
    sample_size: int
    n_features: int
    feature_names: list = field(default_factory=list)


def fit_forest(vectors: DataFrame, trees: int = 400, sample: int = 256, max_features: int | None = 19,
               seed: int = 42, features_col: str = "features", keys=tuple(KEYS),
               feature_names: list | None = None) -> Forest:
    """Fit an isolation forest on the array column ``features_col``."""
    spark = vectors.sparkSession
    n_features = len(vectors.select(features_col).first()[0]) if feature_names is None else len(feature_names)
    max_features = n_features if max_features is None else min(max_features, n_features)
    pool_cap = trees * sample
    order = hash_order_key(seed, *keys, purpose="pool")
    pool = smallest_by_hash(vectors.select(*keys, features_col).withColumn("_u", order), pool_cap,
                            F.col("_u"), list(keys))
    # The pool is at most trees * sample rows, so numbering it in one
    # partition is bounded by the parameters.
    pool = pool.withColumn("pos", (F.row_number().over(Window.orderBy("_u", *keys)) - 1).cast("int")) \
        .select("pos", F.col(features_col).alias("features"))
    pool = cut_lineage(pool)
    m = pool.count()
    if m == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(sample, m)
    rows = []
    for t in range(trees):
        if m >= trees * psi:
            picks = range(t * psi, (t + 1) * psi)
        else:
            picks = np.random.default_rng([seed, t, 7]).choice(m, size=psi, replace=False).tolist()
        rows.extend((t, int(p)) for p in picks)
    positions = spark.createDataFrame(rows, "tree_id int, pos int")
    per_tree = pool.join(F.broadcast(positions), "pos")
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    nodes = per_tree.groupBy("tree_id").applyInPandas(
        _tree_builder(n_features, max_features, max_depth, seed), NODE_SCHEMA)
    nodes = cut_lineage(nodes)
    return Forest(nodes=nodes, sample_size=psi, n_features=n_features, feature_names=list(feature_names or []))


def forest_trees(forest: Forest) -> dict:
    """The node table (bounded by trees * nodes) ready for scoring: the sorted
    cuts of each feature, and per tree its nested nodes (feature, position of
    the cut, left, right), where a leaf is its number from the left, with the
    path length of each leaf."""
    pdf = forest.nodes.toPandas()
    cuts = {int(j): np.unique(c) for j, c in pdf[pdf["feature"] >= 0].groupby("feature")["cut"]}
    pdf["path"] = pdf["depth"] + average_path(pdf["n_rows"].to_numpy())
    trees = []
    for _, rows in pdf.groupby("tree_id"):
        nodes = {r.node_id: r for r in rows.itertuples()}
        paths: list[float] = []

        def nested(node_id, nodes=nodes, paths=paths):
            r = nodes[node_id]
            if r.feature < 0:
                paths.append(r.path)
                return len(paths) - 1
            left = nested(r.left_id)
            return r.feature, int(np.searchsorted(cuts[r.feature], r.cut)), left, nested(r.right_id)

        trees.append((nested(0), np.array(paths)))
    return {"cuts": cuts, "trees": trees, "norm": float(average_path([forest.sample_size])[0])}


def score_matrix(x: np.ndarray, forest: dict) -> np.ndarray:
    """Anomaly scores of the rows of ``x`` under :func:`forest_trees`.

    Values are replaced by their place among the feature's cuts.  Every node
    then picks its rows' leaves from its two children at once: leaves count
    from the left, so that is a product with the row's turn and a maximum over
    small integers, which is far cheaper than following each row down a tree."""
    small = np.int16 if max(map(len, forest["cuts"].values()), default=0) < 2 ** 15 else np.int32
    place = {j: np.searchsorted(c, x[:, j], side="right").astype(small) for j, c in forest["cuts"].items()}
    most = max(len(paths) for _, paths in forest["trees"])
    numbers = np.repeat(np.arange(most, dtype=np.min_scalar_type(most - 1))[:, None], len(x), axis=1)

    def leaf(node):
        if isinstance(node, int):
            return numbers[node]
        feature, cut, left, right = node
        found = (place[feature] > cut).view(np.uint8) * leaf(right)
        return np.maximum(found, leaf(left), out=found) if left != 0 else found

    total = np.zeros(len(x))
    for root, paths in forest["trees"]:
        total += paths[leaf(root)]
    return np.power(2.0, -(total / len(forest["trees"])) / (forest["norm"] or 1.0))


def score_forest(df: DataFrame, forest: Forest, features_col: str = "features",
                 score_col: str = "anomaly_score", keep_features: bool = False) -> DataFrame:
    """Add ``anomaly_score`` to every row of ``df``.

    Only the forest (bounded by its parameters) is broadcast; rows stream
    through Arrow batches, a few at a time.
    """
    spark: SparkSession = df.sparkSession
    trees = spark.sparkContext.broadcast(forest_trees(forest))
    kept = [f for f in df.schema.fields if keep_features or f.name != features_col]
    out_schema = T.StructType([*kept, T.StructField(score_col, T.DoubleType())])
    names = [f.name for f in kept]

    def score(batches):
        while group := list(islice(batches, 4)):
            rows = pd.concat(group, ignore_index=True)
            if len(rows) == 0:
                continue
            x = np.stack(rows[features_col].to_numpy()).astype(float)
            yield rows[names].assign(**{score_col: score_matrix(x, trees.value)})

    return df.mapInPandas(score, out_schema)


def forest_from_nodes(nodes: DataFrame, sample_size: int, n_features: int, feature_names=None) -> Forest:
    return Forest(nodes=nodes, sample_size=sample_size, n_features=n_features,
                  feature_names=list(feature_names or []))
