"""Train / validation / test splits, appends, sampling and mini-batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import hash_order_key
from solwind.operators.ordering import global_prefix, smallest_by_hash
from solwind.schema import KEYS


#: Shards that training works on side by side, at every size of the data.
SHARDS = 4


def _split_label(pos, cut_train, cut_val):
    return (
        F.when(pos < cut_train, F.lit("train"))
        .when(pos < cut_val, F.lit("val"))
        .otherwise(F.lit("test"))
    )


def positional_split(df: DataFrame, train: float = 0.70, val: float = 0.15) -> DataFrame:
    """Add ``split`` by global position in site-then-time order.

    Position ``i`` is train below ``floor(n * train)``, val below
    ``floor(n * (train + val))``, test after; the products are doubles, as in
    Python (90 rows give 62 / 14 / 14).  Only the keys of the two rows at
    these positions are looked up, by a running count over the small per-site
    count table and the order of one site each; every row is then labelled by
    comparing its own key, so the table is neither moved nor sorted.
    """
    counts = df.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets, n = global_prefix(counts, ["location_id"], weight=F.col("_n"))

    def before(position: int) -> Column:
        """Whether a row comes before the one at ``position``."""
        if position >= n:
            return F.lit(True)
        site = offsets.filter((F.col("_prefix") <= position) & (F.col("_prefix") + F.col("_n") > position)).first()
        rows = df.filter(F.col("location_id").eqNullSafe(F.lit(site["location_id"]))).orderBy("timestamp").offset(position - site["_prefix"])
        at = F.lit(rows.select(F.col("timestamp").cast("string")).first()[0]).cast(df.schema["timestamp"].dataType)
        return (F.col("location_id") < F.lit(site["location_id"])) | (
            (F.col("location_id") == F.lit(site["location_id"])) & (F.col("timestamp") < at))

    return df.withColumn("split", F.when(before(int(n * train)), F.lit("train"))
                         .when(before(int(n * (train + val))), F.lit("val")).otherwise(F.lit("test")))


def chronological_split(df: DataFrame, train: float = 0.70, val: float = 0.15) -> DataFrame:
    """Add ``split`` by position within each site's own time order."""
    w = Window.partitionBy("location_id").orderBy("timestamp")
    m = F.count(F.lit(1)).over(Window.partitionBy("location_id")).cast("double")
    pos = F.row_number().over(w) - 1
    return df.withColumn(
        "split",
        _split_label(pos, F.floor(m * F.lit(train)), F.floor(m * F.lit(train + val))),
    )


def union_splits(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def select_splits(df: DataFrame, splits=("train", "val")) -> DataFrame:
    """Rows of the listed splits, unchanged, repeats kept."""
    return df.filter(F.col("split").isin(list(splits)))


def sample_n(df: DataFrame, n: int, seed: int, keys=tuple(KEYS)) -> DataFrame:
    """Uniform sample of at most ``n`` rows without replacement.

    Rows are ranked by a hash of the seed and their keys and the ``n``
    smallest kept, so the sample depends only on the seed and the data, not
    on partitioning.  A bound on the hash pre-filters the candidates, so
    only a little more than ``n`` rows are ever ordered.
    """
    ranked = df.withColumn("_draw", hash_order_key(seed, *keys, purpose="sample"))
    return smallest_by_hash(ranked, n, F.col("_draw"), list(keys)).drop("_draw")


def deal_shards(df: DataFrame, seed: int, shards: int = SHARDS, batch_size: int = 256, keys=tuple(KEYS)) -> DataFrame:
    """The keys with a fixed ``shard``: in a seeded random order they are cut
    into batches, and whole batches are dealt to the shards in turn.  Keys
    beyond the last full batch join its shard, so one batch of rows is enough
    for any number of shards."""
    drawn = df.select(*keys).withColumn("_draw", hash_order_key(seed, *keys, purpose="shard"))
    placed, n = global_prefix(drawn, ["_draw", *keys])
    batch = F.least(F.floor(F.col("_prefix") / F.lit(batch_size)), F.lit(max(n // batch_size - 1, 0)))
    return placed.select(*keys, F.pmod(batch, F.lit(shards)).cast("int").alias("shard"))


def epoch_batches(df: DataFrame, epochs: int, seed: int, shards: int = SHARDS,
                  batch_size: int = 256, keys=tuple(KEYS)) -> DataFrame:
    """Per epoch and shard, a seeded random order cut into full batches.

    One row per (epoch, key) kept: ``shard`` (fixed per key), ``batch``
    (``position // batch_size``); rows beyond the last full batch of their
    shard are dropped for that epoch.
    """
    per_epoch = deal_shards(df, seed, shards, batch_size, keys) \
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    order = hash_order_key(seed, F.col("epoch"), *keys, purpose="epoch")
    part = Window.partitionBy("epoch", "shard")
    pos = F.row_number().over(part.orderBy(order, *keys)) - 1
    full = F.floor(F.count(F.lit(1)).over(part) / F.lit(batch_size)) * F.lit(batch_size)
    return (
        per_epoch.withColumn("_pos", pos).withColumn("_full", full)
        .filter(F.col("_pos") < F.col("_full"))
        .select(F.col("epoch").cast("int"), *keys, "shard",
                F.floor(F.col("_pos") / F.lit(batch_size)).cast("int").alias("batch"))
    )
