"""Batches of documents of similar length, with the least padding.

The histogram of all lengths decides the length buckets: dynamic programming
finds the boundaries that waste the fewest padded words.  Inside a bucket,
batches fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents numbered together; a larger bucket is numbered in several shards.
SHARD = 50_000


def best_boundaries(levels: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least total padded length."""
    n = len(levels)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        # Bucket (i, j] pads its documents to levels[j - 1].
        total = cost[None, :n] + (before[1:, None] - before[None, :n]) * levels[:, None]
        total[np.triu_indices(n, 1)] = np.inf
        choice = np.argmin(total, axis=1)
        cost = np.concatenate([[0], total[np.arange(n), choice]])
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        if j == 0:
            break
        bounds.append(int(levels[j - 1]))
        j = int(choice[j - 1])
    return bounds[::-1]


def pack_documents(docs: DataFrame, buckets: int = 16, budget: int = 16_384, seed: int = 17) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, padded, bucket, shard, batch.

    Documents with equal bucket, shard and batch form one batch, each padded
    to ``padded`` words; a batch holds at most ``budget`` padded words, or one
    longer document.  Lengths are rounded up to 1/64 of a power of two for
    the histogram, which keeps it small for texts of any length.  A null or
    wordless text has no tokens and goes to the first bucket.  Other columns
    are ignored; repeated rows are packed repeatedly.
    """
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest("n_tokens", F.lit(1)).cast("double"))) - 6))
    sized = cut_lineage(docs.select("doc_id", tokens.alias("n_tokens"))).withColumn("level", (F.ceil(F.col("n_tokens") / step) * step).cast("long"))
    histogram = sorted((r["level"], r["count"]) for r in sized.groupBy("level").count().collect())
    levels, counts = (np.array(x, np.int64) for x in zip(*histogram)) if histogram else (np.zeros(1, np.int64), np.zeros(1, np.int64))
    bounds = best_boundaries(levels, counts, buckets)
    held = np.add.reduceat(counts, np.searchsorted(levels, [-1, *bounds[:-1]], "right"))
    plan = docs.sparkSession.createDataFrame(
        [(i, low + 1, high, max(1, budget // max(high, 1)), int(-(-n // SHARD) or 1))
         for i, (low, high, n) in enumerate(zip([-1, *bounds[:-1]], bounds, held))],
        "bucket int, low long, padded long, capacity long, shards int")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    # The plan has one row per bucket, so this range join is a broadcast of a few rows.
    placed = (sized.join(F.broadcast(plan), F.col("level").between(F.col("low"), F.col("padded")))
              .withColumn("shard", F.pmod(draw, "shards").cast("int")))
    number = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy(draw, "doc_id", "n_tokens"))
    return placed.select("doc_id", "n_tokens", "padded", "bucket", "shard", F.floor((number - 1) / F.col("capacity")).alias("batch"))
