"""Near-duplicate documents: an exact Jaccard join on word shingles, by T-occurrence search.

1. Each document becomes its set of shingle hashes; equal sets form a class
   and one document stands for it from then on.
2. Classes that may link meet in groups, by bands of min-hashes of their sets.
   Two sets at the threshold 0.75 share no band in 7 of 10**8 cases, closer
   ones far more rarely; every found link is exact.
3. Each group is an inverted index.  DivideSkip sets a document's longest
   lists aside, merges the short ones, and probes the long ones by binary
   search only for candidates that can still reach the required overlap.
4. A task returns the links that join its documents (fewer than it has
   documents), never all pairs.  A first pass over a few bands joins most
   copies; the second pass skips every group that is one component by then.

Groups of any size are dealt out in blocks, and pairs of blocks meet in tasks
of their own, so one huge group never sits in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.llm.components import connected_components
from solwind.llm.seen_filters import contains, seen_filter
from solwind.llm.text_arrays import flat_bytes, shingle_hashes, slices, small_batches, word_hashes
from solwind.session import cut_lineage

BANDS, ROWS = 30, 3
FIRST_BANDS = 2
BLOCK = 2000
FILTER_BITS = 1 << 26
#: DivideSkip's balance: the larger, the fewer lists are set aside for probing.
MERGE = 0.5


def _sets(batch: pa.RecordBatch, width: int):
    """Each row's distinct shingle hashes in ascending order."""
    hashes, counts = shingle_hashes(*word_hashes(*flat_bytes(batch.column("text"))), width)
    ends = np.cumsum(counts)
    return [np.unique(hashes[a:b]) for a, b in zip(ends - counts, ends)]


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each non-empty set."""
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(sets), BANDS), np.uint64)
    step = 64
    for i in range(0, len(sets), step):
        part = sets[i : i + step]
        flat = np.concatenate(part)
        starts = np.cumsum([0, *map(len, part[:-1])])
        for band in range(BANDS):
            key = np.full(len(part), band, np.uint64)
            for factor in factors[band * ROWS : (band + 1) * ROWS]:
                least = np.minimum.reduceat(flat * factor, starts)
                key = (key ^ least ^ (least >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            keys[i : i + step, band] = key
    return keys


def shingle_classes(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, digest (of its set, null if empty) and bands (its band keys)."""

    def sketch(batches):
        for batch in slices(batches):
            sets = _sets(batch, width)
            full = [s for s in sets if len(s)]
            keys = iter(_band_keys(full).astype(np.int64)) if full else iter(())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
                 "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                 "bands": [next(keys) if len(s) else None for s in sets]},
                schema=pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                                  ("bands", pa.list_(pa.int64()))]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _tasks(classes: DataFrame, labels: DataFrame | None, bands: int) -> DataFrame:
    """Which documents meet in which task: doc_id, component, block, task.

    A band key whose documents are one component already has no task.  The
    members of its largest component need not meet each other again; all
    other pairs of blocks do.  Without ``labels`` each block meets alone.
    """
    members = classes.select("doc_id", F.explode(F.slice("bands", 1, bands)).alias("key"))
    if labels is not None:
        members = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
    else:
        members = members.withColumn("component", F.col("doc_id"))
    keys = (members.groupBy("key", "component")
            .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
            .groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"),
                                F.bit_xor("who").alias("who"))
            .filter(F.col("n") > F.col("top.n"))
            .groupBy("n", "who", "top").agg(F.min("key").alias("key")))  # the same documents meet once
    met = members.join(keys, "key")
    block = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    draw = F.xxhash64("doc_id", F.lit(11))
    if labels is None:
        met = met.withColumn("block", F.pmod(draw, block(F.col("n"))).cast("int")).withColumn("other", F.col("block"))
    else:
        many = F.when(F.col("top.n") > BLOCK, block(F.col("top.n"))).otherwise(0)
        rest = block(F.when(F.col("top.n") > BLOCK, F.col("n") - F.col("top.n")).otherwise(F.col("n")))
        top = (F.col("top.n") > BLOCK) & (F.col("component") == F.col("top.component"))
        met = (met.withColumn("many", many).withColumn("rest", rest)
               .withColumn("block", F.when(top, F.pmod(draw, F.greatest("many", F.lit(1))))
                           .otherwise(F.col("many") + F.pmod(draw, "rest")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.when(top, F.col("many")).otherwise(0),
                                                         (F.col("many") + F.col("rest") - 1).cast("int")))))
    task = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return met.select("doc_id", "component", "block", task.alias("task"))


def linked_pairs(docs: list, sets: list[np.ndarray], component: list, block: list, percent: int) -> list[tuple]:
    """Links that join the given sets into components, each between sets of similarity ``percent`` or more.

    Documents of one component, and those of one block where several blocks
    meet, are not compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, docs = [sets[i] for i in order], [docs[i] for i in order]
    sizes, block = np.array([len(s) for s in sets]), np.asarray(block)[order]
    root = np.unique(np.asarray(component)[order], return_inverse=True)[1]
    apart = len(np.unique(block)) > 1
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    fresh = np.diff(tokens[by_token], prepend=~tokens[by_token[:1]]) != 0
    begin = np.flatnonzero(fresh)
    length = np.diff(begin, append=len(tokens))
    lists = np.empty(len(tokens), np.int64)
    lists[by_token] = np.cumsum(fresh) - 1
    postings = owner[by_token]
    placed = (np.cumsum(fresh) - 1) * len(sets) + postings  # ascending: every list behind the one before
    at, links = np.cumsum(sizes) - sizes, []
    for x in range(1, len(sets)):
        own = lists[at[x] : at[x] + sizes[x]]
        own = own[length[own] > 1]
        least = -(-percent * int(sizes[x]) // 100)  # overlap that any partner, smaller or equal, needs
        if len(own) < least:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        aside = min(least - 1, int(least / (MERGE * np.log2(length[own[-1]]) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside :]
        ends = np.cumsum(length[short])
        merged = postings[np.arange(ends[-1]) + np.repeat(begin[short] - ends + length[short], length[short])]
        found, count = np.unique(merged[merged < x], return_counts=True)
        need = -(-percent * (sizes[x] + sizes[found]) // (100 + percent))
        fit = (count + aside >= need) & (100 * sizes[found] >= percent * sizes[x]) & (root[found] != root[x])
        if apart:
            fit &= block[found] != block[x]
        found, count, need = found[fit], count[fit], need[fit]
        # The fullest candidate of each component first: one link spares the others of it.
        best = np.zeros(len(found), bool)
        best[np.lexsort((-count, root[found]))[np.unique(np.sort(root[found]), return_index=True)[1]]] = True
        for now in (best, ~best):
            now = now & (root[found] != root[x])
            some = found[now]
            if not len(some):
                continue
            wanted = (long[:, None] * len(sets) + some[None, :]).ravel()
            spot = np.minimum(np.searchsorted(placed, wanted), len(placed) - 1)
            total = count[now] + (placed[spot] == wanted).reshape(len(long), len(some)).sum(axis=0)
            for y in some[total >= need[now]]:
                if root[y] != root[x]:
                    links.append((docs[x], docs[y]))
                    root[root == root[y]] = root[x]
    return links


def _search(docs: DataFrame, tasks: DataFrame, width: int, percent: int) -> DataFrame:
    """The links found by all tasks, as columns a and b."""
    spark = docs.sparkSession
    wanted = spark.sparkContext.broadcast(seen_filter(tasks.select(F.xxhash64("doc_id")), FILTER_BITS))

    def fetch(batches):
        for batch in slices(batches):
            batch = batch.filter(pa.array(contains(wanted.value, batch.column("h").to_numpy())))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "shingles": [s.tobytes() for s in _sets(batch, width)] if len(batch) else []},
                schema=pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())]))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in pdf["shingles"]]
        found = linked_pairs(pdf["doc_id"].tolist(), sets, pdf["component"], pdf["block"], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    sets = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.col("doc_id").cast("long")).alias("h")).mapInArrow(
        fetch, "doc_id long, shingles binary")
    return tasks.join(sets, "doc_id").groupBy("task").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest doc_id reachable by links.  A text with fewer words is one
    shingle.  A null, empty or wordless text has no shingle and stands alone.
    Other columns are ignored; repeated rows come back repeated; an empty
    table gives an empty result.
    """
    small_batches(docs.sparkSession)
    sketched = cut_lineage(shingle_classes(docs, width))
    classes = cut_lineage(sketched.filter("digest is not null").groupBy("digest")
                          .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    links = cut_lineage(_search(docs, cut_lineage(_tasks(classes, None, FIRST_BANDS)), width, percent))
    labels = connected_components(links)
    more = cut_lineage(_search(docs, cut_lineage(_tasks(classes, labels, BANDS)), width, percent))
    labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = (classes.select("digest", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
