"""Boilerplate lines: drop lines that many documents share.

Two Bloom filters hold the line keys seen once and seen twice.  Only lines
that the second filter may hold are shuffled, counted exactly by document and
matched back; unique lines, nearly all of a corpus, never move.  Where the
filters fill up, more lines are counted and the result stays the same.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.llm.seen_filters import contains, seen_filter
from solwind.llm.text_arrays import slices, small_batches
from solwind.session import cut_lineage

FILTER_BITS = 1 << 28


def line_keys(text: str | None, min_chars: int) -> list[int | None]:
    """A 64-bit key for each line, None for lines too short to count.

    Case of A-Z and white space around the line make no difference.
    """
    keys = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip()
        long = len(line) >= min_chars and len(line.decode(errors="replace")) >= min_chars
        keys.append(int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "little", signed=True) if long else None)
    return keys


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and others) without the lines found in at least ``min_docs`` documents.

    Lines count as equal without regard to the case of A-Z and surrounding
    white space, once per document, and from ``min_chars`` code points on.
    With ``keep_first`` the document with the smallest doc_id keeps its copies.
    The other lines stay as they are.  Adds n_lines (before) and n_dropped,
    replacing columns of these names.  A null or empty text is one empty line
    and comes back empty.  Each row counts as one document, repeated ones too.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select("doc_id", "text")

    def every_key(batch):
        return np.array([k for t in batch.column("text") for k in set(line_keys(t.as_py(), min_chars)) if k is not None], np.int64)

    repeated = spark.sparkContext.broadcast(seen_filter(rows, FILTER_BITS, times=2, keys=every_key))

    def suspects(batches):
        for batch in slices(batches):
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = [k for k in set(line_keys(text, min_chars)) if k is not None]
                ids += [doc] * len(own)
                keys += own
            table = pa.RecordBatch.from_pydict({"id": ids, "key": keys}, schema=pa.schema([("id", pa.int64()), ("key", pa.int64())]))
            yield table.filter(pa.array(contains(repeated.value, np.array(keys, np.int64))))

    found = cut_lineage(rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(suspects, "id long, key long"))
    # Saved, so that Spark knows its size: it is sent to all tasks if small, else a line of very many documents is split.
    common = cut_lineage(found.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter(F.col("n") >= min_docs))
    hits = found.join(common, "key")
    if keep_first:
        hits = hits.filter(~F.col("id").eqNullSafe(F.col("first")))
    drops = hits.groupBy(F.col("id").alias("_document")).agg(F.collect_set("key").alias("_common_lines"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, common_lines: pd.Series) -> pd.DataFrame:
        out = []
        for text, common in zip(texts, common_lines):
            lines = (text or "").split("\n")
            if common is None:
                out.append((text or "", len(lines), 0))
                continue
            common = set(common)
            kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in common]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    # Marked so that a filter on the results doesn't run it twice.
    clean = clean.asNondeterministic()
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_document")), "left").withColumn("_clean", clean("text", "_common_lines"))
    kept = [F.col("_clean.text").alias("text") if c == "text" else F.col(c)
            for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, "_clean.n_lines", "_clean.n_dropped")
