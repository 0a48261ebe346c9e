"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold(column: str, folds: int):
    """crc32 of the column as text, modulo ``folds``: the same split in every run and language."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, label: str, per_label: int, seed: int) -> DataFrame:
    """At most ``per_label`` rows of each non-null label, drawn by a hash of doc_id.

    A hash bound taken from the labels' counts leaves about twice as many
    rows as wanted, so that only these are ever ordered.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    span = 1 << 30
    bounds = [F.when(F.col(label) == value, min(span, span * (2 * per_label + 20) // n)) for value, n in counts.items()]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(span))
    few = rows.filter(draw < F.coalesce(*bounds)) if bounds else rows
    rank = F.row_number().over(Window.partitionBy(label).orderBy(draw, "doc_id"))
    return few.withColumn("_rank", rank).filter(F.col("_rank") <= per_label).drop("_rank")
