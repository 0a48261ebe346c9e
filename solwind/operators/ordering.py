"""Global order without a single-partition window.

A running total over a whole table (positions in site-then-time order, a
descending cumulative count over scores, an exact quantile) is computed in
two levels: the table is range-partitioned on the order keys, each range
partition totals its rows, the few partition totals reach the driver (one
number per partition, bounded by the partition count), and every row adds its
partition's offset to a running total inside its own partition.

The range-partitioned table is checkpointed to the shared folder, so the
partition number of each row is fixed even if a task is recomputed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solwind.session import cut_lineage


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def global_prefix(df: DataFrame, order_cols: list, weight: Column | None = None,
                  buckets: int | None = None, descending: bool = False) -> tuple[DataFrame, int]:
    """Add ``_prefix``: the sum of ``weight`` (default 1) over all rows that
    come strictly before each row in ``order_cols`` order.  Returns the frame
    and the grand total.  ``order_cols`` should identify a row uniquely.
    """
    weight = weight if weight is not None else F.lit(1)
    order = [F.col(c).desc() if descending else F.col(c).asc()
             for c in order_cols] if all(isinstance(c, str) for c in order_cols) else order_cols
    n_buckets = _bucket_count(df, buckets)
    ranged = cut_lineage(
        df.withColumn("_w", weight.cast("long"))
        .repartitionByRange(n_buckets, *order)
        .withColumn("_bucket", F.spark_partition_id())
    )
    totals = {r["_bucket"]: int(r["s"] or 0)
              for r in ranged.groupBy("_bucket").agg(F.sum("_w").alias("s")).collect()}
    offsets, running = [], 0
    for b in range(max(totals.keys(), default=-1) + 1):
        offsets.append(running)
        running += totals.get(b, 0)
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_w").over(w), F.lit(0))
    offset_col = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                              F.col("_bucket") + 1) if offsets else F.lit(0).cast("long")
    out = ranged.withColumn("_prefix", (within + offset_col).cast("long")).drop("_w", "_bucket")
    return out, running


def grouped_exact_quantiles(df: DataFrame, value_col: str, probs: list[float],
                            group_col: str | None = None, buckets: int | None = None) -> dict:
    """Exact linearly interpolated quantiles (position ``q * (m - 1)`` among a
    group's ``m`` sorted non-null values), as NumPy's default and DuckDB's
    ``quantile_cont``, for a few groups of any size.

    Spark's exact ``percentile`` holds a whole group in one task; here the
    values are range-partitioned (a row id breaks ties, so one value shared by
    many rows still spreads over partitions), positions come from
    :func:`global_prefix`, and only the rows at the needed positions are read
    back.  Returns ``{group: [value per probability]}`` (key None without
    ``group_col``); groups without values are absent.
    """
    group = F.col(group_col) if group_col else F.lit(None).cast("string")
    vals = (df.filter(F.col(value_col).isNotNull())
            .select(group.alias("_g"), F.col(value_col).cast("double").alias("_v"))
            .withColumn("_tb", F.monotonically_increasing_id()))
    positioned, _ = global_prefix(vals, ["_g", "_v", "_tb"], buckets=buckets)
    spans = positioned.groupBy("_g").agg(F.min("_prefix").alias("start"),
                                         F.count(F.lit(1)).alias("m")).collect()
    plan, needed = {}, set()
    for r in spans:
        start, m = int(r["start"]), int(r["m"])
        plan[r["_g"]] = (start, m)
        for q in probs:
            pos = q * (m - 1)
            lo = int(pos // 1)
            needed.update({start + lo, start + min(lo + 1, m - 1)})
    if not needed:
        return {}
    got = {r["_prefix"]: r["_v"]
           for r in positioned.filter(F.col("_prefix").isin(sorted(needed))).select("_prefix", "_v").collect()}
    out = {}
    for g, (start, m) in plan.items():
        vals_q = []
        for q in probs:
            pos = q * (m - 1)
            lo = int(pos // 1)
            hi = min(lo + 1, m - 1)
            a, b = got[start + lo], got[start + hi]
            vals_q.append(float(a + (b - a) * (pos - lo)))
        out[g] = vals_q
    return out


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float], buckets: int | None = None) -> list:
    """Exact quantiles of one column over the whole table; None when empty."""
    got = grouped_exact_quantiles(df, value_col, probs, None, buckets)
    return got.get(None, [None for _ in probs])


def global_running_sums(df: DataFrame, order: list, weights: dict, buckets: int | None = None) -> DataFrame:
    """Add ``{name}_cum``: the running sum of each weight over all rows up to
    and including each row in ``order`` (a list of sort expressions that
    identifies rows uniquely).

    As :func:`global_prefix`, in two levels: range partitions total their
    rows, the driver turns the per-partition totals (one row per partition)
    into offsets, and each partition runs its own window.
    """
    n_buckets = _bucket_count(df, buckets)
    ranged = cut_lineage(
        df.withColumns({f"_w_{k}": v for k, v in weights.items()})
        .repartitionByRange(n_buckets, *order)
        .withColumn("_bucket", F.spark_partition_id())
    )
    totals = {r["_bucket"]: r for r in ranged.groupBy("_bucket").agg(
        *[F.sum(f"_w_{k}").alias(k) for k in weights]).collect()}
    cols = {}
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for k in weights:
        offsets, running = [], 0
        for b in range(max(totals.keys(), default=-1) + 1):
            offsets.append(running)
            running += (totals[b][k] or 0) if b in totals else 0
        offset_col = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_bucket") + 1)
        cols[f"{k}_cum"] = F.sum(f"_w_{k}").over(w) + offset_col
    return ranged.withColumns(cols).drop("_bucket", *[f"_w_{k}" for k in weights])


def smallest_by_hash(df: DataFrame, n: int, draw: Column, tie_cols: list, total: int | None = None,
                     low: float = -(2.0 ** 63), span: float = 2.0 ** 64) -> DataFrame:
    """The ``n`` rows with the smallest ``draw`` (a hash spread uniformly over
    ``[low, low + span)``, by default a signed 64-bit hash), ties broken by
    ``tie_cols``: a repeatable uniform sample without replacement.

    A plain ``orderBy(draw).limit(n)`` sends every partition's own top ``n``
    to one task, which is partitions x n rows on a large table.  Instead a
    filter keeps the rows whose draw falls below a bound chosen so that
    somewhat more than ``n`` rows are expected to pass (the bound doubles
    until they do); only those candidates are ordered.  Every row below the
    bound is kept, so the result is exactly the ``n`` smallest draws.
    """
    total = df.count() if total is None else total
    if total <= n:
        return df
    frac = min(1.0, (n + 10.0 * math.sqrt(n) + 100.0) / total)
    while True:
        if frac >= 1.0:
            candidates = df
        else:
            bound = int(low + frac * span)
            candidates = df.filter(draw < F.lit(bound))
            if candidates.count() < n:
                frac = min(1.0, frac * 2)
                continue
        return candidates.orderBy(draw, *tie_cols).limit(n)
