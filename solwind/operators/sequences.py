"""Input windows for the next-hour forecaster.

A window is the previous ``history`` rows of one series (site and split) in
time order, each row the forecaster's features as floats; its label is the
current row's three targets.  Frames count rows, never hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import DRAW_BITS, hash_draw
from solwind.operators.ordering import smallest_by_hash
from solwind.schema import FORECAST_FEATURES, TARGETS

SERIES = ["location_id", "split"]
WINDOW_KEYS = ["location_id", "timestamp", "split"]


def _step(features) -> F.Column:
    return F.array(*[F.col(c).cast("float") for c in features])


def _label(targets) -> F.Column:
    return F.array(*[F.col(c).cast("float") for c in targets])


def sequence_windows(df: DataFrame, features=FORECAST_FEATURES, targets=TARGETS, history: int = 24) -> DataFrame:
    """Every window: for each row with at least ``history`` earlier rows in
    its (site, split) series, x = those rows oldest first, y = its targets.

    One sorted window pass per series: the frame holds ``history`` rows, so
    memory per row is bounded whatever the series length.
    """
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    x = F.collect_list(_step(features)).over(w.rowsBetween(-history, -1))
    return (df.select(*WINDOW_KEYS, x.alias("x"), _label(targets).alias("y"))
            .filter(F.size("x") == history))


def numbered_steps(df: DataFrame, features=FORECAST_FEATURES, targets=TARGETS) -> DataFrame:
    """Rows numbered from 0 within their series, with the step vector and
    the label."""
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    return df.select(*WINDOW_KEYS, (F.row_number().over(w) - 1).alias("_i"),
                     _step(features).alias("_step"), _label(targets).alias("y"))


def series_blocks(numbered: DataFrame, history: int = 24, rows: int = 512) -> DataFrame:
    """Series cut into blocks of ``rows`` rows, each with the ``history`` rows
    before it: location_id, split, block, windows (how many the block holds,
    those with nulls included), ``timestamps`` (of the windows' labels) and
    ``values``, the step and label of all its rows as one flat array, null as NaN.

    Blocks bound what a trainer holds at a time, and hold every window at
    little more than the size of the rows."""
    block = F.floor(F.col("_i") / rows)
    context = (F.col("_i") % rows >= rows - history)
    copies = F.when(context, F.array(block, block + 1)).otherwise(F.array(block))
    values = F.transform(F.concat("_step", "y"), lambda v: F.coalesce(v, F.lit(float("nan")).cast("float")))
    return (numbered.select(*SERIES, F.explode(copies).alias("block"), "_i", "timestamp", values.alias("_values"))
            .groupBy(*SERIES, "block").agg(F.array_sort(F.collect_list(F.struct("_i", "timestamp", "_values"))).alias("_rows"))
            .filter(F.size("_rows") > history)
            .select(*SERIES, "block", (F.size("_rows") - history).cast("long").alias("windows"),
                    F.slice("_rows.timestamp", history + 1, rows).alias("timestamps"), F.flatten("_rows._values").alias("values")))


def sample_window_keys(numbered: DataFrame, split: str, n: int | None, seed: int, history: int = 24) -> DataFrame:
    """Keys of at most ``n`` windows of one split, drawn uniformly without
    replacement by a seeded hash of the key (independent of partitioning).

    The n smallest draws: a bound on the hash pre-filters the candidates, so
    only a little more than n rows are ordered."""
    eligible = numbered.filter((F.col("split") == split) & (F.col("_i") >= history)).select(*WINDOW_KEYS, "_i")
    if n is None:
        return eligible
    draw = hash_draw(seed, *WINDOW_KEYS, purpose="sample")
    return smallest_by_hash(eligible.withColumn("_d", draw), n, F.col("_d"), WINDOW_KEYS,
                            low=0.0, span=2.0 ** DRAW_BITS).drop("_d")


def gather_windows(numbered: DataFrame, keys: DataFrame, history: int = 24, bounded: bool = True) -> DataFrame:
    """Windows (flat ``x_flat`` and ``y``) for the given window keys only.

    Each key asks for its ``history`` preceding rows and itself; the request
    table has (history + 1) rows per key.  With ``bounded`` (the key set is
    capped by a sample size) it is broadcast, so the numbered table is read
    once without a shuffle; otherwise both sides are shuffled on the series.
    """
    need = keys.select(*SERIES, F.col("timestamp").alias("_key_ts"), F.col("_i").alias("_key_i")) \
        .withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(history)))) \
        .withColumn("_i", F.col("_key_i") - F.col("_back"))
    need = F.broadcast(need) if bounded else need
    rows = numbered.select(*SERIES, "_i", "_step", "y").join(need, [*SERIES, "_i"])
    grouped = rows.groupBy(*SERIES, "_key_ts").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_back").alias("b"), F.col("_step").alias("s"))), asc=False)
        .alias("_steps"),
        F.max(F.when(F.col("_back") == 0, F.col("y"))).alias("y"),
    )
    past = F.filter(F.col("_steps"), lambda e: e["b"] > 0)
    return grouped.select(
        "location_id", F.col("_key_ts").alias("timestamp"), "split",
        F.flatten(F.transform(past, lambda e: e["s"])).alias("x_flat"), "y")


def flat_to_nested(df: DataFrame, n_features: int = len(FORECAST_FEATURES), history: int = 24) -> DataFrame:
    """``x_flat`` (history * n_features floats) back to ``x`` (history rows)."""
    rows = F.transform(F.sequence(F.lit(0), F.lit(history - 1)),
                       lambda i: F.slice(F.col("x_flat"), i * n_features + 1, n_features))
    return df.withColumn("x", rows).drop("x_flat")
