"""Per-site time-series operators.

Every frame counts rows of one site in time order, never hours, and never
crosses a site.  All operators use the same window specification, so a chain
of them shares one exchange on ``location_id`` and one sort; the clean
readings table is already partitioned and sorted that way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solwind.functions.expressions import round_half_even
from solwind.schema import LAG_SOURCE_COLUMNS, LAGS, READING_COLUMNS, ROLLING_WINDOWS, TARGETS


def site_window(*extra_partition: str):
    return Window.partitionBy("location_id", *extra_partition).orderBy("timestamp")


# ---------------------------------------------------------------------------
# Regular grid and gap filling


def hourly_grid(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per hour from each site's first to its last reading.

    Hours present keep their values and ``is_inserted`` 0; missing hours get
    the site key and timestamp, null elsewhere, and ``is_inserted`` 1.

    No grid is joined back: each reading emits the missing hours between its
    predecessor and itself, then itself.  The work is a single pass of the
    site window, and the output grows only with the inserted hours.
    """
    columns = columns or READING_COLUMNS
    value_cols = [c for c in columns if c not in ("location_id", "timestamp")]
    w = site_window()
    df = df.withColumn("_prev_ts", F.lag("timestamp").over(w))
    prev = F.col("_prev_ts")
    gap_hours = F.timestamp_diff("HOUR", prev, F.col("timestamp"))
    missing = F.when(
        prev.isNotNull() & (gap_hours > 1),
        F.sequence(
            prev + F.expr("INTERVAL 1 HOUR"),
            F.col("timestamp") - F.expr("INTERVAL 1 HOUR"),
            F.expr("INTERVAL 1 HOUR"),
        ),
    ).otherwise(F.array().cast("array<timestamp_ntz>"))
    slots = F.concat(
        F.transform(missing, lambda t: F.struct(t.alias("ts"), F.lit(1).alias("ins"))),
        F.array(F.struct(F.col("timestamp").alias("ts"), F.lit(0).alias("ins"))),
    )
    exploded = df.select("location_id", *value_cols, "timestamp", F.explode(slots).alias("_slot"))
    out = []
    for c in columns:
        if c == "timestamp":
            out.append(F.col("_slot.ts").alias("timestamp"))
        elif c == "location_id":
            out.append(F.col("location_id"))
        else:
            out.append(F.when(F.col("_slot.ins") == 1, F.lit(None).cast(df.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
    out.append(F.col("_slot.ins").cast("int").alias("is_inserted"))
    return exploded.select(*out)


def ffill_limited(df: DataFrame, columns: list[str] | None = None, limit: int = 3,
                  partition: tuple[str, ...] = ()) -> DataFrame:
    """A null takes the nearest non-null value among the ``limit`` preceding
    rows of its site; so only the first ``limit`` rows of any gap are filled."""
    columns = columns or TARGETS
    w = site_window(*partition).rowsBetween(-limit, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def _interpolated(c: str, w) -> Column:
    known = F.when(F.col(c).isNotNull(), F.struct(F.col("timestamp").alias("t"), F.col(c).alias("v")))
    prev = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.expr(
        f"lead(CASE WHEN `{c}` IS NOT NULL THEN named_struct('t', timestamp, 'v', `{c}`) END) "
        f"IGNORE NULLS"
    ).over(w)
    span = F.timestamp_diff("SECOND", prev["t"], nxt["t"]).cast("double")
    part = F.timestamp_diff("SECOND", prev["t"], F.col("timestamp")).cast("double")
    line = prev["v"] + (nxt["v"] - prev["v"]) * part / span
    return F.coalesce(F.col(c), F.when(prev.isNotNull() & nxt.isNotNull(), line), prev["v"], nxt["v"])


def interpolate_time(df: DataFrame, columns: list[str] | None = None,
                     partition: tuple[str, ...] = ()) -> DataFrame:
    """Linear interpolation in time between the neighbouring non-null values;
    before the first value the first is used, after the last the last.

    The next value comes from ``lead ... IGNORE NULLS``, which shares the
    ascending sort, instead of a frame to the end of the partition.
    """
    columns = columns or TARGETS
    w = site_window(*partition)
    return df.withColumns({c: _interpolated(c, w) for c in columns})


def fill_gaps(df: DataFrame) -> DataFrame:
    """Hourly grid, then bounded forward fill, then time interpolation of the
    targets.  Inserted rows keep their site key and ``is_inserted`` 1."""
    return df.transform(hourly_grid).transform(ffill_limited).transform(interpolate_time)


# ---------------------------------------------------------------------------
# Lags and rolling statistics


def lag_columns(columns=LAG_SOURCE_COLUMNS, lags=LAGS, partition: tuple[str, ...] = ()) -> dict:
    w = site_window(*partition)
    return {f"{c}_lag{k}": F.lag(c, k).over(w) for c in columns for k in lags}


def lag_features(df: DataFrame, columns=LAG_SOURCE_COLUMNS, lags=LAGS) -> DataFrame:
    """``{col}_lag{k}``: the value ``k`` rows earlier in the same site."""
    return df.withColumns(lag_columns(columns, lags))


def _exact_mean(c: str, w) -> Column:
    # Two-decimal inputs make many means fall exactly on a 4-decimal tie; a
    # mean exact to ten decimals lets half-even rounding decide ties the same
    # way whatever the summation order.  A frame is summed anew for every row,
    # so whole units and ten-decimal fractions are summed as integers.
    whole = F.floor(c)
    units = F.sum(whole).over(w).cast("decimal(18,0)")
    parts = F.sum(F.round((F.col(c) - whole) * F.lit(1e10)).cast("long")).over(w).cast("decimal(18,0)")
    return (units + parts * F.lit("0.0000000001").cast("decimal(10,10)")) / F.count(c).over(w).cast("decimal(3,0)")


def rolling_columns(columns=TARGETS, windows=ROLLING_WINDOWS, digits: int = 4,
                    partition: tuple[str, ...] = ()) -> dict:
    out = {}
    for c in columns:
        for n in windows:
            w = site_window(*partition).rowsBetween(1 - n, 0)
            mean = F.bround(_exact_mean(c, w), digits).cast("double")
            std = round_half_even(F.coalesce(F.stddev_samp(c).over(w), F.lit(0.0)), digits)
            out[f"{c}_roll{n}h_mean"] = mean
            out[f"{c}_roll{n}h_std"] = std
    return out


def _rounded_mean(whole: Column, parts: Column, n: Column, digits: int) -> Column:
    """The mean, rounded half to even, of ``n`` values whose whole units and
    ten-decimal fractions sum to the integers ``whole`` and ``parts``."""
    scale, unit = 10 ** digits, 10 ** (10 - digits)
    scaled = whole * F.lit(scale) + F.floor(parts / F.lit(unit))
    rest = F.pmod(scaled, n)
    quotient = (scaled - rest) / n
    over = F.lit(2) * (rest * F.lit(unit) + F.pmod(parts, F.lit(unit))) - n * F.lit(unit)
    up = F.when(over > 0, F.lit(1.0)).when(over == 0, F.pmod(quotient, F.lit(2.0))).otherwise(F.lit(0.0))
    # Sums this large have no such digits, and scaled they would pass 64 bits.
    large = F.abs(whole) >= F.lit(2 ** 62 // scale)
    return F.when(n == 0, F.lit(None).cast("double")).when(large, whole / n).otherwise((quotient + up) / F.lit(float(scale)))


def rolling_features(df: DataFrame, columns=TARGETS, windows=ROLLING_WINDOWS, digits: int = 4) -> DataFrame:
    """Trailing ``n``-row mean and sample std including the current row;
    partial frames allowed, nulls ignored, std 0 below two values, 4 dp.

    Equal to :func:`rolling_columns`, but means come from running totals: what a
    frame sums to is the total at its end less that before its start, so the work
    per row doesn't grow with the frame.  Totals are integers and thus exact."""
    w = site_window()
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    totals, before, means = {}, {}, {}
    for c in columns:
        whole = F.floor(c)
        parts = F.floor((F.col(c) - whole) * F.lit(1e10) + F.lit(0.5))
        totals |= {f"_{c}_whole": F.coalesce(F.sum(whole).over(so_far), F.lit(0)),
                   f"_{c}_parts": F.coalesce(F.sum(parts).over(so_far), F.lit(0)), f"_{c}_n": F.count(c).over(so_far)}
        for n in windows:
            sums = [f"_{c}_{k}" for k in ("whole", "parts", "n")]
            before |= {f"{s}_{n}": F.col(s) - F.coalesce(F.lag(s, n).over(w), F.lit(0)) for s in sums}
            means[f"{c}_roll{n}h_mean"] = _rounded_mean(*[F.col(f"{s}_{n}") for s in sums], digits)
    every = rolling_columns(columns, windows, digits)
    deviations = {name: column for name, column in every.items() if name not in means}
    return df.withColumns(totals | deviations).withColumns(before).withColumns(means).select(*df.columns, *every)


def _mean_and_deviation(frame: np.ndarray, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of each column of ``frame`` without its NaNs,
    rounded as in :func:`rolling_columns`; the mean of no value is NaN."""
    known = ~np.isnan(frame)
    n = known.sum(axis=0)
    some = np.maximum(n, 1)
    values = np.where(known, frame, 0.0)
    dev = np.where(known, values - values.sum(axis=0) / some, 0.0)
    std = np.where(n > 1, np.sqrt((dev * dev).sum(axis=0) / np.maximum(n - 1, 1)), 0.0)
    # Half-even rounding of the exact mean, in integers as in _rounded_mean.
    floors = np.floor(values)
    whole = np.clip(floors, -2.0 ** 62, 2.0 ** 62).astype(np.int64).sum(axis=0)
    parts = np.floor((values - floors) * 1e10 + 0.5).astype(np.int64).sum(axis=0)
    scale, unit = 10 ** digits, 10 ** (10 - digits)
    quotient, rest = np.divmod(whole * scale + parts // unit, some)
    over = 2 * (rest * unit + parts % unit) - some * unit
    mean = (quotient + np.where(over == 0, quotient % 2, over > 0)) / scale
    mean = np.where(np.abs(whole) >= 2 ** 62 // scale, values.sum(axis=0) / some, mean)
    return np.where(n > 0, mean, np.nan), np.rint(std * scale) / scale


def trailing_features(df: DataFrame, lag_sources=LAG_SOURCE_COLUMNS, lags=LAGS, columns=TARGETS, windows=ROLLING_WINDOWS,
                      digits: int = 4) -> DataFrame:
    """All :func:`lag_features` and :func:`rolling_features` of a table at once.

    A chain of window functions copies the growing row once per step and sums
    each frame anew for every row.  Here one window numbers the rows of each
    site, which also brings them together in time order, and the features of a
    whole batch of rows are computed at once.  A batch needs no more than the
    last few rows before it, so memory doesn't grow with a site's series."""
    added = [*(f"{c}_lag{k}" for c in lag_sources for k in lags), *(f"{c}_roll{n}h_{s}" for c in columns for n in windows for s in ("mean", "std"))]
    sources = list(dict.fromkeys([*lag_sources, *columns]))
    names, reach = df.columns, max(*lags, *windows)

    def run(batches):
        held = {c: np.full(reach, np.nan) for c in sources}
        for batch in batches:
            rows = batch.num_rows
            earlier = batch.column("_earlier").to_numpy()
            for c in sources:
                held[c] = np.concatenate([held[c][-reach:], batch.column(c).to_numpy(zero_copy_only=False).astype(float)])

            def back(c, k, rows=rows, earlier=earlier):
                return np.where(earlier >= k, held[c][reach - k:reach - k + rows], np.nan)

            found = [back(c, k) for c in lag_sources for k in lags]
            for c in columns:
                recent = np.stack([back(c, k) for k in range(max(windows))])
                found += [x for n in windows for x in _mean_and_deviation(recent[:n], digits)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(pa.array(x, from_pandas=True) for x in found)],
                                             names=[*names, *added])

    numbered = df.withColumn("_earlier", F.row_number().over(site_window()) - 1)
    return numbered.mapInArrow(run, T.StructType([*df.schema.fields, *(T.StructField(c, T.DoubleType()) for c in added)]))


# ---------------------------------------------------------------------------
# Detector features from sensor behaviour

DELTA_SOURCES = {"solar_delta": "solar_power_kw", "wind_delta": "wind_power_kw", "ghi_delta": "ghi_w_m2"}
SENSOR_ROLLING_SOURCES = ["solar_power_kw", "wind_power_kw", "ghi_w_m2"]


def abs_delta_columns() -> dict:
    w = site_window()
    return {
        name: F.coalesce(F.abs(F.col(src) - F.lag(src).over(w)), F.lit(0.0))
        for name, src in DELTA_SOURCES.items()
    }


def abs_delta(df: DataFrame) -> DataFrame:
    """Absolute change from the previous row; 0 when undefined."""
    return df.withColumns(abs_delta_columns())


def sensor_rolling_columns(n: int = 6) -> dict:
    w = site_window().rowsBetween(1 - n, 0)
    out = {}
    for c in SENSOR_ROLLING_SOURCES:
        out[f"{c}_rstd{n}"] = F.coalesce(F.stddev_samp(c).over(w), F.lit(0.0))
    for c in SENSOR_ROLLING_SOURCES:
        out[f"{c}_rmean{n}"] = F.coalesce(F.avg(c).over(w), F.lit(0.0))
    return out


def sensor_rolling(df: DataFrame, n: int = 6) -> DataFrame:
    """Trailing six-row sample std and mean, unrounded, 0 where undefined."""
    return df.withColumns(sensor_rolling_columns(n))


STUCK_SOURCES = {"solar_zero_delta": "solar_power_kw", "wind_zero_delta": "wind_power_kw"}


def stuck_flag_columns(threshold: float = 0.01) -> tuple[dict, dict]:
    """Two stages: the raw (unfilled) deltas, then the flags over them."""
    w = site_window()
    deltas = {f"_d_{name}": F.abs(F.col(src) - F.lag(src).over(w)) for name, src in STUCK_SOURCES.items()}
    w3 = site_window().rowsBetween(-2, 0)
    flags = {
        name: F.when(F.sum(f"_d_{name}").over(w3) < threshold, F.lit(1.0)).otherwise(F.lit(0.0))
        for name in STUCK_SOURCES
    }
    return deltas, flags


def stuck_flags(df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """1.0 when the non-null absolute changes over the current and two
    preceding rows sum to below ``threshold``; 0.0 otherwise, on a site's
    first row, and when the window has no change at all."""
    deltas, flags = stuck_flag_columns(threshold)
    return df.withColumns(deltas).withColumns(flags).drop(*deltas.keys())


# ---------------------------------------------------------------------------
# Cleaning


def mask_and_impute(df: DataFrame, flag_col: str = "pred_anomaly", columns=TARGETS,
                    partition: tuple[str, ...] = ("split",)) -> DataFrame:
    """Blank the targets where ``flag_col`` is 1 and fill each from the
    latest earlier unflagged non-null value of the site (and split), else
    the earliest later one; unflagged rows keep their values, and a series
    with no usable value stays null."""
    w = site_window(*partition)
    flagged = F.col(flag_col) == 1
    masked = df.withColumns({c: F.when(flagged, F.lit(None).cast("double")).otherwise(F.col(c)) for c in columns})
    filled = {}
    for c in columns:
        before = F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        after = F.expr(f"lead(`{c}`) IGNORE NULLS").over(w)
        filled[c] = F.when(flagged, F.coalesce(before, after)).otherwise(F.col(c))
    return masked.withColumns(filled)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the clean-readings expression.

_W = 'OVER (PARTITION BY location_id ORDER BY "timestamp"'

ABS_DELTA_SQL = f"""SELECT location_id, "timestamp",
  coalesce(abs(solar_power_kw - lag(solar_power_kw) {_W})), 0.0) AS solar_delta,
  coalesce(abs(wind_power_kw - lag(wind_power_kw) {_W})), 0.0) AS wind_delta,
  coalesce(abs(ghi_w_m2 - lag(ghi_w_m2) {_W})), 0.0) AS ghi_delta FROM clean"""

SENSOR_ROLLING_SQL = f"""SELECT location_id, "timestamp",
  coalesce(stddev_samp(solar_power_kw) {_W} ROWS 5 PRECEDING), 0.0) AS solar_power_kw_rstd6,
  coalesce(stddev_samp(wind_power_kw) {_W} ROWS 5 PRECEDING), 0.0) AS wind_power_kw_rstd6,
  coalesce(stddev_samp(ghi_w_m2) {_W} ROWS 5 PRECEDING), 0.0) AS ghi_w_m2_rstd6,
  coalesce(avg(solar_power_kw) {_W} ROWS 5 PRECEDING), 0.0) AS solar_power_kw_rmean6,
  coalesce(avg(wind_power_kw) {_W} ROWS 5 PRECEDING), 0.0) AS wind_power_kw_rmean6,
  coalesce(avg(ghi_w_m2) {_W} ROWS 5 PRECEDING), 0.0) AS ghi_w_m2_rmean6 FROM clean"""

STUCK_FLAGS_SQL = f"""SELECT location_id, "timestamp",
  CASE WHEN sum(ds) {_W} ROWS 2 PRECEDING) < 0.01 THEN 1.0 ELSE 0.0 END AS solar_zero_delta,
  CASE WHEN sum(dw) {_W} ROWS 2 PRECEDING) < 0.01 THEN 1.0 ELSE 0.0 END AS wind_zero_delta
  FROM (SELECT *, abs(solar_power_kw - lag(solar_power_kw) {_W})) AS ds,
               abs(wind_power_kw - lag(wind_power_kw) {_W})) AS dw FROM clean)"""

HOURLY_GRID_CTE = """grid AS (
  SELECT g."timestamp", g.location_id, c.latitude, c.solar_capacity_kw, c.wind_capacity_kw, c.ghi_w_m2,
         c.ambient_temp_c, c.wind_speed_m_s, c.solar_power_kw, c.wind_power_kw, c.total_power_kw,
         c.anomaly, c.anomaly_type, CASE WHEN c.location_id IS NULL THEN 1 ELSE 0 END::INTEGER AS is_inserted
  FROM (SELECT location_id, unnest(generate_series(min("timestamp"), max("timestamp"), INTERVAL 1 HOUR)) AS "timestamp"
        FROM clean GROUP BY location_id) g
  LEFT JOIN clean c ON c.location_id = g.location_id AND c."timestamp" = g."timestamp")"""

HOURLY_GRID_SQL = "SELECT * FROM grid"

FFILL_CTE = f"""ffilled AS (
  SELECT * REPLACE (
    last_value(solar_power_kw IGNORE NULLS) {_W} ROWS 3 PRECEDING) AS solar_power_kw,
    last_value(wind_power_kw IGNORE NULLS) {_W} ROWS 3 PRECEDING) AS wind_power_kw,
    last_value(total_power_kw IGNORE NULLS) {_W} ROWS 3 PRECEDING) AS total_power_kw)
  FROM grid)"""

FFILL_LIMITED_SQL = 'SELECT location_id, "timestamp", solar_power_kw, wind_power_kw, total_power_kw FROM ffilled'


def _interp_sql(c: str) -> str:
    prev_t = f"last_value(CASE WHEN {c} IS NOT NULL THEN epoch(\"timestamp\") END IGNORE NULLS) {_W} ROWS UNBOUNDED PRECEDING)"
    prev_v = f"last_value({c} IGNORE NULLS) {_W} ROWS UNBOUNDED PRECEDING)"
    next_t = (f"first_value(CASE WHEN {c} IS NOT NULL THEN epoch(\"timestamp\") END IGNORE NULLS) {_W} "
              f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    next_v = f"first_value({c} IGNORE NULLS) {_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    line = f"{prev_v} + ({next_v} - {prev_v}) * (epoch(\"timestamp\") - {prev_t}) / ({next_t} - {prev_t})"
    return f"coalesce({c}, CASE WHEN {prev_v} IS NOT NULL AND {next_v} IS NOT NULL THEN {line} END, {prev_v}, {next_v}) AS {c}"


INTERPOLATED_CTE = ("interpolated AS (SELECT * REPLACE (" + ", ".join(_interp_sql(c) for c in TARGETS)
                    + ") FROM ffilled)")

INTERPOLATE_TIME_SQL = 'SELECT location_id, "timestamp", solar_power_kw, wind_power_kw, total_power_kw FROM interpolated'

FILL_GAPS_SQL = "SELECT * FROM interpolated"

OBSERVED_FILLED_CTE = "observed AS (SELECT * EXCLUDE (is_inserted) FROM interpolated WHERE is_inserted = 0)"

LAG_FEATURES_SQL = ('SELECT location_id, "timestamp", '
                    + ", ".join(f"lag({c}, {k}) {_W}) AS {c}_lag{k}" for c in LAG_SOURCE_COLUMNS for k in LAGS)
                    + " FROM observed")


def _roll_parts_sql(c: str, n: int) -> str:
    frame = f"{_W} ROWS {n - 1} PRECEDING)"
    return (f"sum({c}::DECIMAL(38,10)) {frame} * 10000 AS {c}_{n}_t, count({c}) {frame} AS {c}_{n}_n, "
            f"round_even(coalesce(stddev_samp({c}) {frame}, 0.0), 4) AS {c}_roll{n}h_std")


def _roll_mean_sql(c: str, n: int) -> str:
    # Exact half-even rounding of t / n: the quotient q, then the remainder
    # decides, so a mean exactly on a tie is not left to double rounding.
    t, k = f"{c}_{n}_t", f"{c}_{n}_n"
    q = f"floor({t}::DOUBLE / {k})"
    r = f"({t} - ({q})::DECIMAL(38,10) * {k})"
    return (f"CASE WHEN {k} = 0 THEN NULL WHEN 2 * {r} > {k} THEN {q} + 1 "
            f"WHEN 2 * {r} = {k} THEN {q} + abs({q}::BIGINT % 2) ELSE {q} END / 10000.0 AS {c}_roll{n}h_mean")


ROLLING_FEATURES_SQL = ('SELECT location_id, "timestamp", '
                        + ", ".join(f"{_roll_mean_sql(c, n)}, {c}_roll{n}h_std" for c in TARGETS for n in ROLLING_WINDOWS)
                        + ' FROM (SELECT location_id, "timestamp", '
                        + ", ".join(_roll_parts_sql(c, n) for c in TARGETS for n in ROLLING_WINDOWS)
                        + " FROM observed)")
