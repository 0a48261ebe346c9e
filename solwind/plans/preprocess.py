"""Preprocessing: clean readings to the split, scaled 70-column feature table.

Steps: hourly grid and gap filling of the targets, inserted hours removed
again, calendar block, lags and rolling statistics, site codes, rows with any
missing value dropped, a positional 70/15/15 split, and standardisation of
eight columns with train statistics.

All per-site windows share one exchange on ``location_id``.  The unscaled
table is written once to the shared checkpoint folder, because the split
offsets, the scaler and the output all read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.operators import features as fx
from solwind.operators import timeseries as ts
from solwind.operators.scaling import collect_scaler, scaler_fit, standard_scale
from solwind.operators.splits import chronological_split, positional_split
from solwind.schema import (DETECTOR_FEATURES, FORECAST_FEATURES, LAG_SOURCE_COLUMNS, LAGS, READING_COLUMNS, ROLLING_WINDOWS,
                            SCALED_COLUMNS, TARGETS)
from solwind.session import cut_lineage, run_wide_rows_fast

CALENDAR_COLUMNS = ["hour", "day_of_week", "month", "day_of_year", "is_weekend", "season",
                    "hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos", "is_daytime"]
LAG_COLUMNS = [f"{c}_lag{k}" for c in LAG_SOURCE_COLUMNS for k in LAGS]
ROLLING_COLUMNS = [f"{c}_roll{n}h_{s}" for c in TARGETS for n in ROLLING_WINDOWS for s in ("mean", "std")]
PROCESSED_COLUMNS = [*READING_COLUMNS, "location_code", *CALENDAR_COLUMNS, *LAG_COLUMNS, *ROLLING_COLUMNS]


def filled_observed_rows(clean: DataFrame) -> DataFrame:
    """Observed rows only, with the targets repaired through the hourly grid."""
    return ts.fill_gaps(clean.select(*READING_COLUMNS)).filter(F.col("is_inserted") == 0).drop("is_inserted")


def engineered(clean: DataFrame) -> DataFrame:
    """All 70 processed columns before dropping incomplete rows and scaling."""
    rows = fx.time_features(ts.trailing_features(filled_observed_rows(clean)))
    # Observed rows keep the clean table's sites, so the codes come from the
    # clean rows directly (a pruned scan), not from the filled panel.
    rows = fx.with_location_code(rows, fx.location_codes(clean))
    return rows.select(*PROCESSED_COLUMNS)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in the given (default: all) columns, unchanged."""
    return df.na.drop(how="any", subset=columns)


@dataclass
class Preprocessed:
    unscaled: DataFrame   # 70 columns + split, original units
    scaled: DataFrame     # 70 columns + split, eight columns standardised
    scaler: dict          # {column: (mean, scale)}


def preprocess(clean: DataFrame, split: str = "positional") -> Preprocessed:
    """Run the whole preprocessing on a clean readings table."""
    run_wide_rows_fast(clean.sparkSession)
    complete = cut_lineage(drop_incomplete(engineered(clean)))
    # Positional labels follow from a row's own key, so they need no second copy of the table.
    with_split = positional_split(complete) if split == "positional" else cut_lineage(chronological_split(complete))
    with_split = with_split.select(*PROCESSED_COLUMNS, "split")
    params = collect_scaler(scaler_fit(with_split))
    scaled = standard_scale(with_split, {c: params[c] for c in SCALED_COLUMNS})
    return Preprocessed(unscaled=with_split, scaled=scaled, scaler=params)


_RUNS: dict = {}


def cached_preprocess(spark, key: tuple, clean_factory) -> Preprocessed:
    """One preprocessing run per session and version of the input; its tables are
    saved, so every query that starts from the processed rows reuses them."""
    k = (spark.sparkContext.applicationId, key)
    if k not in _RUNS:
        _RUNS[k] = preprocess(clean_factory())
    return _RUNS[k]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  ``complete`` holds the keys of the
# processed rows that survive the drop of incomplete rows: observed rows with
# filled targets where no reading column and no lag is null (rolling means
# are defined whenever the current target is, and rolling deviations default
# to 0).  It builds on the clean, grid, fill and observed expressions.

_LAG_CHECKS = " AND ".join(
    f'lag({c}, {k}) OVER (PARTITION BY location_id ORDER BY "timestamp") IS NOT NULL'
    for c in LAG_SOURCE_COLUMNS for k in LAGS)

COMPLETE_CTE = ("complete AS (SELECT * FROM observed QUALIFY " + _LAG_CHECKS + " AND "
                + " AND ".join(f"{c} IS NOT NULL" for c in READING_COLUMNS) + ")")

POSITIONAL_CTE = """positioned AS (
  SELECT *, CASE WHEN i < floor(n * 0.70::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val'
                 ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY location_id, "timestamp") - 1 AS i, count(*) OVER () AS n
        FROM complete))"""

POSITIONAL_SPLIT_SQL = 'SELECT location_id, "timestamp", split FROM positioned'

CHRONOLOGICAL_SPLIT_SQL = """SELECT location_id, "timestamp",
  CASE WHEN i < floor(m * 0.70::DOUBLE) THEN 'train' WHEN i < floor(m * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY "timestamp") - 1 AS i,
               count(*) OVER (PARTITION BY location_id) AS m FROM complete)"""

UNION_SPLITS_SQL = "SELECT location_id, \"timestamp\", split FROM positioned WHERE split IN ('train', 'val')"

SCALER_CTE = ("scaler AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg({c}::DOUBLE) AS mean, "
    f"CASE WHEN coalesce(stddev_pop({c}::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop({c}::DOUBLE) END AS scale "
    f"FROM positioned WHERE split = 'train'" for c in SCALED_COLUMNS) + ")")

SCALER_FIT_SQL = 'SELECT "column", mean, scale FROM scaler'

STANDARD_SCALE_SQL = ('SELECT p.location_id, p."timestamp", p.split, ' + ", ".join(
    f"(p.{c}::DOUBLE - (SELECT mean FROM scaler WHERE \"column\" = '{c}')) / "
    f"(SELECT scale FROM scaler WHERE \"column\" = '{c}') AS {c}" for c in SCALED_COLUMNS) + " FROM positioned p")

FEATURE_MANIFEST_SQL = """SELECT s.split, coalesce(c.rows, 0)::BIGINT AS rows, 70 AS n_columns,
  ['solar_power_kw', 'wind_power_kw', 'total_power_kw'] AS target_cols,
  ['ghi_w_m2', 'ambient_temp_c', 'wind_speed_m_s', 'solar_power_kw', 'wind_power_kw', 'total_power_kw',
   'solar_capacity_kw', 'wind_capacity_kw'] AS scaled_cols
  FROM (VALUES ('train'), ('val'), ('test')) s(split)
  LEFT JOIN (SELECT split, count(*) AS rows FROM positioned GROUP BY split) c USING (split)"""

# The whole processed table: observed rows with filled targets, site code,
# calendar block, lags and rolling statistics, incomplete rows dropped, a
# positional split and eight columns standardised with train statistics.

_CALENDAR_SQL = """hour("timestamp")::INTEGER AS hour, (isodow("timestamp") - 1)::INTEGER AS day_of_week,
  month("timestamp")::INTEGER AS month, dayofyear("timestamp")::INTEGER AS day_of_year,
  (isodow("timestamp") - 1 >= 5)::INTEGER AS is_weekend, (month("timestamp") % 12 // 3)::INTEGER AS season,
  sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos,
  sin(2 * pi() * month("timestamp") / 12.0) AS month_sin, cos(2 * pi() * month("timestamp") / 12.0) AS month_cos,
  sin(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_cos,
  (hour("timestamp") >= 6 AND hour("timestamp") < 18)::INTEGER AS is_daytime"""


def engineered_ctes(lag_sql: str, rolling_sql: str) -> tuple[str, ...]:
    """CTEs ``lagged``, ``rolled``, ``codes``, ``engineered``, ``processed_complete``,
    ``processed_positioned`` and ``processed_scaler`` over ``observed``."""
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in PROCESSED_COLUMNS)
    scaler = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", avg({c}::DOUBLE) AS mean, "
        f"CASE WHEN coalesce(stddev_pop({c}::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop({c}::DOUBLE) END AS scale "
        f"FROM processed_positioned WHERE split = 'train'" for c in SCALED_COLUMNS)
    return (
        f"lagged AS ({lag_sql})",
        f"rolled AS ({rolling_sql})",
        "codes AS (SELECT location_id, (row_number() OVER (ORDER BY location_id) - 1)::INTEGER AS location_code "
        "FROM (SELECT DISTINCT location_id FROM clean))",
        "engineered AS (SELECT o.*, c.location_code, " + _CALENDAR_SQL + ", "
        + ", ".join(f"l.{c}" for c in LAG_COLUMNS) + ", " + ", ".join(f"r.{c}" for c in ROLLING_COLUMNS)
        + ' FROM observed o JOIN lagged l USING (location_id, "timestamp") JOIN rolled r USING (location_id, "timestamp")'
        + " JOIN codes c USING (location_id))",
        f"processed_complete AS (SELECT * FROM engineered WHERE {not_null})",
        """processed_positioned AS (
  SELECT *, CASE WHEN i < floor(n * 0.70::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val'
                 ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY location_id, "timestamp") - 1 AS i, count(*) OVER () AS n
        FROM processed_complete))""",
        f"processed_scaler AS ({scaler})",
    )


PROCESSED_SELECT_SQL = "SELECT " + ", ".join(
    (f"(p.{c}::DOUBLE - (SELECT mean FROM processed_scaler WHERE \"column\" = '{c}')) / "
     f"(SELECT scale FROM processed_scaler WHERE \"column\" = '{c}') AS {c}") if c in SCALED_COLUMNS else f"p.{c}"
    for c in PROCESSED_COLUMNS) + ", p.split FROM processed_positioned p"

PROCESSED_CTE = "processed AS (" + PROCESSED_SELECT_SQL + ")"

ALIGN_FEATURES_BODY = ('SELECT p.location_id, p."timestamp", p.split, CASE WHEN s.location_id IS NULL THEN ['
                       + ", ".join("0.0" for _ in DETECTOR_FEATURES) + "] ELSE ["
                       + ", ".join(f"coalesce(s.{c}::DOUBLE, 0.0)" for c in DETECTOR_FEATURES)
                       + '] END AS sf_features FROM processed_positioned p LEFT JOIN sensor s '
                       'ON s.location_id = p.location_id AND s."timestamp" = p."timestamp"')

SEQUENCE_WINDOWS_BODY = ("SELECT location_id, \"timestamp\", split, x, y FROM (SELECT location_id, \"timestamp\", split, "
                         "list([" + ", ".join(f"{c}::FLOAT" for c in FORECAST_FEATURES) + "]) OVER ("
                         "PARTITION BY location_id, split ORDER BY \"timestamp\" "
                         "ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS x, ["
                         + ", ".join(f"{c}::FLOAT" for c in TARGETS) + "] AS y FROM processed) WHERE len(x) = 24")

# Keys of at most 40,000 training windows with the smallest md5 draws (seed 42).
SAMPLE_N_BODY = """SELECT location_id, "timestamp", split FROM (
  SELECT location_id, "timestamp", split,
         row_number() OVER (PARTITION BY location_id, split ORDER BY "timestamp") - 1 AS i FROM processed)
  WHERE split = 'train' AND i >= 24
  ORDER BY ('0x' || substr(md5(concat_ws('|', '42', location_id, "timestamp"::VARCHAR, split, 'sample')), 1, 15))::BIGINT,
           location_id, "timestamp", split
  LIMIT 40000"""
