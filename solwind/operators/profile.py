"""Descriptive aggregates over a clean readings table.

These are the tables behind the exploratory report: volumes, time range,
fault shares, per-site and per-plant roll-ups, profiles by season and hour,
histograms, correlations and percentiles.  All are partial aggregates (a
large plant or site costs one row per partition in the shuffle) except the
exact per-site percentile, whose groups are bounded by the hours in a site's
series; global quantiles use the distributed helper in ``ordering``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import normalise_location, round_half_even, season_of_month
from solwind.functions.sizing import broadcast_if_small
from solwind.operators.histogram import density_histogram
from solwind.operators.ordering import grouped_exact_quantiles
from solwind.schema import CLEAN_READINGS_COLUMNS, MEASURE_COLUMNS, READING_COLUMNS, TARGETS


def _exact_avg(c) -> F.Column:
    # Decimal sums are exact, so results do not depend on partitioning.
    return F.avg(F.col(c).cast("decimal(28,10)"))


def _exact_sum(c) -> F.Column:
    return F.sum(F.col(c).cast("decimal(30,10)"))


def month_label(ts="timestamp") -> F.Column:
    return F.date_format(F.col(ts), "yyyy-MM")


def load_profile(clean: DataFrame) -> DataFrame:
    """Row and column counts, distinct sites, first and last date."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(READING_COLUMNS)).cast("int").alias("n_columns"),
        F.countDistinct("location_id").alias("n_sites"),
        F.to_date(F.min("timestamp")).alias("first_date"),
        F.to_date(F.max("timestamp")).alias("last_date"),
    )


def dataset_manifest(clean: DataFrame) -> DataFrame:
    """One-row description: size, sorted site list, range, frequency, faults.

    A per-site partial table comes first (the clean table is already
    partitioned by site, so this does not shuffle); the single final row is
    assembled from it.
    """
    per_site = clean.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.count_if(F.col("anomaly") == 1).alias("a"),
    )
    totals = per_site.agg(
        F.sum("n").alias("total_rows"),
        F.array_sort(F.collect_list("location_id")).alias("sites"),
        F.count(F.lit(1)).alias("n_sites"),
        F.min("lo").alias("start"),
        F.max("hi").alias("end"),
        F.sum("a").alias("anomaly_count"),
    )
    return totals.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"), "sites", "n_sites", "start", "end",
        F.lit("h").alias("freq"),
        (F.col("total_rows").cast("double") / F.col("n_sites").cast("double")).alias("hours_per_site"),
        F.col("anomaly_count").cast("long").alias("anomaly_count"),
        round_half_even(F.lit(100.0) * F.col("anomaly_count") / F.col("total_rows"), 2).alias("anomaly_pct"),
        F.array(*[F.lit(c) for c in READING_COLUMNS]).alias("columns"),
    )


def anomaly_type_counts(clean: DataFrame) -> DataFrame:
    """Anomalous rows per fault type; rank 1 is the largest, ties by name."""
    counts = clean.filter(F.col("anomaly") == 1).groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("anomaly_type"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def summary_stats(clean: DataFrame) -> DataFrame:
    """Per target: mean, sample std, min, max and exact median (2 dp), with
    the table-wide row count, date range, fault count, share and per-type
    counts repeated on each row.  The table-wide values are one aggregate
    row and at most one count per fault type, read back as literals."""
    long = clean.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("v")) for t in TARGETS
    ])).alias("s")).select("s.target", "s.v")
    medians = grouped_exact_quantiles(long, "v", [0.5], group_col="target")
    table = clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.to_date(F.min("timestamp")).alias("start_date"),
        F.to_date(F.max("timestamp")).alias("end_date"),
        F.count_if(F.col("anomaly") == 1).alias("anomaly_count"),
    ).first()
    types = clean.filter(F.col("anomaly") == 1).groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("n")).collect()
    type_map = F.create_map(*[x for r in types for x in (F.lit(r["anomaly_type"]), F.lit(r["n"]).cast("long"))]) \
        if types else F.create_map().cast("map<string,bigint>")
    total = table["total_rows"]
    pct = None if not total else table["anomaly_count"] * 100.0 / total
    median_map = F.create_map(*[x for t in TARGETS for x in (F.lit(t), F.lit(medians.get(t, [None])[0]).cast("double"))])
    return long.groupBy("target").agg(
        F.bround(F.avg(F.col("v").cast("decimal(28,10)")), 2).cast("double").alias("mean"),
        round_half_even(F.stddev_samp("v"), 2).alias("std"),
        round_half_even(F.min("v"), 2).alias("min"),
        round_half_even(F.max("v"), 2).alias("max"),
    ).select(
        "target", "mean", "std", "min", "max",
        round_half_even(median_map[F.col("target")], 2).alias("median"),
        F.lit(total).cast("long").alias("total_rows"),
        F.lit(table["start_date"]).cast("date").alias("start_date"),
        F.lit(table["end_date"]).cast("date").alias("end_date"),
        F.lit(table["anomaly_count"]).cast("long").alias("anomaly_count"),
        round_half_even(F.lit(pct).cast("double"), 2).alias("anomaly_pct"),
        type_map.alias("type_counts"),
    )


def site_summary(clean: DataFrame) -> DataFrame:
    """Per site: rows, anomalies, anomaly rate, mean solar, wind and flag (3 dp)."""
    return clean.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("anomaly") == 1).alias("anomalies"),
        F.avg(F.col("anomaly").cast("double")).alias("_flag"),
        _exact_avg("solar_power_kw").alias("_solar"),
        _exact_avg("wind_power_kw").alias("_wind"),
    ).select(
        "location_id", "rows", "anomalies",
        round_half_even(F.col("anomalies") / F.col("rows"), 3).alias("anomaly_rate"),
        F.bround("_solar", 3).cast("double").alias("mean_solar_kw"),
        F.bround("_wind", 3).cast("double").alias("mean_wind_kw"),
        round_half_even("_flag", 3).alias("mean_flag"),
    )


def sorted_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in site-then-time order with their rank.  Each
    partition keeps only its own first ``n`` rows before the merge."""
    top = clean.select(*CLEAN_READINGS_COLUMNS).orderBy("location_id", "timestamp").limit(n)
    w = Window.orderBy("location_id", "timestamp")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def monthly_energy(clean: DataFrame) -> DataFrame:
    """Solar and wind MWh per month: each row counts as one hour."""
    return clean.groupBy(month_label().alias("month")).agg(
        (_exact_sum("solar_power_kw") / 1000).cast("double").alias("solar_mwh"),
        (_exact_sum("wind_power_kw") / 1000).cast("double").alias("wind_mwh"),
    )


def plant_energy(clean: DataFrame, sites: DataFrame, plants: DataFrame) -> DataFrame:
    """Monthly MWh per plant with the number of reporting sites.

    Plants and sites are small, size-checked broadcasts.  The aggregate is
    partial, so a plant that owns a large share of all rows still sends one
    row per (month, site) and partition through the shuffle.
    """
    site_plant = broadcast_if_small(sites.select(normalise_location("location_id").alias("location_id"), "plant_id"))
    plant_names = broadcast_if_small(plants.select("plant_id", "plant_name"))
    per_site = (
        clean.join(site_plant, "location_id")
        .groupBy("plant_id", month_label().alias("month"), "location_id")
        .agg(_exact_sum("solar_power_kw").alias("_s"), _exact_sum("wind_power_kw").alias("_w"))
    )
    return (
        per_site.groupBy("plant_id", "month")
        .agg(
            (F.sum("_s") / 1000).cast("double").alias("solar_mwh"),
            (F.sum("_w") / 1000).cast("double").alias("wind_mwh"),
            F.count(F.lit(1)).alias("n_sites"),
        )
        .join(plant_names, "plant_id", "left")
        .select("plant_id", "month", "plant_name",
                F.coalesce("solar_mwh", F.lit(0.0)).alias("solar_mwh"),
                F.coalesce("wind_mwh", F.lit(0.0)).alias("wind_mwh"), "n_sites")
    )


def capacity_factor(clean: DataFrame) -> DataFrame:
    """Per site and month: reported hours and the capacity factor of each
    technology, mean power over the reported hours divided by nameplate
    capacity (null for a technology the site does not have).  A partial
    aggregate per (site, month)."""
    def factor(power: str, cap: str) -> F.Column:
        return F.when(F.max(cap) > 0, F.avg(power) / F.max(cap).cast("double"))
    return clean.groupBy("location_id", month_label().alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        factor("solar_power_kw", "solar_capacity_kw").alias("solar_cf"),
        factor("wind_power_kw", "wind_capacity_kw").alias("wind_cf"),
    )


def monthly_anomaly_counts(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("anomaly") == 1).groupBy(month_label().alias("month")) \
        .agg(F.count(F.lit(1)).alias("anomalies"))


def seasonal_profile(clean: DataFrame) -> DataFrame:
    """Mean solar and wind by (season, hour), sites pooled."""
    return clean.groupBy(
        season_of_month(F.month("timestamp")).alias("season"),
        F.hour("timestamp").cast("int").alias("hour"),
    ).agg(
        _exact_avg("solar_power_kw").cast("double").alias("mean_solar_kw"),
        _exact_avg("wind_power_kw").cast("double").alias("mean_wind_kw"),
    )


def target_histograms(clean: DataFrame) -> DataFrame:
    """Density histograms per (target, anomaly): 60 bins normal, 40 anomalous."""
    long = clean.select("anomaly", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("v")) for t in TARGETS
    ])).alias("s")).select("s.target", "anomaly", "s.v")
    bins = F.when(F.col("anomaly") == 1, F.lit(40)).otherwise(F.lit(60))
    return density_histogram(long, "v", ["target", "anomaly"], bins)


def correlation_matrix(clean: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are non-null;
    null below two rows or for a constant column; diagonal 1 where defined.

    ``corr`` raises on constant columns under ANSI mode, so r is built from
    the co-moment aggregates with a guarded division, in one pass.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        aggs += [
            F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy{i}"),
            F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx{i}"),
            F.regr_syy(F.col(b), F.col(a)).alias(f"syy{i}"),
            F.regr_count(F.col(b), F.col(a)).alias(f"n{i}"),
        ]
    row = clean.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        defined = (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0)
        r = F.try_divide(F.col(f"sxy{i}"), F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        r = F.when(defined, F.lit(1.0) if a == b else r)
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.r")


def site_p95(clean: DataFrame, q: float = 0.95) -> DataFrame:
    """Exact per-site percentile (linear interpolation), night zeros included.
    A site's series is bounded by the hours in the span, so each group fits
    one task."""
    return clean.groupBy("location_id").agg(
        F.percentile("solar_power_kw", q).alias("p95_solar_kw"),
        F.percentile("wind_power_kw", q).alias("p95_wind_kw"),
    )


def site_p95_approx(clean: DataFrame, q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Approximate per-site percentile from a mergeable sketch; rank error at
    most ``1 / accuracy`` of the site's values."""
    return clean.groupBy("location_id").agg(
        F.percentile_approx("solar_power_kw", q, accuracy).cast("double").alias("p95_solar_kw"),
        F.percentile_approx("wind_power_kw", q, accuracy).cast("double").alias("p95_wind_kw"),
    )


def leading_period(clean: DataFrame, t0: _dt.datetime | None, days: int = 30) -> DataFrame:
    """Rows before ``t0 + days`` (t0 = first timestamp), all sites.

    With ``t0`` a literal, the time filter passes through the de-duplication
    down to the Parquet scan.
    """
    cols = ["location_id", "timestamp", *TARGETS, "anomaly", "anomaly_type"]
    if t0 is None:
        return clean.select(*cols).limit(0)
    bound = t0 + _dt.timedelta(days=days)
    return clean.filter(F.col("timestamp") < F.lit(bound).cast("timestamp_ntz")).select(*cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the aggregates above, over the raw
# tables; each starts from the clean-readings expression.

LOAD_PROFILE_SQL = """SELECT count(*)::BIGINT AS n_rows, 13::INTEGER AS n_columns,
  count(DISTINCT location_id)::BIGINT AS n_sites, min("timestamp")::DATE AS first_date,
  max("timestamp")::DATE AS last_date FROM clean"""

DATASET_MANIFEST_SQL = """SELECT count(*)::BIGINT AS total_rows, list_sort(list(DISTINCT location_id)) AS sites,
  count(DISTINCT location_id)::BIGINT AS n_sites, min("timestamp") AS start, max("timestamp") AS "end",
  'h' AS freq, count(*)::DOUBLE / count(DISTINCT location_id) AS hours_per_site,
  count(*) FILTER (WHERE anomaly = 1)::BIGINT AS anomaly_count,
  round_even(100.0 * count(*) FILTER (WHERE anomaly = 1) / count(*), 2) AS anomaly_pct,
  ['timestamp','location_id','latitude','solar_capacity_kw','wind_capacity_kw','ghi_w_m2','ambient_temp_c',
   'wind_speed_m_s','solar_power_kw','wind_power_kw','total_power_kw','anomaly','anomaly_type'] AS columns
  FROM clean"""

SITE_SUMMARY_SQL = """SELECT location_id, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE anomaly = 1)::BIGINT AS anomalies,
  round_even(count(*) FILTER (WHERE anomaly = 1)::DOUBLE / count(*) * 1000, 0) / 1000 AS anomaly_rate,
  round_even(avg(solar_power_kw::DECIMAL(28,10)), 3) AS mean_solar_kw,
  round_even(avg(wind_power_kw::DECIMAL(28,10)), 3) AS mean_wind_kw,
  round_even(avg(anomaly::DOUBLE) * 1000, 0) / 1000 AS mean_flag
  FROM clean GROUP BY location_id"""

SORTED_PREVIEW_SQL = """SELECT *, row_number() OVER (ORDER BY location_id, "timestamp")::INTEGER AS rank
  FROM clean ORDER BY location_id, "timestamp" LIMIT 5"""

MONTHLY_ENERGY_SQL = """SELECT strftime("timestamp", '%Y-%m') AS month,
  (sum(solar_power_kw::DECIMAL(30,10)) / 1000)::DOUBLE AS solar_mwh,
  (sum(wind_power_kw::DECIMAL(30,10)) / 1000)::DOUBLE AS wind_mwh
  FROM clean GROUP BY 1"""

PLANT_ENERGY_SQL = """SELECT s.plant_id, strftime(c."timestamp", '%Y-%m') AS month, p.plant_name,
  coalesce((sum(c.solar_power_kw::DECIMAL(30,10)) / 1000)::DOUBLE, 0.0) AS solar_mwh,
  coalesce((sum(c.wind_power_kw::DECIMAL(30,10)) / 1000)::DOUBLE, 0.0) AS wind_mwh,
  count(DISTINCT c.location_id)::BIGINT AS n_sites
  FROM clean c JOIN (SELECT upper(trim(location_id)) AS location_id, plant_id FROM sites) s USING (location_id)
  LEFT JOIN plants p ON p.plant_id = s.plant_id
  GROUP BY s.plant_id, 2, p.plant_name"""

CAPACITY_FACTOR_SQL = """SELECT location_id, strftime("timestamp", '%Y-%m') AS month, count(*)::BIGINT AS hours,
  CASE WHEN max(solar_capacity_kw) > 0 THEN avg(solar_power_kw) / max(solar_capacity_kw) END AS solar_cf,
  CASE WHEN max(wind_capacity_kw) > 0 THEN avg(wind_power_kw) / max(wind_capacity_kw) END AS wind_cf
  FROM clean GROUP BY 1, 2"""

MONTHLY_ANOMALY_COUNTS_SQL = """SELECT strftime("timestamp", '%Y-%m') AS month, count(*)::BIGINT AS anomalies
  FROM clean WHERE anomaly = 1 GROUP BY 1"""

ANOMALY_TYPE_COUNTS_SQL = """SELECT anomaly_type, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, anomaly_type)::INTEGER AS rank
  FROM clean WHERE anomaly = 1 GROUP BY anomaly_type"""

SEASONAL_PROFILE_SQL = """SELECT (month("timestamp") % 12 // 3)::INTEGER AS season, hour("timestamp")::INTEGER AS hour,
  avg(solar_power_kw::DECIMAL(28,10))::DOUBLE AS mean_solar_kw,
  avg(wind_power_kw::DECIMAL(28,10))::DOUBLE AS mean_wind_kw
  FROM clean GROUP BY 1, 2"""

SITE_P95_SQL = """SELECT location_id, quantile_cont(solar_power_kw, 0.95) AS p95_solar_kw,
  quantile_cont(wind_power_kw, 0.95) AS p95_wind_kw FROM clean GROUP BY location_id"""

LEADING_PERIOD_SQL = """SELECT location_id, "timestamp", solar_power_kw, wind_power_kw, total_power_kw, anomaly, anomaly_type
  FROM clean WHERE "timestamp" < (SELECT min("timestamp") FROM clean) + INTERVAL 30 DAY"""

SUMMARY_STATS_SQL = """SELECT t.target,
  round_even(avg(t.v::DECIMAL(28,10)), 2) AS mean, round_even(stddev_samp(t.v), 2) AS std,
  round_even(min(t.v), 2) AS min, round_even(max(t.v), 2) AS max,
  round_even(quantile_cont(t.v, 0.5), 2) AS median,
  (SELECT count(*) FROM clean)::BIGINT AS total_rows,
  (SELECT min("timestamp")::DATE FROM clean) AS start_date,
  (SELECT max("timestamp")::DATE FROM clean) AS end_date,
  (SELECT count(*) FROM clean WHERE anomaly = 1)::BIGINT AS anomaly_count,
  (SELECT round_even(100.0 * count(*) FILTER (WHERE anomaly = 1) / count(*), 2) FROM clean) AS anomaly_pct,
  (SELECT map_from_entries(list(struct_pack(k := anomaly_type, v := n)))
     FROM (SELECT anomaly_type, count(*)::BIGINT AS n FROM clean WHERE anomaly = 1 GROUP BY anomaly_type)) AS type_counts
  FROM (SELECT 'solar_power_kw' AS target, solar_power_kw AS v FROM clean
        UNION ALL SELECT 'wind_power_kw', wind_power_kw FROM clean
        UNION ALL SELECT 'total_power_kw', total_power_kw FROM clean) t
  GROUP BY t.target"""

CORRELATION_MATRIX_SQL = """SELECT a.name AS col_a, b.name AS col_b,
  CASE WHEN regr_count(b.v, a.v) >= 2 AND regr_sxx(b.v, a.v) > 0 AND regr_syy(b.v, a.v) > 0
       THEN CASE WHEN a.name = b.name THEN 1.0
                 ELSE regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)) END END AS r
  FROM (SELECT row_number() OVER () AS rid, * FROM clean) c,
       LATERAL (VALUES ('ghi_w_m2', c.ghi_w_m2), ('ambient_temp_c', c.ambient_temp_c),
                       ('wind_speed_m_s', c.wind_speed_m_s), ('solar_power_kw', c.solar_power_kw),
                       ('wind_power_kw', c.wind_power_kw), ('total_power_kw', c.total_power_kw)) a(name, v),
       LATERAL (VALUES ('ghi_w_m2', c.ghi_w_m2), ('ambient_temp_c', c.ambient_temp_c),
                       ('wind_speed_m_s', c.wind_speed_m_s), ('solar_power_kw', c.solar_power_kw),
                       ('wind_power_kw', c.wind_power_kw), ('total_power_kw', c.total_power_kw)) b(name, v)
  GROUP BY a.name, b.name"""

DENSITY_HISTOGRAM_SQL = """SELECT g.target, g.anomaly, b.bin::INTEGER AS bin,
  g.lo + (b.bin - 1) * g.w AS bin_lo, g.lo + b.bin * g.w AS bin_hi,
  coalesce(h.cnt, 0)::BIGINT AS count, coalesce(h.cnt, 0) / (g.n * g.w) AS density
  FROM (SELECT target, anomaly, k, n, lo, (hi - lo) / k AS w FROM (
          SELECT target, anomaly, CASE WHEN anomaly = 1 THEN 40 ELSE 60 END AS k, count(*) AS n,
                 CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                 CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
          FROM long GROUP BY target, anomaly)) g
  CROSS JOIN LATERAL (SELECT unnest(range(1, g.k + 1)) AS bin) b
  LEFT JOIN (SELECT l.target, l.anomaly, least(floor((l.v - s.lo) / s.w)::BIGINT + 1, s.k) AS bin, count(*) AS cnt
             FROM long l JOIN (SELECT target, anomaly, k, lo, (hi - lo) / k AS w FROM (
                 SELECT target, anomaly, CASE WHEN anomaly = 1 THEN 40 ELSE 60 END AS k,
                        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
                 FROM long GROUP BY target, anomaly)) s USING (target, anomaly)
             GROUP BY 1, 2, 3) h
    ON h.target = g.target AND h.anomaly = g.anomaly AND h.bin = b.bin"""

DENSITY_HISTOGRAM_LONG_CTE = """long AS (
  SELECT 'solar_power_kw' AS target, anomaly, solar_power_kw AS v FROM clean WHERE solar_power_kw IS NOT NULL
  UNION ALL SELECT 'wind_power_kw', anomaly, wind_power_kw FROM clean WHERE wind_power_kw IS NOT NULL
  UNION ALL SELECT 'total_power_kw', anomaly, total_power_kw FROM clean WHERE total_power_kw IS NOT NULL)"""
