"""Row-level features: calendar parts, seasons, cyclical encodings, day flags,
physics ratios, site codes, and the detector's sensor feature set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.functions.expressions import cyclic, day_of_week_monday0, season_name, season_of_month
from solwind.operators import timeseries as ts
from solwind.operators.ordering import global_prefix
from solwind.schema import DETECTOR_FEATURES, KEYS, READING_COLUMNS


def calendar_columns() -> dict:
    t = F.col("timestamp")
    dow = day_of_week_monday0(t)
    return {
        "hour": F.hour(t).cast("int"),
        "day_of_week": dow,
        "month": F.month(t).cast("int"),
        "day_of_year": F.dayofyear(t).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
    }


def calendar_features(df: DataFrame) -> DataFrame:
    """hour, day_of_week (Monday 0), month, day_of_year, is_weekend."""
    return df.withColumns(calendar_columns())


def season(df: DataFrame) -> DataFrame:
    """Season number by month (hemisphere ignored) and its English name."""
    s = season_of_month(F.month("timestamp"))
    return df.withColumn("season", s).withColumn("season_name", season_name(F.col("season")))


def cyclical_columns() -> dict:
    hour = F.hour("timestamp")
    month = F.month("timestamp")
    dow = day_of_week_monday0(F.col("timestamp"))
    return {
        "hour_sin": cyclic(hour, 24, "sin"),
        "hour_cos": cyclic(hour, 24, "cos"),
        "month_sin": cyclic(month, 12, "sin"),
        "month_cos": cyclic(month, 12, "cos"),
        "dow_sin": cyclic(dow, 7, "sin"),
        "dow_cos": cyclic(dow, 7, "cos"),
    }


def cyclical_encoding(df: DataFrame) -> DataFrame:
    return df.withColumns(cyclical_columns())


def day_flag_columns() -> dict:
    hour = F.hour("timestamp")
    return {
        "is_daytime": ((hour >= 6) & (hour < 18)).cast("int"),
        "is_day": ((hour >= 6) & (hour < 20)).cast("int"),
    }


def day_flags(df: DataFrame) -> DataFrame:
    """is_daytime (6-18 h, forecaster) and is_day (6-20 h, detector)."""
    return df.withColumns(day_flag_columns())


def time_features(df: DataFrame) -> DataFrame:
    """The forecaster's calendar block, in its column order."""
    hour = F.hour("timestamp")
    return (
        df.withColumns(calendar_columns())
        .withColumn("season", season_of_month(F.month("timestamp")))
        .withColumns(cyclical_columns())
        .withColumn("is_daytime", ((hour >= 6) & (hour < 18)).cast("int"))
    )


def physics_ratio_columns() -> dict:
    ghi = F.col("ghi_w_m2")
    solar = F.col("solar_power_kw")
    return {
        "ghi_solar_ratio": F.when(ghi > 10.0, solar / ghi).otherwise(F.lit(0.0)),
        "solar_cap_util": solar / F.greatest(F.col("solar_capacity_kw").cast("double"), F.lit(1.0)),
        "wind_cap_util": F.col("wind_power_kw") / F.greatest(F.col("wind_capacity_kw").cast("double"), F.lit(1.0)),
    }


def physics_ratios(df: DataFrame) -> DataFrame:
    """Solar output per irradiance (when irradiance > 10) and capacity
    utilisation of both technologies, uncapped."""
    return df.withColumns(physics_ratio_columns())


def location_codes(df: DataFrame) -> DataFrame:
    """(location_id, location_code): position among the sorted distinct ids.

    The distinct ids are numbered with a two-level running count, so no task
    ever holds all sites.
    """
    ids = df.select("location_id").distinct()
    numbered, _ = global_prefix(ids, ["location_id"])
    return numbered.select("location_id", F.col("_prefix").cast("int").alias("location_code"))


def with_location_code(df: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Attach ``location_code``.  ``df`` is usually partitioned by site
    already, so only the small code table moves (or is broadcast by adaptive
    execution when it is small at run time)."""
    codes = codes if codes is not None else location_codes(df)
    return df.join(codes, "location_id", "left")


SENSOR_FEATURE_COLUMNS = [
    *READING_COLUMNS, "solar_delta", "wind_delta", "ghi_delta",
    "solar_power_kw_rstd6", "wind_power_kw_rstd6", "ghi_w_m2_rstd6",
    "solar_power_kw_rmean6", "wind_power_kw_rmean6", "ghi_w_m2_rmean6",
    "ghi_solar_ratio", "solar_cap_util", "wind_cap_util",
    "solar_zero_delta", "wind_zero_delta", "hour", "month", "is_day", "location_code"]


def sensor_features(df: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The 13 reading columns plus the 18 detector features built from sensor
    behaviour, without gap filling; no row is added or removed."""
    deltas, flags = ts.stuck_flag_columns()
    hour = F.hour("timestamp")
    out = (
        df.select(*READING_COLUMNS)
        .withColumns(ts.abs_delta_columns())
        .withColumns(ts.sensor_rolling_columns())
        .withColumns(physics_ratio_columns())
        .withColumns(deltas)
        .withColumns(flags)
        .drop(*deltas.keys())
        .withColumns({
            "hour": hour.cast("int"),
            "month": F.month("timestamp").cast("int"),
            "is_day": ((hour >= 6) & (hour < 20)).cast("int"),
        })
    )
    out = with_location_code(out, codes)
    extra = [c for c in out.columns if c not in SENSOR_FEATURE_COLUMNS]
    return out.select(*SENSOR_FEATURE_COLUMNS, *extra)


def feature_array(features=DETECTOR_FEATURES, prefix: str = ""):
    """Ordered double array of the named columns, null becoming 0."""
    return F.array(*[F.coalesce(F.col(f"{prefix}{c}").cast("double"), F.lit(0.0)) for c in features])


def feature_vector(df: DataFrame, features=DETECTOR_FEATURES, keep: tuple[str, ...] = ("anomaly",)) -> DataFrame:
    """Keys, the 24 detector features as one ordered array, and the label."""
    return df.select(*KEYS, feature_array(features).alias("features"), *keep)


def align_features(processed: DataFrame, sensor: DataFrame) -> DataFrame:
    """Attach the unscaled detector features of the same (site, hour) to
    each processed row; zeros where nothing matches.  Processed rows are
    never dropped or repeated (sensor rows are unique on the key)."""
    right = sensor.select(*KEYS, feature_array().alias("sf_features"))
    zeros = F.array(*[F.lit(0.0) for _ in DETECTOR_FEATURES])
    return (
        processed.select(*KEYS, "split")
        .join(right, KEYS, "left")
        .select(*KEYS, "split", F.coalesce("sf_features", zeros).alias("sf_features"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the clean-readings expression.

PHYSICS_RATIOS_SQL = """SELECT location_id, "timestamp",
  CASE WHEN ghi_w_m2 > 10 THEN solar_power_kw / ghi_w_m2 ELSE 0.0 END AS ghi_solar_ratio,
  solar_power_kw / greatest(solar_capacity_kw::DOUBLE, 1.0) AS solar_cap_util,
  wind_power_kw / greatest(wind_capacity_kw::DOUBLE, 1.0) AS wind_cap_util FROM clean"""

CALENDAR_FEATURES_SQL = """SELECT location_id, "timestamp", hour("timestamp")::INTEGER AS hour,
  (isodow("timestamp") - 1)::INTEGER AS day_of_week, month("timestamp")::INTEGER AS month,
  dayofyear("timestamp")::INTEGER AS day_of_year, (isodow("timestamp") - 1 >= 5)::INTEGER AS is_weekend
  FROM clean"""

SEASON_SQL = """SELECT location_id, "timestamp", (month("timestamp") % 12 // 3)::INTEGER AS season,
  ['Winter', 'Spring', 'Summer', 'Autumn'][(month("timestamp") % 12 // 3) + 1] AS season_name FROM clean"""

CYCLICAL_ENCODING_SQL = """SELECT location_id, "timestamp",
  sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos,
  sin(2 * pi() * month("timestamp") / 12.0) AS month_sin, cos(2 * pi() * month("timestamp") / 12.0) AS month_cos,
  sin(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_cos
  FROM clean"""

DAY_FLAGS_SQL = """SELECT location_id, "timestamp",
  (hour("timestamp") >= 6 AND hour("timestamp") < 18)::INTEGER AS is_daytime,
  (hour("timestamp") >= 6 AND hour("timestamp") < 20)::INTEGER AS is_day FROM clean"""

LOCATION_CODE_SQL = """SELECT location_id, (row_number() OVER (ORDER BY location_id) - 1)::INTEGER AS location_code
  FROM (SELECT DISTINCT location_id FROM clean)"""

DROP_INCOMPLETE_SQL = """SELECT "timestamp", location_id, latitude, solar_capacity_kw, wind_capacity_kw, ghi_w_m2,
  ambient_temp_c, wind_speed_m_s, solar_power_kw, wind_power_kw, total_power_kw, anomaly, anomaly_type FROM clean
  WHERE COLUMNS(* EXCLUDE (received_at)) IS NOT NULL"""

_SITE_ORDER = 'PARTITION BY location_id ORDER BY "timestamp"'

SENSOR_FEATURES_BODY = f"""SELECT d."timestamp", d.location_id, d.latitude, d.solar_capacity_kw, d.wind_capacity_kw, d.ghi_w_m2,
  d.ambient_temp_c, d.wind_speed_m_s, d.solar_power_kw, d.wind_power_kw, d.total_power_kw, d.anomaly, d.anomaly_type,
  coalesce(d.ds, 0.0) AS solar_delta, coalesce(d.dw, 0.0) AS wind_delta, coalesce(d.dg, 0.0) AS ghi_delta,
  coalesce(stddev_samp(d.solar_power_kw) OVER w6, 0.0) AS solar_power_kw_rstd6,
  coalesce(stddev_samp(d.wind_power_kw) OVER w6, 0.0) AS wind_power_kw_rstd6,
  coalesce(stddev_samp(d.ghi_w_m2) OVER w6, 0.0) AS ghi_w_m2_rstd6,
  coalesce(avg(d.solar_power_kw) OVER w6, 0.0) AS solar_power_kw_rmean6,
  coalesce(avg(d.wind_power_kw) OVER w6, 0.0) AS wind_power_kw_rmean6,
  coalesce(avg(d.ghi_w_m2) OVER w6, 0.0) AS ghi_w_m2_rmean6,
  CASE WHEN d.ghi_w_m2 > 10 THEN d.solar_power_kw / d.ghi_w_m2 ELSE 0.0 END AS ghi_solar_ratio,
  d.solar_power_kw / greatest(d.solar_capacity_kw::DOUBLE, 1.0) AS solar_cap_util,
  d.wind_power_kw / greatest(d.wind_capacity_kw::DOUBLE, 1.0) AS wind_cap_util,
  CASE WHEN sum(d.ds) OVER w3 < 0.01 THEN 1.0 ELSE 0.0 END AS solar_zero_delta,
  CASE WHEN sum(d.dw) OVER w3 < 0.01 THEN 1.0 ELSE 0.0 END AS wind_zero_delta,
  hour(d."timestamp")::INTEGER AS hour, month(d."timestamp")::INTEGER AS month,
  (hour(d."timestamp") >= 6 AND hour(d."timestamp") < 20)::INTEGER AS is_day, c.location_code
  FROM (SELECT *, abs(solar_power_kw - lag(solar_power_kw) OVER ({_SITE_ORDER})) AS ds,
               abs(wind_power_kw - lag(wind_power_kw) OVER ({_SITE_ORDER})) AS dw,
               abs(ghi_w_m2 - lag(ghi_w_m2) OVER ({_SITE_ORDER})) AS dg FROM clean) d
  JOIN (SELECT location_id, (row_number() OVER (ORDER BY location_id) - 1)::INTEGER AS location_code
        FROM (SELECT DISTINCT location_id FROM clean)) c USING (location_id)
  WINDOW w6 AS ({_SITE_ORDER} ROWS 5 PRECEDING), w3 AS ({_SITE_ORDER} ROWS 2 PRECEDING)"""

SENSOR_CTE = "sensor AS (" + SENSOR_FEATURES_BODY + ")"

FEATURE_VECTOR_BODY = ('SELECT location_id, "timestamp", ['
                       + ", ".join(f"coalesce({c}::DOUBLE, 0.0)" for c in DETECTOR_FEATURES)
                       + "] AS features, anomaly FROM sensor")
