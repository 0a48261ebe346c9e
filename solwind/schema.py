"""Column names and declared schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 reading columns, in table order.
READING_COLUMNS = [
    "timestamp",
    "location_id",
    "latitude",
    "solar_capacity_kw",
    "wind_capacity_kw",
    "ghi_w_m2",
    "ambient_temp_c",
    "wind_speed_m_s",
    "solar_power_kw",
    "wind_power_kw",
    "total_power_kw",
    "anomaly",
    "anomaly_type",
]

KEYS = ["location_id", "timestamp"]

# Forecast targets, in report order.
TARGETS = ["solar_power_kw", "wind_power_kw", "total_power_kw"]

WEATHER_COLUMNS = ["ghi_w_m2", "ambient_temp_c", "wind_speed_m_s"]

MEASURE_COLUMNS = [*WEATHER_COLUMNS, *TARGETS]

# Columns standardised with train statistics, in this order.
SCALED_COLUMNS = [
    "ghi_w_m2",
    "ambient_temp_c",
    "wind_speed_m_s",
    "solar_power_kw",
    "wind_power_kw",
    "total_power_kw",
    "solar_capacity_kw",
    "wind_capacity_kw",
]

LAG_SOURCE_COLUMNS = [*TARGETS, "ghi_w_m2", "wind_speed_m_s"]
LAGS = (1, 2, 3, 24, 48)
ROLLING_WINDOWS = (3, 6, 24)

# The detector's 24 inputs, in vector order.
DETECTOR_FEATURES = [
    "ghi_w_m2",
    "ambient_temp_c",
    "wind_speed_m_s",
    "solar_power_kw",
    "wind_power_kw",
    "solar_delta",
    "wind_delta",
    "ghi_delta",
    "solar_power_kw_rstd6",
    "wind_power_kw_rstd6",
    "ghi_w_m2_rstd6",
    "solar_power_kw_rmean6",
    "wind_power_kw_rmean6",
    "ghi_solar_ratio",
    "solar_cap_util",
    "wind_cap_util",
    "solar_zero_delta",
    "wind_zero_delta",
    "hour",
    "month",
    "is_day",
    "location_code",
    "solar_capacity_kw",
    "wind_capacity_kw",
]

# The forecaster's 26 inputs per time step, in order.
FORECAST_FEATURES = [
    "solar_power_kw",
    "wind_power_kw",
    "total_power_kw",
    "ghi_w_m2",
    "ambient_temp_c",
    "wind_speed_m_s",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_cos",
    "is_daytime",
    "season",
    "is_weekend",
    "solar_power_kw_lag1",
    "solar_power_kw_lag24",
    "wind_power_kw_lag1",
    "wind_power_kw_lag24",
    "total_power_kw_lag1",
    "total_power_kw_lag24",
    "solar_power_kw_roll3h_mean",
    "solar_power_kw_roll24h_mean",
    "wind_power_kw_roll3h_mean",
    "wind_power_kw_roll24h_mean",
    "location_code",
]

ANOMALY_TYPES = ["none", "spike", "dropout", "stuck", "noise_burst"]

SPLITS = ["train", "val", "test"]

_TS = T.TimestampNTZType()

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", _TS),
        T.StructField("location_id", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("solar_capacity_kw", T.LongType()),
        T.StructField("wind_capacity_kw", T.LongType()),
        T.StructField("ghi_w_m2", T.DoubleType()),
        T.StructField("ambient_temp_c", T.DoubleType()),
        T.StructField("wind_speed_m_s", T.DoubleType()),
        T.StructField("solar_power_kw", T.DoubleType()),
        T.StructField("wind_power_kw", T.DoubleType()),
        T.StructField("total_power_kw", T.DoubleType()),
        T.StructField("anomaly", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("received_at", _TS),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("solar_capacity_kw", T.LongType()),
        T.StructField("wind_capacity_kw", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
    ]
)

PLANTS_SCHEMA = T.StructType(
    [
        T.StructField("plant_id", T.StringType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("timezone_offset_h", T.IntegerType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", _TS),
        T.StructField("location_id", T.StringType()),
        T.StructField("ghi_w_m2", T.DoubleType()),
        T.StructField("ambient_temp_c", T.DoubleType()),
        T.StructField("wind_speed_m_s", T.DoubleType()),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", _TS),
        T.StructField("location_id", T.StringType()),
        T.StructField("solar_power_kw", T.DoubleType()),
        T.StructField("wind_power_kw", T.DoubleType()),
        T.StructField("total_power_kw", T.DoubleType()),
        T.StructField("op", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("received_at", _TS),
    ]
)

TABLE_SCHEMAS = {
    "readings": RAW_READINGS_SCHEMA,
    "sites": SITES_SCHEMA,
    "plants": PLANTS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "reading_corrections": CORRECTIONS_SCHEMA,
}

CLEAN_READINGS_COLUMNS = [*READING_COLUMNS, "received_at"]
