"""Property tests on small made-up panels: filling keeps observed values and
leaves no gap in a site that has values, sites never affect each other, and
results do not depend on partitioning or row order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solwind.operators import timeseries as ts
from solwind.schema import KEYS, READING_COLUMNS

T0 = dt.datetime(2024, 2, 1)
SCHEMA = ("timestamp timestamp_ntz, location_id string, latitude double, solar_capacity_kw bigint, "
          "wind_capacity_kw bigint, ghi_w_m2 double, ambient_temp_c double, wind_speed_m_s double, "
          "solar_power_kw double, wind_power_kw double, total_power_kw double, anomaly int, anomaly_type string")

value = st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False).map(lambda v: round(v, 2)))
series = st.lists(st.tuples(st.integers(min_value=1, max_value=6), value), min_size=1, max_size=25)


def _panel(spark, sites):
    rows = []
    for site, points in sites.items():
        hour = 0
        for step, v in points:
            hour += step
            rows.append((T0 + dt.timedelta(hours=hour), site, 1.0, 100, 100, v, 10.0, 3.0, v, v, v, 0, "none"))
    return spark.createDataFrame(rows, SCHEMA)


SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(a=series, b=series)
def test_fill_keeps_observed_values_and_closes_gaps(spark, a, b):
    panel = _panel(spark, {"A": a, "B": b})
    filled = ts.fill_gaps(panel).collect()
    observed = {(r["location_id"], r["timestamp"]): r["solar_power_kw"] for r in panel.collect()}
    has_value = {s for (s, _), v in observed.items() if v is not None}
    for r in filled:
        key = (r["location_id"], r["timestamp"])
        if key in observed and observed[key] is not None:
            assert r["solar_power_kw"] == observed[key]
        if r["location_id"] in has_value:
            assert r["solar_power_kw"] is not None
    for site in ("A", "B"):
        hours = sorted(r["timestamp"] for r in filled if r["location_id"] == site)
        assert len(hours) == int((hours[-1] - hours[0]).total_seconds() // 3600) + 1


@SLOW
@given(a=series, b=series, c=series)
def test_sites_never_affect_each_other(spark, a, b, c):
    def features(panel):
        out = panel.withColumns(ts.rolling_columns()).withColumns(ts.lag_columns())
        return {tuple(r) for r in out.filter(F.col("location_id") == "A").collect()}
    assert features(_panel(spark, {"A": a, "B": b})) == features(_panel(spark, {"A": a, "B": c}))


@SLOW
@given(a=series, b=series, parts=st.integers(min_value=1, max_value=5))
def test_results_ignore_partitioning_and_order(spark, a, b, parts):
    panel = _panel(spark, {"A": a, "B": b})
    shuffled = panel.repartition(parts).orderBy(F.rand(seed=parts))
    def run(df):
        out = df.transform(ts.fill_gaps).transform(ts.sensor_rolling)
        return sorted((tuple(r) for r in out.select(*READING_COLUMNS, "is_inserted", *ts.sensor_rolling_columns())
                       .collect()), key=repr)
    assert run(panel) == run(shuffled)


@SLOW
@given(a=series, b=series)
def test_running_totals_give_the_means_of_frames(spark, a, b):
    panel = _panel(spark, {"A": a, "B": b})
    def rows(df):
        return sorted((tuple(r) for r in df.select(*KEYS, *ts.rolling_columns()).collect()), key=repr)
    assert rows(ts.rolling_features(panel)) == rows(panel.withColumns(ts.rolling_columns()))


def test_features_of_whole_batches_equal_window_functions(spark):
    # More rows than the longest lag, so that sites span several batches.
    sites = {s: [(1 + i % 7 // 6, None if i % 11 == 3 else (i * k) % 97 + i % 4 / 100) for i in range(n)]
             for s, n, k in (("A", 70, 31), ("B", 1, 1), ("C", 55, 17))}
    panel = _panel(spark, sites)
    names = [*KEYS, *ts.lag_columns(), *ts.rolling_columns()]
    def rows(df):
        return sorted((tuple(r) for r in df.select(*names).collect()), key=repr)
    expected = rows(panel.withColumns(ts.lag_columns()).withColumns(ts.rolling_columns()))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for batch in ("13", "60"):
            spark.conf.set(size, batch)
            found = ts.trailing_features(panel)
            assert found.columns == [*panel.columns, *ts.lag_columns(), *ts.rolling_columns()]
            assert rows(found) == expected
    finally:
        spark.conf.set(size, before)
