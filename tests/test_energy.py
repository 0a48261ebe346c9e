"""Completed and restated energy, and recovered readings, on small tables with known answers."""

import datetime as dt

from solwind.operators.energy import complete_energy, energy_restatement
from solwind.schema import CLEAN_READINGS_COLUMNS, CORRECTIONS_SCHEMA, RAW_READINGS_SCHEMA, SITES_SCHEMA, WEATHER_SCHEMA
from solwind.sources.ingest import clean_readings
from solwind.sources.recovery import recover_into_table, repair_quarantined
from solwind.sources.tables import read_clean_table, write_clean_table

START = dt.datetime(2024, 1, 31, 20)


def hour(n):
    return START + dt.timedelta(hours=n)


def sites_table(spark, *rows):
    return spark.createDataFrame([(i, plant, latitude, solar, wind, "operating", None) for i, plant, latitude, solar, wind in rows], SITES_SCHEMA)


def reading(at, site="A", received=None, **values):
    defaults = {"latitude": 50.0, "solar_capacity_kw": 100, "wind_capacity_kw": 200, "ghi_w_m2": 1000.0, "ambient_temp_c": 25.0,
                "wind_speed_m_s": 12.0, "solar_power_kw": 30.0, "wind_power_kw": 40.0, "anomaly": 0, "anomaly_type": "none"}
    row = defaults | {"timestamp": at, "location_id": site, "received_at": received or at} | values
    return tuple(row.get(f.name) for f in RAW_READINGS_SCHEMA)


def test_faults_and_gaps_are_estimated_from_the_weather(spark):
    # Hour 1 is faulty, 2 lacks a power and its wind speed, 3 has only weather, 4 nothing; then a month without readings.
    april = 24 * 61
    rows = [reading(hour(0)), reading(hour(1), anomaly=1), reading(hour(2), solar_power_kw=None, wind_speed_m_s=None), reading(hour(april))]
    clean = spark.createDataFrame(rows, RAW_READINGS_SCHEMA).select(*CLEAN_READINGS_COLUMNS)
    weather = [(hour(2), " a", 0.0, 0.0, 12.0), (hour(3), "A", 500.0, 25.0, 2.0), (hour(-1), "A", 1.0, 1.0, 1.0), (hour(3), "B", 1.0, 1.0, 1.0),
               (hour(5), "A", 1.0, float("nan"), 1.0)]
    found = sorted(map(tuple, complete_energy(clean, spark.createDataFrame(weather + weather[:2], WEATHER_SCHEMA),
                                              sites_table(spark, ("a", "P", 50.0, 100, 200))).collect()))
    # Full sun gives 80 of 100 kW, half of it 40; 12 m/s all 200 kW, 2 m/s none.
    assert found == [("A", "2024-01", 1, 3, 0, 0.07, (280 + 280 + 40) / 1000), ("A", "2024-02", 0, 0, 29 * 24, 0, 0),
                     ("A", "2024-03", 0, 0, 31 * 24, 0, 0), ("A", "2024-04", 1, 0, 20, 0.07, 0)]


def test_each_date_sees_what_had_arrived(spark):
    march, april = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 2)
    rows = [reading(hour(0)), reading(hour(0)), reading(hour(1), received=march, solar_power_kw=float("nan")), reading(hour(2), site="unknown")]
    fixes = [(hour(0), "a ", 1.0, None, 1.0, "upsert", None, dt.datetime(2024, 2, 29, 23)), (hour(0), "A", None, None, None, "delete", None, april),
             (hour(0), "A", 9.0, 9.0, 18.0, "upsert", None, april), (hour(3), "A", 2.0, 3.0, 5.0, "upsert", None, march)]
    found = energy_restatement(spark.createDataFrame(rows, RAW_READINGS_SCHEMA), spark.createDataFrame(fixes, CORRECTIONS_SCHEMA),
                               sites_table(spark, ("A", "P", 50.0, 100, 200)))
    # What arrives at midnight on 1 March is not seen by that date.
    assert sorted(map(tuple, found.collect())) == [
        ("P", "2024-01", dt.date(2024, 2, 1), 1, 0.07), ("P", "2024-01", dt.date(2024, 3, 1), 1, 0.001),
        ("P", "2024-01", dt.date(2024, 4, 1), 3, 0.046), ("P", "2024-01", dt.date(2024, 5, 1), 2, 0.045)]


def test_only_readings_beyond_doubt_are_recovered(spark, tmp_path):
    late = hour(50)
    rows = [reading(hour(0)), reading(hour(0) + dt.timedelta(minutes=5)),                       # the hour is there already
            reading(hour(1) + dt.timedelta(minutes=5), site=" a"),                              # off the hour
            reading(hour(2), site="X"), reading(hour(2), site="X"), reading(hour(2), site="Y", received=late, solar_power_kw=float("nan")),
            reading(hour(3), site="X", latitude=60.0), reading(hour(4), site="X", latitude=None),  # two sites like it, and none
            reading(hour(5), site="X"), reading(hour(5), site="Y")]                             # they differ
    raw = spark.createDataFrame(rows, RAW_READINGS_SCHEMA)
    sites = sites_table(spark, ("A", "P", 50.0, 100, 200), ("B", "P", 60.0, 100, 200), ("C", "P", 60.0, 100, 200), ("D", "P", None, 100, 200))
    repaired = repair_quarantined(raw, sites, clean_readings(raw, sites)).collect()
    assert sorted((r.location_id, r.timestamp, r.sent_location_id, r.reason or "") for r in repaired) == [
        ("A", hour(0), "A", "hour already reported"), ("A", hour(1), " a", ""), ("A", hour(2), "X", "superseded"), ("A", hour(2), "Y", ""),
        ("A", hour(5), "X", "deliveries differ"), ("A", hour(5), "Y", "deliveries differ"),
        ("X", hour(3), "X", "unknown site"), ("X", hour(4), "X", "unknown site")]

    source, table = str(tmp_path), str(tmp_path / "clean")
    raw.write.parquet(f"{source}/readings.parquet")
    sites.write.parquet(f"{source}/sites.parquet")
    write_clean_table(clean_readings(raw, sites), table)
    first = recover_into_table(spark, source, table, str(tmp_path / "first"))
    assert sorted((r.timestamp, r.solar_power_kw) for r in first.collect()) == [(hour(1), 30.0), (hour(2), None)]
    assert recover_into_table(spark, source, table, str(tmp_path / "second")).count() == 0
    assert sorted(r.timestamp for r in read_clean_table(spark, table).collect()) == [hour(0), hour(1), hour(2)]
