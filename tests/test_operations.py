"""Episodes, feed quality, baselines, served forecasts and reports, on small tables with known answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from solwind.operators.episodes import fault_episodes
from solwind.plans import detection as det
from solwind.plans import forecasting as fc
from solwind.schema import CLEAN_READINGS_COLUMNS, DETECTOR_FEATURES, FORECAST_FEATURES, RAW_READINGS_SCHEMA, TARGETS

START = dt.datetime(2024, 1, 31, 20)


def hour(n):
    return START + dt.timedelta(hours=n)


def test_episodes_end_at_missing_and_normal_hours(spark):
    # (hour, anomaly, type, ghi): hour 3 is missing, hour 6 is normal, hour 8 has no irradiance.
    faults = [(0, 1, "spike", 1000.0), (1, 1, "dropout", 1000.0), (2, 1, "spike", 1000.0), (4, 1, "stuck", 1000.0), (6, 0, "none", 1000.0),
              (8, 1, "stuck", None)]
    rows = [(hour(h), "A", 50.0, 100, 200, ghi, 25.0, 12.0, 30.0, 40.0, 70.0, fault, kind, hour(h)) for h, fault, kind, ghi in faults]
    clean = spark.createDataFrame(rows, StructType([RAW_READINGS_SCHEMA[c] for c in CLEAN_READINGS_COLUMNS]))
    found = [tuple(r) for r in fault_episodes(clean).orderBy("start_time").select(
        "start_time", "end_time", "hours", "fault_types", "compared_hours", "measured_kwh", "expected_kwh").collect()]
    # Full sun gives 80 of 100 kW, wind at 12 m/s all 200 kW.
    assert found == [(hour(0), hour(2), 3, ["dropout", "spike"], 3, 210.0, 840.0), (hour(4), hour(4), 1, ["stuck"], 1, 70.0, 280.0),
                     (hour(8), hour(8), 1, ["stuck"], 0, None, None)]
    assert fault_episodes(clean.limit(0)).count() == 0


def processed(spark, sites, hours, split="test"):
    rows = [(site, hour(h), split, *[float(h + i) for i in range(len(FORECAST_FEATURES) - 1)], 7) for site in sites for h in range(hours)]
    names = [c for c in FORECAST_FEATURES if c != "location_code"]
    return spark.createDataFrame(rows, "location_id string, timestamp timestamp_ntz, split string, "
                                       + ", ".join(f"{c} double" for c in names) + ", location_code int")


def test_baselines_of_a_rising_series(spark):
    rows = processed(spark, ["A", "B"], 30).withColumns({f"{t}_lag{k}": F.col(t) - k for t in TARGETS for k in (1, 24)})
    found = {(r.baseline, r.target): (r.windows, r.mae, r.rmse) for r in fc.forecast_baselines(rows, dict.fromkeys(TARGETS, (0.0, 2.0))).collect()}
    assert found == {(f"lag{k}", t): (12, k / 2, k / 2) for k in (1, 24) for t in TARGETS}
    empty = fc.forecast_baselines(rows.filter("split = 'none'"), dict.fromkeys(TARGETS, (0.0, 2.0))).collect()
    assert [(r.windows, r.mae, r.rmse) for r in empty] == [(0, None, None)] * 6


def test_detector_report_follows_from_its_counts(spark):
    outcomes = [("A", 1, 1)] * 3 + [("A", 0, 1)] + [("A", 0, 0)] * 4 + [("B", 1, 0)] * 2 + [("B", 0, 0)] * 5
    scored = spark.createDataFrame([(s, hour(i), a, 0.9 if p else 0.1, p) for i, (s, a, p) in enumerate(outcomes)],
                                   "location_id string, timestamp timestamp_ntz, anomaly int, anomaly_score double, pred_anomaly int")
    run = det.DetectionRun(None, None, 0.1, det.Forest(None, 256, 19, list(DETECTOR_FEATURES)), 0.5, scored, None)
    report = det.detector_report(run).first()
    assert (report.test_rows, report.test_anomalies, report.confusion_matrix) == (15, 5, [[9, 1], [2, 3]])
    assert [(r.location, r.f1, r.precision, r.recall, r.n_anomalies_true, r.n_anomalies_pred) for r in report.per_location] == [
        ("A", 0.8571, 0.75, 1.0, 3, 4), ("B", 0.0, 0.0, 0.0, 2, 0)]
    assert [r.label for r in report.classification_report] == ["normal", "anomaly", "accuracy", "macro avg", "weighted avg"]
    assert report.feature_names == list(DETECTOR_FEATURES) and report.avg_precision_score == round(0.6 * 0.75 + 0.4 * 5 / 15, 4)
