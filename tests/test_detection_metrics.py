"""Detector quality tables against worked examples and brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solwind.operators import detection_metrics as dm
from solwind.plans.detection import contamination_threshold, flag

SCHEMA = "location_id string, timestamp timestamp_ntz, anomaly int, anomaly_score double, pred_anomaly int, " \
         "anomaly_type string"


def _rows(spark, data):
    base = dt.datetime(2024, 1, 1)
    rows = [(site, base + dt.timedelta(hours=i), a, s, p, t) for i, (site, a, s, p, t) in enumerate(data)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def example(spark):
    # Scores with a tie at 0.8; labels as in the worked example.
    return _rows(spark, [("A", 1, 0.9, 1, "spike"), ("A", 0, 0.8, 1, "none"), ("B", 1, 0.8, 0, "stuck"),
                         ("B", 0, 0.3, 0, "none"), ("B", 1, 0.1, 0, "dropout")])


def test_pr_curve_groups_ties(example):
    got = {r["threshold"]: (r["precision"], r["recall"]) for r in dm.pr_curve(example).collect()}
    assert got[0.9] == pytest.approx((1.0, 1 / 3))
    assert got[0.8] == pytest.approx((2 / 3, 2 / 3))
    assert got[0.3] == pytest.approx((1 / 2, 2 / 3))
    assert got[0.1] == pytest.approx((3 / 5, 1.0))
    assert got[None] == (1.0, 0.0)


def test_average_precision_example(example):
    row = dm.average_precision(example).first()
    assert row["average_precision"] == pytest.approx(0.7556, abs=1e-4)
    assert row["positives"] == 3


def test_average_precision_without_positives(spark):
    df = _rows(spark, [("A", 0, 0.5, 0, "none"), ("A", 0, 0.7, 1, "none")])
    assert dm.average_precision(df).first()["average_precision"] is None


def test_confusion_matrix_and_report(example):
    cm = dm.confusion_matrix(example).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (1, 1, 2, 1)
    assert cm["precision"] == pytest.approx(0.5)
    assert cm["recall"] == pytest.approx(1 / 3)
    rep = {r["label"]: r for r in dm.classification_report(example).collect()}
    assert rep["anomaly"]["support"] == 3 and rep["normal"]["support"] == 2
    assert rep["accuracy"]["f1"] == pytest.approx(2 / 5)
    assert rep["accuracy"]["precision"] is None
    p0, r0 = 1 / 3, 1 / 2
    assert rep["normal"]["f1"] == pytest.approx(2 * p0 * r0 / (p0 + r0))
    assert rep["macro avg"]["precision"] == pytest.approx((p0 + 0.5) / 2)
    assert rep["weighted avg"]["recall"] == pytest.approx((r0 * 2 + (1 / 3) * 3) / 5)


def test_empty_cells_are_zero(spark):
    df = _rows(spark, [("A", 0, 0.1, 0, "none")])
    cm = dm.confusion_matrix(df).first()
    assert (cm["tp"], cm["precision"], cm["recall"]) == (0, 0.0, 0.0)


def test_site_metrics_match_brute_force(example):
    got = {r["location_id"]: r for r in dm.site_detection_metrics(example).collect()}
    pdf = example.toPandas()
    for site, g in pdf.groupby("location_id"):
        tp = int(((g.anomaly == 1) & (g.pred_anomaly == 1)).sum())
        fp = int(((g.anomaly == 0) & (g.pred_anomaly == 1)).sum())
        fn = int(((g.anomaly == 1) & (g.pred_anomaly == 0)).sum())
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
        assert got[site]["precision"] == round(tp / (tp + fp + 1e-9), 4)
        assert got[site]["recall"] == round(tp / (tp + fn + 1e-9), 4)
        assert got[site]["f1"] == round(f1, 4)
        assert got[site]["n_true"] == int(g.anomaly.sum())


def test_site_f1_ranking(spark):
    metrics = spark.createDataFrame([("B", 0.6), ("A", 0.6), ("C", 0.1), ("D", 0.9)], "location_id string, f1 double")
    got = {r["location_id"]: r for r in dm.site_f1_ranking(metrics).collect()}
    assert [got[s]["rank"] for s in "CABD"] == [1, 2, 3, 4]
    assert [got[s]["band"] for s in "CABD"] == ["low", "mid", "mid", "high"]
    assert got["A"]["mean_f1"] == pytest.approx(0.55)


def test_box_stats_example(spark):
    df = _rows(spark, [("A", 1, float(v), 0, "spike") for v in (1, 2, 3, 4, 100)]
               + [("A", 1, 0.5, 0, "stuck"), ("A", 0, 9.0, 0, "none")])
    got = {r["anomaly_type"]: r for r in dm.score_box_stats(df).collect()}
    s = got["spike"]
    assert (s["q1"], s["median"], s["q3"]) == (2.0, 3.0, 4.0)
    assert (s["whisker_lo"], s["whisker_hi"], s["n_outliers"]) == (1.0, 4.0, 1)
    assert s["median_rank"] == 1 and got["stuck"]["median_rank"] == 2
    assert "none" not in got


def test_contamination_threshold_example(spark):
    scores = spark.createDataFrame([(float(v),) for v in range(5)], "anomaly_score double")
    th = contamination_threshold(scores, 0.25)
    assert th == 3.0
    flagged = flag(scores, th).filter(F.col("pred_anomaly") == 1).collect()
    assert [r["anomaly_score"] for r in flagged] == [4.0]


def test_detection_outcome(example):
    got = [r["outcome"] for r in dm.detection_outcome(example).orderBy("timestamp").collect()]
    assert got == ["TP", "FP", "FN", "TN", "FN"]


def test_best_by_metric_first_wins_ties(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (2, "b", 0.7), (3, "c", 0.7), (4, "d", None)],
                               "position int, candidate string, value double")
    assert dm.best_by_metric(df).first()["candidate"] == "b"
    assert dm.best_by_metric(df, highest=False).first()["candidate"] == "a"


def test_anomaly_timeline_centre_and_window(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for d in range(100):
        a = 1 if d in (10, 50, 90) else 0
        rows.append(("S", base + dt.timedelta(days=d), a, 0.5, a, "spike" if a else "none", 1.0))
    rows.append(("T", base, 1, 0.9, 0, "spike", 2.0))
    df = spark.createDataFrame(rows, SCHEMA + ", solar_power_kw double")
    got = dm.anomaly_timeline(df, "S").collect()
    days = sorted((r["timestamp"] - base).days for r in got)
    assert days == list(range(20, 81))  # centre is anomaly number 1 (day 50), +/- 30 days inclusive
    assert dm.anomaly_timeline(df.filter(F.col("anomaly") == 0), "S").count() == 0


def test_score_histogram_bins(spark):
    df = _rows(spark, [("A", 0, float(v) / 10, 0, "none") for v in range(11)] + [("A", 1, 0.7, 1, "spike")])
    hist = dm.score_histogram(df).toPandas()
    normal = hist[hist.anomaly == 0]
    assert len(normal) == 80 and normal["count"].sum() == 11
    anomalous = hist[hist.anomaly == 1]
    # A constant group spans its value +/- 0.5.
    assert len(anomalous) == 60 and anomalous.bin_lo.min() == pytest.approx(0.2)
    assert (normal["density"] * (normal.bin_hi - normal.bin_lo)).sum() == pytest.approx(1.0)
