"""Anomaly detection: sensor features, contamination tuning on validation,
an isolation forest fitted on train plus validation, scored test rows.

Steps (all lazy Spark work except the bounded model pieces):

1. Sensor features of the clean readings, rows holding any null dropped,
   a positional 70/15/15 split, and the 24 features packed into one array.
   The vectors are checkpointed once: every later step reads them.
2. Tuning: one 200-tree all-feature forest fitted and scored on validation;
   the seven thresholds come from one exact-quantile pass and the seven
   confusion counts from one aggregate.  (Contamination only moves the
   threshold, so one fit serves every candidate.)
3. The final 400-tree forest (19 of 24 features per tree) on train plus
   validation; the threshold is the exact (1 - c) quantile of those rows'
   scores; test rows are flagged strictly above it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solwind.functions.expressions import round_half_even
from solwind.operators import detection_metrics as dm
from solwind.operators import features as fx
from solwind.operators.iforest import Forest, fit_forest, score_forest
from solwind.operators.ordering import exact_quantiles
from solwind.operators.splits import positional_split
from solwind.plans.reports import report_documents, write_reports
from solwind.schema import DETECTOR_FEATURES, KEYS
from solwind.session import cut_lineage, scratch_path
from solwind.sources.model_store import save_detector

CONTAMINATION_GRID = (0.03, 0.05, 0.07, 0.08, 0.10, 0.12, 0.15)
DEFAULT_CONTAMINATION = 0.09


def detector_vectors(clean: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Keys, split, labels and the 24 detector features of every complete
    sensor-feature row."""
    sensor = fx.sensor_features(clean, codes).na.drop(how="any")
    # Saved once: the split reads their keys, and every later step reads them.
    vectors = cut_lineage(sensor.select(*KEYS, "anomaly", "anomaly_type", fx.feature_array().alias("features")))
    return positional_split(vectors).select(*KEYS, "split", "anomaly", "anomaly_type", "features")


def flag(scored: DataFrame, threshold: float | None) -> DataFrame:
    """pred_anomaly = 1 when the score is strictly above the threshold."""
    t = F.lit(threshold).cast("double")
    return scored.withColumn("pred_anomaly", F.when(F.col("anomaly_score") > t, F.lit(1)).otherwise(F.lit(0)))


def contamination_threshold(fit_scores: DataFrame, contamination: float) -> float | None:
    """Linear (1 - c) quantile of the fitting rows' scores (exact,
    distributed)."""
    return exact_quantiles(fit_scores, "anomaly_score", [1.0 - contamination])[0]


def contamination_sweep(val: DataFrame, grid=CONTAMINATION_GRID, trees: int = 200, sample: int = 256,
                        seed: int = 42) -> DataFrame:
    """Precision, recall, F1 and AP on validation for each contamination;
    is_best marks the highest F1 (first on ties)."""
    spark = val.sparkSession
    forest = fit_forest(val, trees=trees, sample=sample, max_features=None, seed=seed,
                        feature_names=DETECTOR_FEATURES)
    scored = cut_lineage(score_forest(val.select(*KEYS, "anomaly", "features"), forest))
    thresholds = exact_quantiles(scored, "anomaly_score", [1.0 - c for c in grid])
    ap = dm.average_precision(scored).first()["average_precision"]
    truth = F.col("anomaly") == 1
    aggs = []
    for i, th in enumerate(thresholds):
        hit = F.col("anomaly_score") > F.lit(th).cast("double")
        aggs += [F.count_if(truth & hit).alias(f"tp{i}"), F.count_if(~truth & hit).alias(f"fp{i}"),
                 F.count_if(truth & ~hit).alias(f"fn{i}")]
    counts = scored.agg(*aggs).first()
    rows = []
    for i, c in enumerate(grid):
        tp, fp, fn = counts[f"tp{i}"], counts[f"fp{i}"], counts[f"fn{i}"]
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * p * r / (p + r) if p + r else 0.0
        rows.append((float(c), float(p), float(r), float(f1), ap))
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    return spark.createDataFrame(
        [(*r, 1 if i == best else 0) for i, r in enumerate(rows)],
        "contamination double, precision double, recall double, f1 double, average_precision double, is_best int")


@dataclass
class DetectionRun:
    vectors: DataFrame      # keys, split, labels, features (checkpointed)
    sweep: DataFrame        # one row per candidate contamination
    contamination: float
    forest: Forest
    threshold: float | None
    test_scored: DataFrame  # keys, anomaly, anomaly_type, anomaly_score, pred_anomaly
    codes: DataFrame        # site codes the features were built with


def run_detection(clean: DataFrame, seed: int = 42, trees: int = 400, sample: int = 256,
                  max_features: int = 19, grid=CONTAMINATION_GRID) -> DetectionRun:
    codes = cut_lineage(fx.location_codes(clean))
    vectors = detector_vectors(clean, codes)
    val = vectors.filter(F.col("split") == "val")
    sweep = cut_lineage(contamination_sweep(val, grid, seed=seed))
    contamination = float(sweep.filter(F.col("is_best") == 1).first()["contamination"]) \
        if sweep.count() else DEFAULT_CONTAMINATION
    fit_rows = vectors.filter(F.col("split").isin("train", "val"))
    forest = fit_forest(fit_rows, trees=trees, sample=sample, max_features=max_features, seed=seed,
                        feature_names=DETECTOR_FEATURES)
    fit_scores = cut_lineage(score_forest(fit_rows.select(*KEYS, "features"), forest))
    threshold = contamination_threshold(fit_scores, contamination)
    test = vectors.filter(F.col("split") == "test").select(*KEYS, "anomaly", "anomaly_type", "features")
    test_scored = cut_lineage(flag(score_forest(test, forest), threshold))
    return DetectionRun(vectors, sweep, contamination, forest, threshold, test_scored, codes)


def detection_report(run: DetectionRun) -> dict:
    """Test metrics of a run, as plain values (bounded: a few numbers and one
    entry per site)."""
    cm = dm.confusion_matrix(run.test_scored).first().asDict()
    report = {r["label"]: {k: r[k] for k in ("precision", "recall", "f1", "support")}
              for r in dm.classification_report(run.test_scored).collect()}
    ap = dm.average_precision(run.test_scored).first()["average_precision"]
    return {
        "contamination": run.contamination,
        "threshold": run.threshold,
        "confusion_matrix": cm,
        "classification_report": report,
        "average_precision": None if ap is None else round(ap, 4),
        "sweep": [r.asDict() for r in run.sweep.collect()],
    }


def detector_report(run: DetectionRun) -> DataFrame:
    """One row: the detector's quality on the test rows, overall and per site,
    with the contamination and the features it uses.  The sites' entries stay
    in Spark."""
    scored = run.test_scored
    rows = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("anomaly") == 1).alias("test_anomalies"))
    matrix = dm.confusion_matrix(scored).select(F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"))
    # A handful of rows, in the order in which they are made.
    classes = dm.classification_report(scored).select(F.struct("label", "precision", "recall", "f1", "support").alias("c"))
    classes = classes.agg(F.collect_list("c").alias("classification_report"))
    precision = dm.average_precision(scored).select(round_half_even(F.col("average_precision"), 4).alias("avg_precision_score"))
    sites = dm.site_detection_metrics(scored).agg(F.array_sort(F.collect_list(F.struct(
        F.col("location_id").alias("location"), "f1", "precision", "recall", F.col("n_true").alias("n_anomalies_true"),
        F.col("n_pred").alias("n_anomalies_pred")))).alias("per_location"))
    out = rows
    for part in (matrix, classes, precision, sites):
        out = out.crossJoin(part)
    return out.select(
        "test_rows", "test_anomalies", F.lit(run.contamination).cast("double").alias("best_contamination"), "confusion_matrix",
        "classification_report", "avg_precision_score", "per_location", F.array(*map(F.lit, run.forest.feature_names)).alias("feature_names"))


def store_detection(spark: SparkSession, run: DetectionRun, folder: str) -> None:
    """Save a run: the forest with its feature names, site codes,
    contamination and threshold; the sweep table; the scored test rows; and
    the detector report as one JSON document."""
    save_detector(spark, run.forest, run.threshold, run.contamination, run.codes, os.path.join(folder, "detector"))
    run.sweep.write.mode("overwrite").parquet(os.path.join(folder, "contamination_sweep"))
    run.test_scored.write.mode("overwrite").parquet(os.path.join(folder, "scored_test"))
    write_reports(report_documents(spark, {"detector": detection_report(run)}), os.path.join(folder, "report"))


_RUNS: dict = {}


def cached_detection(spark: SparkSession, key: tuple, clean_factory) -> DetectionRun:
    """One detection run per session and version of the input, saved under the
    shared folder and reused by the queries that read its results."""
    k = (spark.sparkContext.applicationId, key)
    if k not in _RUNS:
        run = run_detection(clean_factory())
        store_detection(spark, run, scratch_path(spark, "detection"))
        _RUNS[k] = run
    return _RUNS[k]
