"""Does removing detected faults improve the forecast?

Two recurrent forecasters are trained, one on the processed (raw) splits
and one on the cleaned splits (flagged targets masked and imputed), from the
same starting weights and on the same sampled window keys, and both are
scored on the same raw test windows.

Layout: the processed table is checkpointed once by ``preprocess``; window
keys are sampled (a top-n per split) before any window is built, and only
the sampled windows are gathered, so the 24-fold growth of windows applies
to the sample, not to the table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solwind.operators import features as fx
from solwind.operators import forecast_metrics as fm
from solwind.operators import lstm
from solwind.operators import sequences as sq
from solwind.operators.iforest import Forest, score_forest
from solwind.operators.scaling import standard_scale
from solwind.operators.timeseries import mask_and_impute
from solwind.plans import preprocess as pp
from solwind.plans.detection import DetectionRun, flag
from solwind.schema import DETECTOR_FEATURES, FORECAST_FEATURES, KEYS, TARGETS
from solwind.session import checkpoint_partitions, cut_lineage, scratch_path
from solwind.sources.model_store import StoredForecaster

SAMPLE_CAPS = {"train": 40_000, "val": 10_000, "test": 10_000}


def repaired_targets(processed: DataFrame, sensor: DataFrame, forest: Forest, threshold: float | None) -> DataFrame:
    """Per processed row its keys, split and targets, with ``anomaly_score`` and
    ``pred_anomaly``: scored on the unscaled sensor features of its site and
    hour, flagged above the threshold, flagged targets masked and imputed per
    site and split.

    Sensor rows are scored before the join, so that only scores move.  A row
    without a sensor row scores as one whose features are all 0.
    """
    features = fx.feature_array(DETECTOR_FEATURES).alias("features")
    scores = score_forest(sensor.select(*KEYS, features), forest)
    nothing = processed.sparkSession.createDataFrame([([0.0] * len(DETECTOR_FEATURES),)], "features array<double>")
    unmatched = score_forest(nothing, forest).first()["anomaly_score"]
    scored = processed.select(*KEYS, "split", *TARGETS).join(scores, KEYS, "left") \
        .withColumn("anomaly_score", F.coalesce("anomaly_score", F.lit(unmatched)))
    return mask_and_impute(flag(scored, threshold), "pred_anomaly", TARGETS, partition=("split",))


def clean_dataset(processed: DataFrame, repaired: DataFrame) -> DataFrame:
    """Processed rows with their :func:`repaired_targets`, ``anomaly_score`` and
    ``pred_anomaly``.

    The join is lazy, so only the columns that a reader asks for move."""
    columns = [*KEYS, *[c for c in processed.columns if c not in KEYS], "anomaly_score", "pred_anomaly"]
    return processed.drop(*TARGETS).join(repaired.drop("split"), KEYS).select(*columns)


@dataclass
class Experiment:
    raw: DataFrame
    cleaned: DataFrame
    test_windows: DataFrame
    train_keys: DataFrame
    fit_raw: lstm.FitResult
    fit_cleaned: lstm.FitResult
    forecasts: DataFrame


def sampled_windows(numbered: DataFrame, keys: DataFrame, capped: bool) -> DataFrame:
    """Windows of the sampled keys, those holding a null left out (a series
    flagged throughout has no values to impute from); the request table is broadcast only when
    a sample cap bounds it.  They are saved as a reliable checkpoint, not as
    Parquet: the models read whole rows, and a checkpoint avoids decoding
    624-element arrays through the columnar reader."""
    windows = sq.gather_windows(numbered, keys, bounded=capped)
    return checkpoint_partitions(windows.filter(~F.exists("x_flat", F.isnull) & ~F.exists("y", F.isnull)))


def saved_repairs(clean: DataFrame, detection: DetectionRun, prep: pp.Preprocessed) -> DataFrame:
    """The repaired targets of a detection run, saved."""
    sensor = fx.sensor_features(clean, detection.codes)
    return cut_lineage(repaired_targets(prep.scaled, sensor, detection.forest, detection.threshold))


def run_experiment(raw: DataFrame, cleaned: DataFrame, seed: int = 42, epochs: int = 15, caps: dict | None = None) -> Experiment:
    caps = {**SAMPLE_CAPS, **(caps or {})}
    raw_steps = cut_lineage(sq.numbered_steps(raw))
    clean_steps = cut_lineage(sq.numbered_steps(cleaned))
    keys = {s: cut_lineage(sq.sample_window_keys(raw_steps, s, caps[s], seed)) for s in ("train", "val", "test")}
    capped = {s: caps[s] is not None for s in caps}
    win_raw = {s: sampled_windows(raw_steps, keys[s], capped[s]) for s in ("train", "val", "test")}
    win_clean = {s: sampled_windows(clean_steps, keys[s], capped[s]) for s in ("train", "val")}
    start = lstm.init_params(seed=seed)
    fit_raw = lstm.fit(win_raw["train"], win_raw["val"], epochs=epochs, seed=seed, init=start)
    fit_clean = lstm.fit(win_clean["train"], win_clean["val"], epochs=epochs, seed=seed, init=start)
    forecasts = cut_lineage(
        lstm.predict(win_raw["test"], fit_raw.params).withColumn("model", F.lit("raw")).unionByName(
            lstm.predict(win_raw["test"], fit_clean.params).withColumn("model", F.lit("cleaned")))
        .select("model", *KEYS, "target", "actual", "predicted"))
    return Experiment(raw, cleaned, win_raw["test"], keys["train"], fit_raw, fit_clean, forecasts)


def forecast_windows(processed: DataFrame, params: dict, split: str | None = None) -> DataFrame:
    """Forecasts of every window of the processed table, or of one split."""
    rows = processed if split is None else processed.filter(F.col("split") == split)
    return lstm.predict_series(sq.series_blocks(sq.numbered_steps(rows)), params)


def raw_test_forecasts(exp: Experiment) -> DataFrame:
    """Both models' forecasts of every raw test window."""
    return forecast_windows(exp.raw, exp.fit_raw.params, "test").withColumn("model", F.lit("raw")).unionByName(
        forecast_windows(exp.raw, exp.fit_cleaned.params, "test").withColumn("model", F.lit("cleaned")))


def history_frame(spark: SparkSession, exp: Experiment) -> DataFrame:
    """Per model and epoch: losses (6 dp), seconds and the kept epoch."""
    rows = []
    for model, res in (("raw", exp.fit_raw), ("cleaned", exp.fit_cleaned)):
        for h in res.history:
            rows.append((model, h["epoch"], round(h["train_loss"], 6),
                         None if h["val_loss"] is None else round(h["val_loss"], 6),
                         float(h["seconds"]), 1 if h["epoch"] == res.best_epoch else 0))
    return spark.createDataFrame(rows, "model string, epoch int, train_loss double, val_loss double, "
                                       "seconds double, is_best int")


def store_experiment(spark: SparkSession, exp: Experiment, folder: str) -> None:
    """Save both models' weights, the training history, the forecasts and
    the experiment table."""
    lstm.weights_frame(spark, exp.fit_raw.params).write.mode("overwrite").parquet(os.path.join(folder, "weights_raw"))
    lstm.weights_frame(spark, exp.fit_cleaned.params).write.mode("overwrite") \
        .parquet(os.path.join(folder, "weights_cleaned"))
    history_frame(spark, exp).write.mode("overwrite").parquet(os.path.join(folder, "training_history"))
    exp.forecasts.write.mode("overwrite").parquet(os.path.join(folder, "forecasts"))
    fm.experiment_table(fm.forecast_metrics(exp.forecasts)).coalesce(1).write.mode("overwrite") \
        .json(os.path.join(folder, "report"))


# ---------------------------------------------------------------------------
# Forecasters trained on every window


@dataclass
class Forecasters:
    raw: lstm.FitResult
    cleaned: lstm.FitResult
    train_windows: int      # of the raw splits


def train_forecasters(raw: DataFrame, cleaned: DataFrame, seed: int = 42, epochs: int = 15) -> Forecasters:
    """One forecaster for the raw and one for the cleaned splits, from the
    same starting weights, each trained on all windows of its train split and
    chosen by all windows of its val split."""
    start = lstm.init_params(seed=seed)
    fits, windows = [], []
    for table in (raw, cleaned):
        blocks = cut_lineage(sq.series_blocks(sq.numbered_steps(table.filter(F.col("split").isin("train", "val")))))
        train = blocks.filter(F.col("split") == "train")
        windows.append(train.agg(F.sum("windows")).first()[0])
        fits.append(lstm.fit_series(train, blocks.filter(F.col("split") == "val"), epochs=epochs, seed=seed, init=start))
    return Forecasters(*fits, windows[0])


REPORT_SCHEMA = """model_config struct<input_dim: int, hidden_dim: int, seq_len: int, n_targets: int, n_epochs: int, batch_size: int,
    train_rows: bigint, input_features: array<string>>, test_windows bigint,
  metrics_raw map<string, struct<mae: double, rmse: double, mape: double>>,
  metrics_clean map<string, struct<mae: double, rmse: double, mape: double>>,
  mae_improvements_pct map<string, double>, avg_mae_improvement_pct double,
  training_history_raw struct<train_loss: array<double>, val_loss: array<double>>,
  training_history_clean struct<train_loss: array<double>, val_loss: array<double>>"""


def forecast_report(raw: DataFrame, models: Forecasters, batch_size: int = 256) -> DataFrame:
    """One row: both forecasters' settings, errors on every raw test window,
    the gain from cleaning per target, and the losses of each epoch."""
    tests = cut_lineage(forecast_windows(raw, models.raw.params, "test").withColumn("model", F.lit("raw")).unionByName(
        forecast_windows(raw, models.cleaned.params, "test").withColumn("model", F.lit("cleaned"))))
    found = {(r["model"], r["target"]): (r["mae"], r["rmse"], r["mape"]) for r in fm.forecast_metrics(tests).collect()}
    metrics = {model: {t: found.get((model, t), (None, None, None)) for t in TARGETS} for model in ("raw", "cleaned")}
    gains = {t: round(100 * (metrics["raw"][t][0] - metrics["cleaned"][t][0]) / (metrics["raw"][t][0] + fm.IMPROVEMENT_GUARD), 2)
             for t in TARGETS if ("raw", t) in found}
    losses = [tuple([None if h[k] is None else round(h[k], 6) for h in fit.history] for k in ("train_loss", "val_loss"))
              for fit in (models.raw, models.cleaned)]
    n_in, hidden = models.raw.params["Wx"].shape[0], models.raw.params["Wh"].shape[0]
    config = (n_in, hidden, 24, len(TARGETS), len(models.raw.history), batch_size, models.train_windows, list(FORECAST_FEATURES))
    row = (config, tests.count() // (2 * len(TARGETS)), metrics["raw"], metrics["cleaned"], gains,
           round(sum(gains.values()) / len(gains), 2) if gains else None, *losses)
    return raw.sparkSession.createDataFrame([row], REPORT_SCHEMA)


def next_hour_forecast(rows: DataFrame, model: StoredForecaster, history: int = 24) -> DataFrame:
    """The power of each site in the hour after its last row, in kW.

    ``rows`` are complete processed rows in original units.  Scaler, site codes
    and weights are used as stored, so a forecast depends on nothing but the
    site's own last ``history`` rows; sites with fewer rows, or without a
    stored code, get none.  Only those rows are kept before the shuffle.
    """
    last = Window.partitionBy("location_id").orderBy(F.desc("timestamp"))
    recent = rows.withColumn("_back", F.row_number().over(last)).filter(F.col("_back") <= history)
    coded = recent.drop("location_code").join(model.codes, "location_id")
    steps = standard_scale(coded, model.scaler).select(*KEYS, F.array(*[F.col(c).cast("float") for c in FORECAST_FEATURES]).alias("_step"))
    windows = (steps.groupBy("location_id").agg(F.array_sort(F.collect_list(F.struct("timestamp", "_step"))).alias("_rows"))
               .filter(F.size("_rows") == history)
               .select("location_id", (F.element_at("_rows", -1)["timestamp"] + F.expr("interval 1 hour")).alias("timestamp"),
                       F.flatten("_rows._step").alias("x_flat"), F.array_repeat(F.lit(0.0).cast("float"), len(TARGETS)).alias("y")))
    forecasts = lstm.predict(windows, model.params)

    def in_kw(target: str):
        mean, scale = model.scaler[target]
        return (F.max(F.when(F.col("target") == target, F.col("predicted"))) * scale + mean).alias(target)

    return forecasts.groupBy(*KEYS).agg(*[in_kw(t) for t in TARGETS])


def forecast_baselines(unscaled: DataFrame, scaler: dict, history: int = 24) -> DataFrame:
    """Errors of repeating the last hour (lag1) and the same hour of the day
    before (lag24) on all test windows: baseline, target, windows, mae, rmse.

    Errors are in the forecaster's units, so a trained model has to beat
    them.  One pass over the test rows; both errors are null without windows."""
    series = Window.partitionBy("location_id").orderBy("timestamp")
    test = unscaled.filter(F.col("split") == "test").withColumn("_i", F.row_number().over(series)).filter(F.col("_i") > history)
    errors = F.array(*[F.struct(F.lit(f"lag{k}").alias("baseline"), F.lit(t).alias("target"),
                                ((F.col(t) - F.col(f"{t}_lag{k}")) / F.lit(scaler[t][1])).alias("e")) for k in (1, 24) for t in TARGETS])
    found = test.select(F.explode(errors).alias("r")).groupBy("r.baseline", "r.target").agg(
        F.count(F.lit(1)).alias("windows"), F.avg(F.abs("r.e")).alias("mae"), F.sqrt(F.avg(F.col("r.e") ** 2)).alias("rmse"))
    every = unscaled.sparkSession.createDataFrame([(f"lag{k}", t) for k in (1, 24) for t in TARGETS], "baseline string, target string")
    return every.join(found, ["baseline", "target"], "left").select(
        "baseline", "target", F.coalesce("windows", F.lit(0)).cast("long").alias("windows"), "mae", "rmse")


# Reference SQL (DuckDB dialect) over the processed rows in original units.
FORECAST_BASELINES_BODY = "SELECT b.baseline, b.target, count(e) AS windows, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM (" + " UNION ALL ".join(
    f"SELECT 'lag{k}' AS baseline, '{t}' AS target" for k in (1, 24) for t in TARGETS) + ") b LEFT JOIN (" + " UNION ALL ".join(
    f"SELECT 'lag{k}' AS baseline, '{t}' AS target, ({t} - {t}_lag{k}) / (SELECT scale FROM processed_scaler WHERE \"column\" = '{t}') AS e FROM tested"
    for k in (1, 24) for t in TARGETS) + """) f ON f.baseline = b.baseline AND f.target = b.target GROUP BY b.baseline, b.target"""

TESTED_CTE = """tested AS (SELECT * FROM processed_positioned WHERE split = 'test'
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY "timestamp") > 24)"""


_RUNS: dict = {}


def cached(spark: SparkSession, kind: str, key: tuple, make):
    """``make()``, once per session and version of the input."""
    k = (spark.sparkContext.applicationId, kind, key)
    if k not in _RUNS:
        _RUNS[k] = make()
    return _RUNS[k]


def stored_experiment(spark: SparkSession, raw: DataFrame, cleaned: DataFrame) -> Experiment:
    """A run of the experiment, its results saved."""
    exp = run_experiment(raw, cleaned)
    store_experiment(spark, exp, scratch_path(spark, "experiment"))
    return exp
