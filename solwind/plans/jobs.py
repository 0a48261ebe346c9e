"""Runnable jobs: each takes a session and the folder holding the raw tables
(``readings``, ``sites``, ``plants``, ``weather``, ``reading_corrections``
as Parquet) and returns the job's result as a DataFrame.

Most jobs start from the clean readings table (one row per site and hour,
latest delivery wins, unknown sites and off-hour rows quarantined) and build
lazily on it, so Catalyst plans each job as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import target_label
from solwind.operators import day_ahead as da
from solwind.operators import detection_metrics as dm
from solwind.operators import energy as en
from solwind.operators import episodes as ep
from solwind.operators import faults as flt
from solwind.operators import features as fx
from solwind.operators import feed_quality as fq
from solwind.operators import forecast_metrics as fm
from solwind.operators import lstm
from solwind.operators import power as pw
from solwind.operators import profile as pf
from solwind.operators import sequences as sq
from solwind.operators import splits as sp
from solwind.operators import timeseries as ts
from solwind.operators.iforest import score_forest
from solwind.operators.scaling import scaler_fit as fit_scaler
from solwind.operators.scaling import scaler_frame
from solwind.plans import detection as det
from solwind.plans import forecasting as fc
from solwind.plans import preprocess as pp
from solwind.plans import reports as rp
from solwind.plans import retrain as rt
from solwind.schema import KEYS, READING_COLUMNS, SCALED_COLUMNS, SPLITS, TARGETS
from solwind.session import cut_lineage, scratch_path
from solwind.sources import corrections as corr
from solwind.sources import feature_table as ft
from solwind.sources import model_store as ms
from solwind.sources import recovery as rec
from solwind.sources.ingest import (CLEAN_READINGS_SQL, SCAN_READINGS_BODY, normalise_readings, read_clean,
                                    run_ingest, with_clean)
from solwind.sources.tables import input_version, read_clean_table, read_splits, read_table, write_readings, write_splits


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_clean(spark, tables_dir)


def _saved_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean readings, saved once per version of the input: the steps that
    preprocess, detect and clean read them several times each."""
    return fc.cached(spark, "clean", input_version(spark, tables_dir), lambda: cut_lineage(_clean(spark, tables_dir)))


# --------------------------------------------------------------------------
# Ingest and layout


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load into a new folder: the clean table (13 reading columns and
    ``received_at``), the quarantine and the row counts are written; the
    stored clean table is returned."""
    result = run_ingest(spark, tables_dir, scratch_path(spark, "ingest"))
    return read_clean_table(spark, result.clean_path)


def merge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then merge the correction deliveries into the stored clean
    table in place (twice: the second run must change nothing); the stored
    table is returned."""
    folder = scratch_path(spark, "merge")
    result = run_ingest(spark, tables_dir, folder)
    corrections = read_table(spark, tables_dir, "reading_corrections")
    sites = read_table(spark, tables_dir, "sites")
    for _ in range(2):
        corr.merge_into_table(spark, result.clean_path, corrections, sites, os.path.join(folder, "rejected"))
    return read_clean_table(spark, result.clean_path)


def refresh_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and store the detector features, merge the correction
    deliveries, and refresh only the features that they touch (twice: the
    second run must change nothing); the stored features are returned."""
    folder = scratch_path(spark, "features")
    clean_path = run_ingest(spark, tables_dir, folder).clean_path
    ft.build_feature_table(spark, clean_path, folder)
    corrections = read_table(spark, tables_dir, "reading_corrections")
    sites = read_table(spark, tables_dir, "sites")
    for _ in range(2):
        corr.merge_into_table(spark, clean_path, corrections, sites, os.path.join(folder, "rejected"))
        ft.refresh_feature_table(spark, clean_path, folder, corr.corrected_keys(corrections, sites))
    return ft.read_feature_table(spark, folder).select(*fx.SENSOR_FEATURE_COLUMNS)


def recover_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then add the quarantined readings whose site and hour can be
    told to the stored clean table; they are returned."""
    folder = scratch_path(spark, "recovery")
    return rec.recover_into_table(spark, tables_dir, run_ingest(spark, tables_dir, folder).clean_path, folder)


def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed as delivered, read with its declared schema; ids
    normalised and NaN as null, every row kept."""
    return normalise_readings(read_table(spark, tables_dir, "readings"))


def simulate_site_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings estimated from weather, written as a readings table and
    read back."""
    path = scratch_path(spark, "simulated-readings")
    write_readings(pw.simulate_site_power(read_table(spark, tables_dir, "weather"),
                                          read_table(spark, tables_dir, "sites")), path)
    return spark.read.parquet(path)


def attach_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pw.attach_sites(read_table(spark, tables_dir, "weather"), read_table(spark, tables_dir, "sites"))


def pv_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pw.pv_estimate(read_table(spark, tables_dir, "weather"), read_table(spark, tables_dir, "sites"))


def wind_power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pw.wind_estimate(read_table(spark, tables_dir, "weather"), read_table(spark, tables_dir, "sites"))


# --------------------------------------------------------------------------
# Descriptive report


def load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.load_profile(_clean(spark, tables_dir))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row manifest, also written as JSON."""
    manifest = pf.dataset_manifest(_clean(spark, tables_dir))
    manifest.coalesce(1).write.mode("overwrite").json(scratch_path(spark, "dataset-manifest"))
    return manifest


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.summary_stats(_clean(spark, tables_dir))


def site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.site_summary(_clean(spark, tables_dir))


def sorted_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return pf.sorted_preview(_clean(spark, tables_dir), n)


def plant_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.plant_energy(_clean(spark, tables_dir), read_table(spark, tables_dir, "sites"),
                           read_table(spark, tables_dir, "plants"))


def fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's runs of faulty hours, with their fault types and measured
    against expected energy."""
    return ep.fault_episodes(_clean(spark, tables_dir))


def complete_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy per site, with faulty and missing hours estimated from
    the weather."""
    return en.complete_energy(_clean(spark, tables_dir), read_table(spark, tables_dir, "weather"), read_table(spark, tables_dir, "sites"))


def energy_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant's monthly energy as it stood on later reporting dates, while
    late, revised and corrected deliveries came in."""
    return en.energy_restatement(*(read_table(spark, tables_dir, t) for t in ("readings", "reading_corrections", "sites")))


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete, revised and delayed each site's readings were, by month."""
    return fq.feed_quality(read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "sites"))


def monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.monthly_energy(_clean(spark, tables_dir))


def capacity_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.capacity_factor(_clean(spark, tables_dir))


def monthly_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.monthly_anomaly_counts(_clean(spark, tables_dir))


def anomaly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.anomaly_type_counts(_clean(spark, tables_dir))


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.seasonal_profile(_clean(spark, tables_dir))


def density_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.target_histograms(_clean(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.correlation_matrix(_clean(spark, tables_dir))


def site_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.site_p95(_clean(spark, tables_dir))


def site_p95_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.site_p95_approx(_clean(spark, tables_dir))


def leading_period(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    clean = _clean(spark, tables_dir)
    t0 = clean.agg(F.min("timestamp")).first()[0]
    return pf.leading_period(clean, t0, days)


# --------------------------------------------------------------------------
# Row features


def _keyed(df: DataFrame, cols) -> DataFrame:
    return df.select(*KEYS, *cols)


def physics_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(fx.physics_ratios(_clean(spark, tables_dir)), ["ghi_solar_ratio", "solar_cap_util", "wind_cap_util"])


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pp.drop_incomplete(_clean(spark, tables_dir).select(*READING_COLUMNS))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(fx.calendar_features(_clean(spark, tables_dir)),
                  ["hour", "day_of_week", "month", "day_of_year", "is_weekend"])


def season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(fx.season(_clean(spark, tables_dir)), ["season", "season_name"])


def cyclical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(fx.cyclical_encoding(_clean(spark, tables_dir)),
                  ["hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos"])


def day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(fx.day_flags(_clean(spark, tables_dir)), ["is_daytime", "is_day"])


def location_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.location_codes(_clean(spark, tables_dir))


def abs_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(ts.abs_delta(_clean(spark, tables_dir)), list(ts.DELTA_SOURCES))


def sensor_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(ts.sensor_rolling(_clean(spark, tables_dir)), list(ts.sensor_rolling_columns()))


def stuck_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(ts.stuck_flags(_clean(spark, tables_dir)), list(ts.STUCK_SOURCES))


def sensor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.sensor_features(_clean(spark, tables_dir))


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.feature_vector(fx.sensor_features(_clean(spark, tables_dir)))


# --------------------------------------------------------------------------
# Gap filling, lags, rolling statistics


def hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.hourly_grid(_clean(spark, tables_dir).select(*READING_COLUMNS))


def ffill_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = ts.hourly_grid(_clean(spark, tables_dir).select(*READING_COLUMNS))
    return _keyed(ts.ffill_limited(grid), TARGETS)


def interpolate_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = ts.hourly_grid(_clean(spark, tables_dir).select(*READING_COLUMNS))
    return _keyed(ts.interpolate_time(ts.ffill_limited(grid)), TARGETS)


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.fill_gaps(_clean(spark, tables_dir).select(*READING_COLUMNS))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = pp.filled_observed_rows(_clean(spark, tables_dir))
    return _keyed(rows.withColumns(ts.lag_columns()), pp.LAG_COLUMNS)


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = pp.filled_observed_rows(_clean(spark, tables_dir))
    return _keyed(ts.rolling_features(rows), pp.ROLLING_COLUMNS)


# --------------------------------------------------------------------------
# Splits and scaling


def _complete_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and scaled columns of the complete processed rows before
    splitting, saved once: the split reads them for its per-site counts and
    again for the labels."""
    return cut_lineage(pp.drop_incomplete(pp.engineered(_clean(spark, tables_dir))).select(*KEYS, *SCALED_COLUMNS))


def positional_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.positional_split(_complete_processed(spark, tables_dir)).select(*KEYS, "split")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.chronological_split(_complete_processed(spark, tables_dir)).select(*KEYS, "split")


def union_splits(spark: SparkSession, tables_dir: str, splits=("train", "val")) -> DataFrame:
    split = sp.positional_split(_complete_processed(spark, tables_dir)).select(*KEYS, "split")
    return sp.select_splits(split, splits)


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = sp.positional_split(_complete_processed(spark, tables_dir))
    return fit_scaler(split)


def _prep(spark: SparkSession, tables_dir: str):
    return pp.cached_preprocess(spark, input_version(spark, tables_dir), lambda: _saved_clean(spark, tables_dir))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _processed(spark, tables_dir).select(*KEYS, "split", *SCALED_COLUMNS)


def feature_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _processed(spark, tables_dir).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    manifest = names.join(counts, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.lit(len(pp.PROCESSED_COLUMNS)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in TARGETS]).alias("target_cols"),
        F.array(*[F.lit(c) for c in SCALED_COLUMNS]).alias("scaled_cols"),
    )
    # Three rows, written as one JSON file.
    manifest.coalesce(1).write.mode("overwrite").json(scratch_path(spark, "feature-manifest"))
    return manifest


def split_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed table stored one folder per split and read back one
    split at a time (each read prunes the other folders): keys and split."""
    path = scratch_path(spark, "processed-splits")
    write_splits(_processed(spark, tables_dir), path)
    parts = [read_splits(spark, path, [s]).select(*KEYS, "split") for s in SPLITS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------
# Fault injection


def fault_plan(spark: SparkSession, tables_dir: str, rate: float = 0.025, seed: int = 42) -> DataFrame:
    return flt.fault_plan(_clean(spark, tables_dir), rate, seed)


def inject_faults(spark: SparkSession, tables_dir: str, rate: float = 0.025, seed: int = 42) -> DataFrame:
    return flt.inject_faults(_clean(spark, tables_dir), rate, seed)


def inject_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.inject_stage(_clean(spark, tables_dir), "spike")


def inject_dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.inject_stage(_clean(spark, tables_dir), "dropout")


def inject_stuck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.inject_stage(_clean(spark, tables_dir), "stuck")


def inject_noise_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.inject_stage(_clean(spark, tables_dir), "noise_burst")


# --------------------------------------------------------------------------
# Anomaly detection and its quality


def _detection(spark: SparkSession, tables_dir: str):
    return det.cached_detection(spark, input_version(spark, tables_dir), lambda: _saved_clean(spark, tables_dir))


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored and flagged test rows of the tuned isolation forest."""
    return _detection(spark, tables_dir).test_scored.select(
        *KEYS, "anomaly", "anomaly_type", "anomaly_score", "pred_anomaly")


def contamination_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detection(spark, tables_dir).sweep


def iforest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detection(spark, tables_dir).forest.nodes


def _all_vectors(spark: SparkSession, tables_dir: str, run) -> DataFrame:
    """Feature vectors of every clean row (missing features as 0)."""
    return fx.feature_vector(fx.sensor_features(_saved_clean(spark, tables_dir), run.codes), keep=())


def iforest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every clean row under the fitted forest."""
    run = _detection(spark, tables_dir)
    return score_forest(_all_vectors(spark, tables_dir, run), run.forest)


def contamination_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and flags of every clean row (threshold from the fitting rows)."""
    run = _detection(spark, tables_dir)
    return det.flag(score_forest(_all_vectors(spark, tables_dir, run), run.forest), run.threshold)


def detector_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored by a forest refitted every six months on the 90 days
    before, with the tuned contamination."""
    run = _detection(spark, tables_dir)
    return rt.retrain_and_score(_saved_clean(spark, tables_dir), contamination=run.contamination)


def detection_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.detection_outcome(detect_anomalies(spark, tables_dir)).select(
        *KEYS, "anomaly", "pred_anomaly", "outcome")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.confusion_matrix(detect_anomalies(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.classification_report(detect_anomalies(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.pr_curve(detect_anomalies(spark, tables_dir)).select("threshold", "precision", "recall")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.average_precision(detect_anomalies(spark, tables_dir))


def site_detection_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.site_detection_metrics(detect_anomalies(spark, tables_dir))


def site_f1_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.site_f1_ranking(dm.site_detection_metrics(detect_anomalies(spark, tables_dir)))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.score_histogram(detect_anomalies(spark, tables_dir))


def score_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.score_box_stats(detect_anomalies(spark, tables_dir))


def anomaly_timeline(spark: SparkSession, tables_dir: str, site: str | None = None) -> DataFrame:
    scored = detect_anomalies(spark, tables_dir)
    clean = _clean(spark, tables_dir).select(*KEYS, "solar_power_kw")
    return dm.anomaly_timeline(scored.join(clean, KEYS, "left"), site)


def best_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best contamination of the tuning sweep (highest F1)."""
    sweep = _detection(spark, tables_dir).sweep
    ranked = sweep.select(
        F.row_number().over(Window.orderBy("contamination")).cast("int").alias("position"),
        F.format_number("contamination", 2).alias("candidate"), F.col("f1").alias("value"))
    return dm.best_by_metric(ranked)


# --------------------------------------------------------------------------
# Cleaning and forecasting


def _repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The targets of the cleaned splits, saved once per version of the input."""
    return fc.cached(spark, "repaired", input_version(spark, tables_dir), lambda: fc.saved_repairs(
        _saved_clean(spark, tables_dir), _detection(spark, tables_dir), _prep(spark, tables_dir)))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.clean_dataset(_processed(spark, tables_dir), _repaired(spark, tables_dir))


def _experiment(spark: SparkSession, tables_dir: str) -> fc.Experiment:
    return fc.cached(spark, "experiment", input_version(spark, tables_dir), lambda: fc.stored_experiment(
        spark, _processed(spark, tables_dir), _cleaned(spark, tables_dir)))


def _forecasters(spark: SparkSession, tables_dir: str) -> tuple[fc.Forecasters, str]:
    """Forecasters trained on every window, and the folder where they are
    stored with what serving them needs."""

    def train():
        models = fc.train_forecasters(_processed(spark, tables_dir), _cleaned(spark, tables_dir))
        folder = scratch_path(spark, "forecasters")
        scaler, codes = scaler_frame(spark, _prep(spark, tables_dir).scaler), _detection(spark, tables_dir).codes
        for name, fit in (("raw", models.raw), ("cleaned", models.cleaned)):
            ms.save_forecaster(spark, fit.params, scaler, codes, os.path.join(folder, name))
        return models, folder

    return fc.cached(spark, "forecasters", input_version(spark, tables_dir), train)


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prep(spark, tables_dir).scaled


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.align_features(_processed(spark, tables_dir), fx.sensor_features(_clean(spark, tables_dir)))


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed feature table: 70 columns (eight standardised with
    train statistics) and the split."""
    return _processed(spark, tables_dir)


def clean_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows scored by the tuned forest on their unscaled sensor
    features, flagged, with flagged targets masked and imputed per site and
    split; adds pred_anomaly and anomaly_score."""
    return _cleaned(spark, tables_dir)


def mask_and_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _repaired(spark, tables_dir).select(*KEYS, "split", *TARGETS, "pred_anomaly")


def sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.sequence_windows(_processed(spark, tables_dir))


def sample_n(spark: SparkSession, tables_dir: str, n: int = 40_000, seed: int = 42) -> DataFrame:
    """Keys of at most n training windows, drawn by seeded hash."""
    steps = sq.numbered_steps(_processed(spark, tables_dir))
    return sq.sample_window_keys(steps, "train", n, seed).select(*sq.WINDOW_KEYS)


def epoch_batches(spark: SparkSession, tables_dir: str, epochs: int = 15, seed: int = 42,
                  shards: int = sp.SHARDS) -> DataFrame:
    keys = sample_n(spark, tables_dir, seed=seed)
    return sp.epoch_batches(keys, epochs, seed, shards)


def lstm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the forecaster trained on the raw splits."""
    return lstm.weights_frame(spark, _experiment(spark, tables_dir).fit_raw.params)


def lstm_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    exp = _experiment(spark, tables_dir)
    return fc.forecast_windows(exp.raw, exp.fit_raw.params).select(*KEYS, "target", "actual", "predicted")


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.history_frame(spark, _experiment(spark, tables_dir))


def _forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.forecast_metrics(fc.raw_test_forecasts(_experiment(spark, tables_dir)))


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast_metrics(spark, tables_dir)


def residual_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.residual_distribution(fc.raw_test_forecasts(_experiment(spark, tables_dir)))


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.forecast_vs_actual(fc.raw_test_forecasts(_experiment(spark, tables_dir)))


def forecast_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.forecast_improvement(_forecast_metrics(spark, tables_dir))


def average_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.average_improvement(_forecast_metrics(spark, tables_dir))


def cleaning_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.experiment_table(fm.forecast_metrics(_experiment(spark, tables_dir).forecasts))


def forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings, test errors, gains from cleaning and training history of the
    forecasters trained on all windows; also written as JSON beside their
    stored weights."""
    models, folder = _forecasters(spark, tables_dir)
    report = cut_lineage(fc.forecast_report(_processed(spark, tables_dir), models))
    report.coalesce(1).write.mode("overwrite").json(os.path.join(folder, "report"))
    return report


def next_hour_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's solar, wind and total power in the hour after its latest
    complete reading, by the stored forecaster trained on cleaned data."""
    _, folder = _forecasters(spark, tables_dir)
    return fc.next_hour_forecast(_prep(spark, tables_dir).unscaled, ms.load_forecaster(spark, os.path.join(folder, "cleaned")))


def day_ahead_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the day-ahead forecaster per hour ahead, against repeating
    the day before.  The forecaster is stored with its scaler, and from there
    forecasts each site's next 24 hours in kW; these are stored beside it."""
    prep, folder = _prep(spark, tables_dir), scratch_path(spark, "day-ahead")
    series = cut_lineage(da.site_series(prep.unscaled, prep.scaler))
    ms.save_day_ahead(spark, da.fit(series), scaler_frame(spark, prep.scaler), folder)
    weights, scaler = ms.load_day_ahead(spark, folder)
    da.next_day(series, weights, scaler).write.parquet(os.path.join(folder, "forecasts"))
    return da.held_out_errors(series, weights)


def forecast_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of two naive forecasts on all test windows, the bar that a
    trained forecaster has to beat."""
    prep = _prep(spark, tables_dir)
    return fc.forecast_baselines(prep.unscaled, prep.scaler)


# --------------------------------------------------------------------------
# Stored models and reports


def detector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector's quality overall and per site.  The report is written as
    JSON and with the stored forest, and the cleaned splits are stored as
    tables, one folder per split."""
    run, folder = _detection(spark, tables_dir), scratch_path(spark, "detector-report")
    report = cut_lineage(det.detector_report(run))
    report.coalesce(1).write.mode("overwrite").json(os.path.join(folder, "report"))
    ms.save_detector(spark, run.forest, run.threshold, run.contamination, run.codes, os.path.join(folder, "detector"))
    report.write.mode("overwrite").parquet(os.path.join(folder, "detector", "report"))
    write_splits(_cleaned(spark, tables_dir), os.path.join(folder, "cleaned"))
    return report


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler, forest and forecaster weights written as tables, read back,
    one row per stored item."""
    folder = scratch_path(spark, "models")
    run = _detection(spark, tables_dir)
    exp = _experiment(spark, tables_dir)
    prep = _prep(spark, tables_dir)
    paths = {k: os.path.join(folder, k) for k in ("scaler", "detector", "weights")}
    ms.save_scaler(scaler_frame(spark, prep.scaler), paths["scaler"])
    ms.save_detector(spark, run.forest, run.threshold, run.contamination, run.codes, paths["detector"])
    ms.save_weights(spark, exp.fit_raw.params, paths["weights"])
    return ms.stored_items(spark, paths["scaler"], paths["detector"], paths["weights"])


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every descriptive table from one read of the readings, as (table,
    row-as-JSON) rows; the tables are also written as Parquet."""
    tables = rp.eda_tables(rp.readings_for_report(read_table(spark, tables_dir, "readings")))
    rp.write_tables(tables, scratch_path(spark, "eda-report"))
    return rp.as_documents(tables)


def report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary, detector and forecast reports as JSON documents, written
    one file per report."""
    clean = _clean(spark, tables_dir)
    run = _detection(spark, tables_dir)
    exp = _experiment(spark, tables_dir)
    metrics = cut_lineage(_forecast_metrics(spark, tables_dir)).withColumn("label", target_label("target"))
    forecast = {
        "metrics": {f"{r['model']}/{r['label']}": {k: r[k] for k in ("mae", "rmse", "mape")}
                    for r in metrics.collect()},
        "improvement": {f"{r['kind']}/{r['metric']}": r["improvement_pct"]
                        for r in fm.average_improvement(metrics).collect()},
        "history": [r.asDict() for r in fc.history_frame(spark, exp).collect()],
    }
    docs = rp.report_documents(spark, {
        "summary": rp.summary_document(pf.summary_stats(clean)),
        "detector": det.detection_report(run),
        "forecast": forecast,
    })
    rp.write_reports(docs, scratch_path(spark, "reports"))
    return docs


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above whose result can be
# stated in SQL, composed from the constants beside each operator.  The raw
# tables are views named after them.


_GRID = ts.HOURLY_GRID_CTE
_FILLED = (ts.HOURLY_GRID_CTE, ts.FFILL_CTE, ts.INTERPOLATED_CTE)

INGEST_READINGS_SQL = CLEAN_READINGS_SQL
SCAN_READINGS_SQL = SCAN_READINGS_BODY
MERGE_CORRECTIONS_SQL = with_clean(corr.MERGE_CORRECTIONS_BODY, corr.MERGED_CTE)
REFRESH_FEATURES_SQL = with_clean(fx.SENSOR_FEATURES_BODY.replace("FROM clean", "FROM corrected"), corr.MERGED_CTE,
                                  f"corrected AS ({corr.MERGE_CORRECTIONS_BODY})")
FAULT_EPISODES_SQL = with_clean(ep.FAULT_EPISODES_SQL)
FEED_QUALITY_SQL = fq.FEED_QUALITY_SQL
COMPLETE_ENERGY_SQL = with_clean(en.COMPLETE_ENERGY_BODY, en.SITE_HOURS_CTE)
ENERGY_RESTATEMENT_SQL = en.ENERGY_RESTATEMENT_SQL
RECOVER_QUARANTINED_SQL = with_clean(rec.RECOVER_QUARANTINED_BODY)
LOAD_PROFILE_SQL = with_clean(pf.LOAD_PROFILE_SQL)
DATASET_MANIFEST_SQL = with_clean(pf.DATASET_MANIFEST_SQL)
SUMMARY_STATS_SQL = with_clean(pf.SUMMARY_STATS_SQL)
SITE_SUMMARY_SQL = with_clean(pf.SITE_SUMMARY_SQL)
SORTED_PREVIEW_SQL = with_clean(pf.SORTED_PREVIEW_SQL)
PLANT_ENERGY_SQL = with_clean(pf.PLANT_ENERGY_SQL)
MONTHLY_ENERGY_SQL = with_clean(pf.MONTHLY_ENERGY_SQL)
MONTHLY_ANOMALY_COUNTS_SQL = with_clean(pf.MONTHLY_ANOMALY_COUNTS_SQL)
CAPACITY_FACTOR_SQL = with_clean(pf.CAPACITY_FACTOR_SQL)
ANOMALY_TYPE_COUNTS_SQL = with_clean(pf.ANOMALY_TYPE_COUNTS_SQL)
SEASONAL_PROFILE_SQL = with_clean(pf.SEASONAL_PROFILE_SQL)
DENSITY_HISTOGRAM_SQL = with_clean(pf.DENSITY_HISTOGRAM_SQL, pf.DENSITY_HISTOGRAM_LONG_CTE)
CORRELATION_MATRIX_SQL = with_clean(pf.CORRELATION_MATRIX_SQL)
SITE_P95_SQL = with_clean(pf.SITE_P95_SQL)
LEADING_PERIOD_SQL = with_clean(pf.LEADING_PERIOD_SQL)
ATTACH_SITES_SQL = pw.ATTACH_SITES_SQL
PV_POWER_SQL = pw.PV_POWER_SQL
WIND_POWER_CURVE_SQL = pw.WIND_POWER_CURVE_SQL
SIMULATE_SITE_POWER_SQL = pw.SIMULATE_SITE_POWER_SQL
PHYSICS_RATIOS_SQL = with_clean(fx.PHYSICS_RATIOS_SQL)
DROP_INCOMPLETE_SQL = with_clean(fx.DROP_INCOMPLETE_SQL)
SENSOR_FEATURES_SQL = with_clean(fx.SENSOR_FEATURES_BODY)
FEATURE_VECTOR_SQL = with_clean(fx.FEATURE_VECTOR_BODY, fx.SENSOR_CTE)
CALENDAR_FEATURES_SQL = with_clean(fx.CALENDAR_FEATURES_SQL)
SEASON_SQL = with_clean(fx.SEASON_SQL)
CYCLICAL_ENCODING_SQL = with_clean(fx.CYCLICAL_ENCODING_SQL)
DAY_FLAGS_SQL = with_clean(fx.DAY_FLAGS_SQL)
LOCATION_CODE_SQL = with_clean(fx.LOCATION_CODE_SQL)
ABS_DELTA_SQL = with_clean(ts.ABS_DELTA_SQL)
SENSOR_ROLLING_SQL = with_clean(ts.SENSOR_ROLLING_SQL)
STUCK_FLAGS_SQL = with_clean(ts.STUCK_FLAGS_SQL)
HOURLY_GRID_SQL = with_clean(ts.HOURLY_GRID_SQL, _GRID)
FFILL_LIMITED_SQL = with_clean(ts.FFILL_LIMITED_SQL, ts.HOURLY_GRID_CTE, ts.FFILL_CTE)
INTERPOLATE_TIME_SQL = with_clean(ts.INTERPOLATE_TIME_SQL, *_FILLED)
FILL_GAPS_SQL = with_clean(ts.FILL_GAPS_SQL, *_FILLED)
LAG_FEATURES_SQL = with_clean(ts.LAG_FEATURES_SQL, *_FILLED, ts.OBSERVED_FILLED_CTE)
ROLLING_FEATURES_SQL = with_clean(ts.ROLLING_FEATURES_SQL, *_FILLED, ts.OBSERVED_FILLED_CTE)
FAULT_PLAN_SQL = with_clean(flt.FAULT_PLAN_SQL)
_STAGE_COLUMNS = [*KEYS, "solar_power_kw", "wind_power_kw", "anomaly", "anomaly_type"]
INJECT_SPIKE_SQL = flt.inject_sql("spike", _STAGE_COLUMNS, relabel=False)
INJECT_DROPOUT_SQL = flt.inject_sql("dropout", _STAGE_COLUMNS, relabel=False)
INJECT_STUCK_SQL = flt.inject_sql("stuck", _STAGE_COLUMNS, relabel=False)
INJECT_NOISE_BURST_SQL = flt.inject_sql("noise_burst", _STAGE_COLUMNS, relabel=False)
INJECT_FAULTS_SQL = flt.inject_sql("noise_burst", READING_COLUMNS)
_COMPLETE = (*_FILLED, ts.OBSERVED_FILLED_CTE, pp.COMPLETE_CTE)
_POSITIONED = (*_COMPLETE, pp.POSITIONAL_CTE)
POSITIONAL_SPLIT_SQL = with_clean(pp.POSITIONAL_SPLIT_SQL, *_POSITIONED)
CHRONOLOGICAL_SPLIT_SQL = with_clean(pp.CHRONOLOGICAL_SPLIT_SQL, *_COMPLETE)
UNION_SPLITS_SQL = with_clean(pp.UNION_SPLITS_SQL, *_POSITIONED)
SCALER_FIT_SQL = with_clean(pp.SCALER_FIT_SQL, *_POSITIONED, pp.SCALER_CTE)
STANDARD_SCALE_SQL = with_clean(pp.STANDARD_SCALE_SQL, *_POSITIONED, pp.SCALER_CTE)
FEATURE_MANIFEST_SQL = with_clean(pp.FEATURE_MANIFEST_SQL, *_POSITIONED)
SPLIT_STORE_SQL = POSITIONAL_SPLIT_SQL
_ENGINEERED = (*_FILLED, ts.OBSERVED_FILLED_CTE,
               *pp.engineered_ctes(ts.LAG_FEATURES_SQL, ts.ROLLING_FEATURES_SQL))
FORECAST_BASELINES_SQL = with_clean(fc.FORECAST_BASELINES_BODY, *_ENGINEERED, fc.TESTED_CTE)
PREPROCESS_SQL = with_clean(pp.PROCESSED_SELECT_SQL, *_ENGINEERED)
ALIGN_FEATURES_SQL = with_clean(pp.ALIGN_FEATURES_BODY, *_ENGINEERED, fx.SENSOR_CTE)
SEQUENCE_WINDOWS_SQL = with_clean(pp.SEQUENCE_WINDOWS_BODY, *_ENGINEERED, pp.PROCESSED_CTE)
SAMPLE_N_SQL = with_clean(pp.SAMPLE_N_BODY, *_ENGINEERED, pp.PROCESSED_CTE)

REFERENCE_SQL = {
    "ingest_readings": INGEST_READINGS_SQL,
    "scan_readings": SCAN_READINGS_SQL,
    "merge_corrections": MERGE_CORRECTIONS_SQL,
    "refresh_features": REFRESH_FEATURES_SQL,
    "fault_episodes": FAULT_EPISODES_SQL,
    "feed_quality": FEED_QUALITY_SQL,
    "complete_energy": COMPLETE_ENERGY_SQL,
    "energy_restatement": ENERGY_RESTATEMENT_SQL,
    "recover_quarantined": RECOVER_QUARANTINED_SQL,
    "forecast_baselines": FORECAST_BASELINES_SQL,
    "load_profile": LOAD_PROFILE_SQL,
    "dataset_manifest": DATASET_MANIFEST_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "site_summary": SITE_SUMMARY_SQL,
    "sorted_preview": SORTED_PREVIEW_SQL,
    "plant_energy": PLANT_ENERGY_SQL,
    "monthly_energy": MONTHLY_ENERGY_SQL,
    "monthly_anomaly_counts": MONTHLY_ANOMALY_COUNTS_SQL,
    "capacity_factor": CAPACITY_FACTOR_SQL,
    "anomaly_type_counts": ANOMALY_TYPE_COUNTS_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "density_histogram": DENSITY_HISTOGRAM_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "site_p95": SITE_P95_SQL,
    "leading_period": LEADING_PERIOD_SQL,
    "attach_sites": ATTACH_SITES_SQL,
    "pv_power": PV_POWER_SQL,
    "wind_power_curve": WIND_POWER_CURVE_SQL,
    "simulate_site_power": SIMULATE_SITE_POWER_SQL,
    "physics_ratios": PHYSICS_RATIOS_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "sensor_features": SENSOR_FEATURES_SQL,
    "feature_vector": FEATURE_VECTOR_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "season": SEASON_SQL,
    "cyclical_encoding": CYCLICAL_ENCODING_SQL,
    "day_flags": DAY_FLAGS_SQL,
    "location_code": LOCATION_CODE_SQL,
    "abs_delta": ABS_DELTA_SQL,
    "sensor_rolling": SENSOR_ROLLING_SQL,
    "stuck_flags": STUCK_FLAGS_SQL,
    "hourly_grid": HOURLY_GRID_SQL,
    "ffill_limited": FFILL_LIMITED_SQL,
    "interpolate_time": INTERPOLATE_TIME_SQL,
    "fill_gaps": FILL_GAPS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "fault_plan": FAULT_PLAN_SQL,
    "inject_spike": INJECT_SPIKE_SQL,
    "inject_dropout": INJECT_DROPOUT_SQL,
    "inject_stuck": INJECT_STUCK_SQL,
    "inject_noise_burst": INJECT_NOISE_BURST_SQL,
    "inject_faults": INJECT_FAULTS_SQL,
    "positional_split": POSITIONAL_SPLIT_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "union_splits": UNION_SPLITS_SQL,
    "scaler_fit": SCALER_FIT_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "feature_manifest": FEATURE_MANIFEST_SQL,
    "split_store": SPLIT_STORE_SQL,
    "preprocess": PREPROCESS_SQL,
    "align_features": ALIGN_FEATURES_SQL,
    "sequence_windows": SEQUENCE_WINDOWS_SQL,
    "sample_n": SAMPLE_N_SQL,
}
