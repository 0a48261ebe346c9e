"""Periodic refit of the detector on recent readings.

The time axis is cut into periods (calendar months, ``period_months`` long).
For each period, a forest is fitted on the complete sensor-feature rows of
the ``lookback_days`` before it, its threshold is the (1 - contamination)
quantile of those rows' scores, and it scores every row of the period: the
model is swapped in at each period start.  Rows of a period without earlier
rows have no model, so their score and flag are null.

Each fit is an ordinary forest job (bounded pool, one group per tree), so
the number of jobs grows with the number of periods, not with the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.operators import features as fx
from solwind.operators.iforest import fit_forest, score_forest
from solwind.plans.detection import DEFAULT_CONTAMINATION, contamination_threshold, flag
from solwind.schema import DETECTOR_FEATURES, KEYS
from solwind.session import cut_lineage


def _period_starts(lo: dt.datetime, hi: dt.datetime, months: int) -> list[dt.datetime]:
    starts, y, m = [], lo.year, lo.month
    m = ((m - 1) // months) * months + 1
    while dt.datetime(y, m, 1) <= hi:
        starts.append(dt.datetime(y, m, 1))
        m += months
        while m > 12:
            m -= 12
            y += 1
    return starts


def _unscored(rows: DataFrame) -> DataFrame:
    return rows.select(*KEYS, F.lit(None).cast("timestamp_ntz").alias("model_start"),
                       F.lit(None).cast("double").alias("anomaly_score"), F.lit(None).cast("int").alias("pred_anomaly"))


def retrain_and_score(clean: DataFrame, period_months: int = 6, lookback_days: int = 90,
                      contamination: float = DEFAULT_CONTAMINATION, trees: int = 400, sample: int = 256,
                      max_features: int = 19, seed: int = 42) -> DataFrame:
    """Every row with its score by the model of its period, null without one: keys, model_start (the period start), anomaly_score,
    pred_anomaly."""
    codes = cut_lineage(fx.location_codes(clean))
    sensor = fx.sensor_features(clean, codes)
    vectors = cut_lineage(sensor.select(
        *KEYS, "anomaly", F.when(F.greatest(*[F.col(c).isNull() for c in sensor.columns]), F.lit(0))
        .otherwise(F.lit(1)).alias("_complete"), fx.feature_array().alias("features")))
    span = vectors.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    if span["lo"] is None:
        return _unscored(vectors)
    starts = _period_starts(span["lo"], span["hi"], period_months)
    parts = []
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else span["hi"] + dt.timedelta(hours=1)
        recent = vectors.filter((F.col("timestamp") >= F.lit(start - dt.timedelta(days=lookback_days)))
                                & (F.col("timestamp") < F.lit(start)) & (F.col("_complete") == 1))
        period = vectors.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        if recent.limit(1).count() == 0:
            parts.append(_unscored(period))
            continue
        forest = fit_forest(recent.select(*KEYS, "features"), trees=trees, sample=sample,
                            max_features=max_features, seed=seed, feature_names=DETECTOR_FEATURES)
        threshold = contamination_threshold(score_forest(recent.select(*KEYS, "features"), forest), contamination)
        scored = flag(score_forest(period.select(*KEYS, "features"), forest), threshold)
        parts.append(cut_lineage(scored.withColumn("model_start", F.lit(start).cast("timestamp_ntz"))
                                .select(*KEYS, "model_start", "anomaly_score", "pred_anomaly")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*KEYS, "model_start", "anomaly_score", "pred_anomaly")
