"""Laws of the processed table, the cleaned table and masking."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solwind.operators.iforest import fit_forest, score_forest
from solwind.operators.timeseries import mask_and_impute
from solwind.plans import forecasting as fc
from solwind.plans import jobs
from solwind.plans import preprocess as pp
from solwind.schema import DETECTOR_FEATURES, SCALED_COLUMNS


def test_processed_columns_and_scaling_law(spark, small_dir):
    df = jobs.preprocess(spark, small_dir)
    assert df.columns == [*pp.PROCESSED_COLUMNS, "split"]
    assert len(pp.PROCESSED_COLUMNS) == 70
    train = df.filter(F.col("split") == "train")
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in SCALED_COLUMNS],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in SCALED_COLUMNS]).first()
    for c in SCALED_COLUMNS:
        assert stats[f"m_{c}"] == pytest.approx(0.0, abs=1e-9)
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{c}"] == pytest.approx(0.0, abs=1e-12)
    assert df.filter(F.greatest(*[F.col(c).isNull() for c in pp.PROCESSED_COLUMNS])).count() == 0


def test_mask_and_impute_rules(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("S", base + dt.timedelta(hours=i), "train", v, v, v, f)
            for i, (v, f) in enumerate([(1.0, 1), (2.0, 0), (3.0, 1), (None, 0), (5.0, 1), (6.0, 0)])]
    rows.append(("T", base, "train", 7.0, 7.0, 7.0, 1))  # a series flagged throughout
    df = spark.createDataFrame(rows, "location_id string, timestamp timestamp_ntz, split string, "
                                     "solar_power_kw double, wind_power_kw double, total_power_kw double, "
                                     "pred_anomaly int")
    got = [r["solar_power_kw"] for r in mask_and_impute(df).filter(F.col("location_id") == "S")
           .orderBy("timestamp").collect()]
    # Flagged rows take the latest earlier unflagged value, else the next
    # one; an unflagged missing value stays missing.
    assert got == [2.0, 2.0, 2.0, None, 2.0, 6.0]
    t = mask_and_impute(df).filter(F.col("location_id") == "T").first()
    assert t["solar_power_kw"] is None


def test_clean_dataset_keeps_every_processed_row(spark, small_dir):
    processed = jobs.preprocess(spark, small_dir)
    cleaned = jobs.clean_dataset(spark, small_dir)
    assert cleaned.count() == processed.count()
    keys = ["location_id", "timestamp"]
    joined = processed.alias("p").join(cleaned.alias("c"), keys)
    unflagged = joined.filter(F.col("c.pred_anomaly") == 0)
    assert unflagged.filter(F.col("p.solar_power_kw") != F.col("c.solar_power_kw")).count() == 0
    assert cleaned.filter(~F.col("anomaly_score").between(0, 1)).count() == 0


def test_repairs_move_no_other_columns_and_score_missing_features_as_zeros(spark):
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=i) for i in range(40)]
    sensor = spark.createDataFrame([("S", t, *[float((i * 7 + j) % 11) for j in range(24)]) for i, t in enumerate(hours[:-1])],
                                   "location_id string, timestamp timestamp_ntz, " + ", ".join(f"{c} double" for c in DETECTOR_FEATURES))
    processed = spark.createDataFrame([("S", t, "train", 1.0, 2.0, 3.0, 4.0) for t in hours],
                                      "location_id string, timestamp timestamp_ntz, split string, solar_power_kw double, "
                                      "wind_power_kw double, total_power_kw double, other double")
    vectors = sensor.select("location_id", "timestamp", F.array(*DETECTOR_FEATURES).alias("features"))
    forest = fit_forest(vectors, trees=5, sample=16, feature_names=DETECTOR_FEATURES)
    repaired = fc.repaired_targets(processed, sensor, forest, 2.0)
    assert "other" not in repaired.columns
    zeros = spark.createDataFrame([(hours[-1], [0.0] * 24)], "timestamp timestamp_ntz, features array<double>")
    expected = {r["timestamp"]: r["anomaly_score"] for r in score_forest(vectors.drop("location_id").unionByName(zeros), forest).collect()}
    cleaned = fc.clean_dataset(processed, repaired)
    assert cleaned.columns == ["location_id", "timestamp", "split", "solar_power_kw", "wind_power_kw",
                               "total_power_kw", "other", "anomaly_score", "pred_anomaly"]
    assert {r["timestamp"]: r["anomaly_score"] for r in cleaned.collect()} == expected
