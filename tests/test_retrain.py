"""Periodic refits score every row that has a model and keep the others."""

from pyspark.sql import functions as F

from solwind.plans.retrain import retrain_and_score
from solwind.schema import KEYS
from solwind.sources.ingest import clean_readings
from solwind.sources.tables import read_table


def test_rows_before_the_first_model_stay_unscored(spark, small_dir):
    clean = clean_readings(read_table(spark, small_dir, "readings"), read_table(spark, small_dir, "sites")).cache()
    scored = retrain_and_score(clean, trees=5).cache()
    assert scored.count() == clean.count() == scored.select(*KEYS).distinct().count()
    no_model = F.col("model_start").isNull()
    assert scored.filter(no_model).count() > 0
    assert scored.filter(no_model != F.col("anomaly_score").isNull()).count() == 0
    assert scored.filter(no_model != F.col("pred_anomaly").isNull()).count() == 0
