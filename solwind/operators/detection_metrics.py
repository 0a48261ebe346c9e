"""Quality of a detector against known labels.

Inputs are scored rows: ``anomaly`` (truth, 0/1), ``anomaly_score`` and
``pred_anomaly``.  Every metric is an aggregate or a window over Spark rows;
what reaches the driver is bounded by the number of groups (fault types,
partitions), never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import round_half_even
from solwind.functions.sizing import broadcast_if_small
from solwind.operators.histogram import density_histogram
from solwind.operators.ordering import global_prefix, global_running_sums, grouped_exact_quantiles


def _ratio(num, den) -> F.Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def detection_outcome(scored: DataFrame, truth: str = "anomaly", pred: str = "pred_anomaly") -> DataFrame:
    """Tag each row TP, FN, FP or TN."""
    t, p = F.col(truth) == 1, F.col(pred) == 1
    return scored.withColumn(
        "outcome",
        F.when(t & p, F.lit("TP")).when(t, F.lit("FN")).when(p, F.lit("FP")).otherwise(F.lit("TN")),
    )


def confusion_counts(scored: DataFrame, truth: str = "anomaly", pred: str = "pred_anomaly") -> DataFrame:
    t, p = F.col(truth) == 1, F.col(pred) == 1
    return scored.agg(
        F.count_if(~t & ~p).alias("tn"), F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"), F.count_if(t & p).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, truth: str = "anomaly", pred: str = "pred_anomaly") -> DataFrame:
    """One row: tn, fp, fn, tp, precision and recall (0 when undefined)."""
    c = confusion_counts(scored, truth, pred)
    return c.select(
        *[F.col(k).cast("long").alias(k) for k in ("tn", "fp", "fn", "tp")],
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def classification_report(scored: DataFrame, truth: str = "anomaly", pred: str = "pred_anomaly") -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and
    weighted averages.  Undefined ratios are 0."""
    c = confusion_counts(scored, truth, pred)
    tn, fp, fn, tp = (F.col(k).cast("double") for k in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    w = c.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        _ratio(tp + tn, n).alias("acc"), n.alias("n"),
    )
    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))
    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    N = F.col("n")
    rows = F.array(
        row("normal", P0, R0, F0, S0),
        row("anomaly", P1, R1, F1, S1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), N),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N),
        row("weighted avg", _ratio(P0 * S0 + P1 * S1, N), _ratio(R0 * S0 + R1 * S1, N),
            _ratio(F0 * S0 + F1 * S1, N), N),
    )
    return w.select(F.explode(rows).alias("r")).select("r.*")


def pr_curve(scored: DataFrame, truth: str = "anomaly", score: str = "anomaly_score") -> DataFrame:
    """Precision and recall of flagging ``score >= t`` for each distinct
    score t, plus the end point (null threshold, precision 1, recall 0).

    Rows are grouped by score (a partial aggregate), and the descending
    running counts are computed over the distinct scores in range
    partitions with broadcast offsets, so no step holds all rows.
    """
    per_score = scored.filter(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(truth) == 1).alias("pos"), F.count(F.lit(1)).alias("n"))
    cum = global_running_sums(per_score, [F.col("threshold").desc()],
                              {"tp": F.col("pos").cast("long"), "flagged": F.col("n").cast("long")})
    positives = scored.agg(F.count_if(F.col(truth) == 1).alias("P"))
    curve = cum.crossJoin(F.broadcast(positives)).select(
        F.col("threshold").cast("double"),
        (F.col("tp_cum") / F.col("flagged_cum")).cast("double").alias("precision"),
        _ratio(F.col("tp_cum"), F.col("P")).alias("recall"),
        F.col("pos").cast("long").alias("_pos"), F.col("P").cast("long").alias("_P"),
    )
    end = positives.select(F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                           F.lit(0.0).alias("recall"), F.lit(0).cast("long").alias("_pos"),
                           F.col("P").cast("long").alias("_P"))
    return curve.unionByName(end)


def average_precision(scored: DataFrame, truth: str = "anomaly", score: str = "anomaly_score") -> DataFrame:
    """Step-sum average precision with ties grouped: the sum over distinct
    thresholds of (new true positives / positives) * precision.  Null when
    there is no positive."""
    curve = pr_curve(scored, truth, score)
    return curve.agg(
        F.sum(F.when(F.col("_P") > 0, F.col("_pos") / F.col("_P") * F.col("precision"))).alias("ap"),
        F.max("_P").alias("positives"),
    ).select(F.when(F.col("positives") > 0, F.col("ap")).cast("double").alias("average_precision"),
             F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"))


def site_detection_metrics(scored: DataFrame, truth: str = "anomaly", pred: str = "pred_anomaly") -> DataFrame:
    """Per site: true and predicted counts, precision and recall with a
    1e-9 guard, and F1 of the exact ratios (0 when undefined); 4 dp."""
    t, p = F.col(truth) == 1, F.col(pred) == 1
    c = scored.groupBy("location_id").agg(
        F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn"),
        F.count_if(t).alias("n_true"), F.count_if(p).alias("n_pred"))
    tp, fp, fn = (F.col(k).cast("double") for k in ("tp", "fp", "fn"))
    return c.select(
        "location_id", F.col("n_true").cast("long"), F.col("n_pred").cast("long"),
        round_half_even(tp / (tp + fp + F.lit(1e-9)), 4).alias("precision"),
        round_half_even(tp / (tp + fn + F.lit(1e-9)), 4).alias("recall"),
        round_half_even(_ratio(2 * tp, 2 * tp + fp + fn), 4).alias("f1"),
    )


def site_f1_ranking(site_metrics: DataFrame) -> DataFrame:
    """Sites by ascending F1 (ties by id) with a band and the unweighted mean.

    The rank is a global running count over range partitions, and the mean
    a one-row aggregate, so the per-site table is never gathered."""
    ranked, _ = global_prefix(site_metrics.select("location_id", "f1"),
                              [F.col("f1").asc_nulls_first(), F.col("location_id").asc()])
    mean = site_metrics.agg(F.avg("f1").alias("mean_f1"))
    return ranked.crossJoin(F.broadcast(mean)).select(
        "location_id", "f1", (F.col("_prefix") + 1).cast("int").alias("rank"),
        F.when(F.col("f1") < 0.5, F.lit("low")).when(F.col("f1") < 0.7, F.lit("mid")).otherwise(F.lit("high"))
        .alias("band"),
        F.col("mean_f1").cast("double"),
    )


def score_histogram(scored: DataFrame, truth: str = "anomaly", score: str = "anomaly_score") -> DataFrame:
    """Density of scores by true label: 80 bins normal, 60 anomalous."""
    bins = F.when(F.col(truth) == 1, F.lit(60)).otherwise(F.lit(80))
    return density_histogram(scored.select(F.col(truth).cast("int").alias("anomaly"), score),
                             score, ["anomaly"], bins)


def score_box_stats(scored: DataFrame, truth: str = "anomaly", score: str = "anomaly_score",
                    kind: str = "anomaly_type") -> DataFrame:
    """Box-plot statistics of scores per fault type on truly anomalous rows:
    quartiles (linear), whiskers at the most extreme values within 1.5 IQR
    of the box, outliers beyond; median_rank 1 is the highest median.

    Quartiles come from the distributed exact quantile helper, so a fault
    type holding a third of all rows is still spread over many tasks; the
    per-type bounds (one row per type) are broadcast back for the whiskers.
    """
    spark = scored.sparkSession
    rows = scored.filter((F.col(truth) == 1) & F.col(score).isNotNull()).select(kind, score)
    q = grouped_exact_quantiles(rows, score, [0.25, 0.5, 0.75], group_col=kind)
    if not q:
        return spark.createDataFrame([], "anomaly_type string, q1 double, median double, q3 double, "
                                         "whisker_lo double, whisker_hi double, n_outliers bigint, "
                                         "median_rank int")
    bounds = spark.createDataFrame([(k, *v) for k, v in q.items()], f"{kind} string, q1 double, median double, q3 double")
    bounds = bounds.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    inside = (F.col(score) >= F.col("_lo")) & (F.col(score) <= F.col("_hi"))
    agg = rows.join(broadcast_if_small(bounds), kind).groupBy(kind, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col(score))).alias("whisker_lo"),
        F.max(F.when(inside, F.col(score))).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"),
    )
    w = Window.orderBy(F.col("median").desc(), F.col(kind))
    return agg.select(
        F.col(kind).alias("anomaly_type"), "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.col("n_outliers").cast("long"), F.row_number().over(w).cast("int").alias("median_rank"))


def anomaly_timeline(scored: DataFrame, site: str | None = None, days: int = 30,
                     truth: str = "anomaly", pred: str = "pred_anomaly") -> DataFrame:
    """One site's rows within ``days`` of its middle true anomaly (number
    floor(count / 2) in time order, from 0), tagged by outcome; empty when
    the site has no anomaly.  Without ``site`` the first site (by id) with a
    true anomaly is shown."""
    if site is None:
        first = scored.filter(F.col(truth) == 1).agg(F.min("location_id")).first()[0]
        site = first if first is not None else ""
    rows = scored.filter(F.col("location_id") == F.lit(site))
    anomalies = rows.filter(F.col(truth) == 1).select("timestamp")
    w = Window.orderBy("timestamp")
    centre = (anomalies.withColumn("_i", F.row_number().over(w) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
              .filter(F.col("_i") == F.floor(F.col("_n") / 2)).select(F.col("timestamp").alias("_c")))
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    out = rows.crossJoin(F.broadcast(centre)).filter(
        (F.col("timestamp") >= F.col("_c") - span) & (F.col("timestamp") <= F.col("_c") + span))
    return detection_outcome(out, truth, pred).select(
        "location_id", "timestamp", "solar_power_kw", "anomaly_score", "outcome")


def best_by_metric(metrics: DataFrame, value: str = "value", position: str = "position",
                   candidate: str = "candidate", highest: bool = True) -> DataFrame:
    """The candidate with the best non-null value; the smallest position wins
    ties.  A top-1, so each partition keeps one row before the merge."""
    order = F.col(value).desc() if highest else F.col(value).asc()
    return metrics.filter(F.col(value).isNotNull()).orderBy(order, F.col(position).asc()).limit(1).select(
        F.col(position).cast("int").alias("position"), F.col(candidate).cast("string").alias("candidate"),
        F.col(value).cast("double").alias("value"))
