"""Labelled fault injection into an existing readings table.

Faults make a detector measurable against known labels.  Per site with
``n`` rows in time order there are ``E = max(1, floor(n * rate))`` events;
each type gets ``floor(E * share)`` of them.  Every random choice is a hash
draw of (seed, site, type, event, purpose), so the same seed gives the same
faults whatever the partitioning.

Types apply in order spike, dropout, stuck, noise burst; per (row, column)
the outcome is: the stuck anchor if a stuck event covers it, else 0 under a
dropout, else the spike value, else the original; then times every noise
factor covering it.  A row touched by any event is labelled with the last
type applied to it.  ``total_power_kw`` is never changed.

The work is joins of the numbered readings with the exploded event rows
(a few percent of the table); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import hash_uniform
from solwind.schema import KEYS, READING_COLUMNS
from solwind.session import cut_lineage
from solwind.sources.ingest import CLEAN_READINGS_CTE

# Fault types in application order: (name, share of events, shortest and
# longest run in rows, inclusive).
FAULT_TYPES = [
    ("spike", 0.30, 1, 1),
    ("dropout", 0.30, 1, 5),
    ("stuck", 0.25, 3, 11),
    ("noise_burst", 0.15, 2, 7),
]
STAGE = {name: i + 1 for i, (name, _, _, _) in enumerate(FAULT_TYPES)}
FAULT_COLUMNS = ["solar_power_kw", "wind_power_kw"]
SPIKE_FACTOR = (2.5, 5.0)
NOISE_FACTOR = (0.1, 3.0)


def number_rows(df: DataFrame) -> DataFrame:
    """Zero-based ``row_no`` per site in time order and the site's ``n``."""
    w = Window.partitionBy("location_id").orderBy("timestamp")
    return df.withColumn("row_no", (F.row_number().over(w) - 1).cast("long")) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("location_id")))


def fault_plan(df: DataFrame, rate: float = 0.025, seed: int = 42) -> DataFrame:
    """One row per planned event: site, type, event_no (1.. per site and type),
    target column, start row (uniform, with replacement) and run length."""
    sites = df.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    events = F.greatest(F.lit(1), F.floor(F.col("n").cast("double") * F.lit(float(rate))))
    types = F.array(*[
        F.struct(F.lit(name).alias("t"), F.lit(share).alias("share"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
        for name, share, lo, hi in FAULT_TYPES
    ])
    per_type = (
        sites.withColumn("_e", events)
        .select("location_id", "n", "_e", F.explode(types).alias("ft"))
        .withColumn("_cnt", F.floor(F.col("_e").cast("double") * F.col("ft.share")).cast("int"))
        .filter(F.col("_cnt") > 0)
        .withColumn("event_no", F.explode(F.sequence(F.lit(1), F.col("_cnt"))))
    )
    key = (F.col("location_id"), F.col("ft.t"), F.col("event_no"))
    u_start = hash_uniform(seed, *key, purpose="start")
    u_col = hash_uniform(seed, *key, purpose="column")
    u_len = hash_uniform(seed, *key, purpose="length")
    span = (F.col("ft.hi") - F.col("ft.lo") + 1).cast("double")
    return per_type.select(
        "location_id",
        F.col("ft.t").alias("anomaly_type"),
        F.col("event_no").cast("int").alias("event_no"),
        F.when(u_col < 0.5, F.lit("solar_power_kw")).otherwise(F.lit("wind_power_kw")).alias("target_col"),
        F.floor(u_start * F.col("n").cast("double")).cast("long").alias("start_row"),
        (F.col("ft.lo") + F.floor(u_len * span)).cast("int").alias("length"),
    )


def _covered_rows(plan: DataFrame, sizes: DataFrame) -> DataFrame:
    """Explode each event over its rows, cut at the series end."""
    return (
        plan.join(sizes, "location_id")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .withColumn("row_no", F.col("start_row") + F.col("offset"))
        .filter(F.col("row_no") < F.col("n"))
        .withColumn("stage", F.element_at(
            F.create_map(*[x for k, v in STAGE.items() for x in (F.lit(k), F.lit(v))]), F.col("anomaly_type")))
    )


def _original_value(numbered: DataFrame, rows: DataFrame, row_col: str) -> DataFrame:
    """The pre-injection value of ``target_col`` at ``row_col`` of each row."""
    values = numbered.select("location_id", F.col("row_no").alias(row_col), *FAULT_COLUMNS)
    return rows.join(values, ["location_id", row_col], "left").withColumn(
        "orig", F.when(F.col("target_col") == "solar_power_kw", F.col("solar_power_kw"))
        .otherwise(F.col("wind_power_kw"))
    ).drop(*FAULT_COLUMNS)


def fault_effects(numbered: DataFrame, plan: DataFrame, seed: int = 42, through: str = "noise_burst",
                  relabel: bool = True) -> DataFrame:
    """Per touched (site, row): value to set and factor to apply for each
    fault column, and the last fault type applied to the row.

    ``through`` stops after that type (for the per-type stages).
    """
    last_stage = STAGE[through]
    sizes = numbered.groupBy("location_id").agg(F.max("n").alias("n"))
    covered = _covered_rows(plan.filter(F.col("anomaly_type").isin(
        [t for t, s in STAGE.items() if s <= last_stage])), sizes)

    # Spikes: the site's exact 95th percentile of that column times u.
    p95 = numbered.groupBy("location_id").agg(
        F.percentile("solar_power_kw", 0.95).alias("p_solar"),
        F.percentile("wind_power_kw", 0.95).alias("p_wind"),
    )
    key = (F.col("location_id"), F.col("anomaly_type"), F.col("event_no"))
    lo, hi = SPIKE_FACTOR
    spikes = covered.filter(F.col("stage") == 1).join(p95, "location_id", "left").withColumn(
        "value",
        F.when(F.col("target_col") == "solar_power_kw", F.col("p_solar")).otherwise(F.col("p_wind"))
        * (F.lit(lo) + F.lit(hi - lo) * hash_uniform(seed, *key, purpose="factor")),
    ).select("location_id", "row_no", "target_col", "stage", "event_no", "value")
    drops = covered.filter(F.col("stage") == 2).select(
        "location_id", "row_no", "target_col", "stage", "event_no", F.lit(0.0).alias("value"))
    setters = spikes.unionByName(drops)

    # Stuck runs repeat the value their first row had after spikes and
    # dropouts, before any stuck event.
    stuck = covered.filter(F.col("stage") == 3)
    if last_stage >= 3:
        starts = stuck.select("location_id", "anomaly_type", "event_no", "target_col", "start_row").distinct()
        before = setters.groupBy("location_id", "row_no", "target_col").agg(
            F.max_by("value", F.struct("stage", "event_no")).alias("set_before"))
        anchors = _original_value(numbered, starts, "start_row").join(
            before.withColumnRenamed("row_no", "start_row"), ["location_id", "start_row", "target_col"], "left"
        ).select("location_id", "event_no", "target_col",
                 F.coalesce("set_before", "orig").alias("anchor"))
        stuck_set = stuck.join(anchors, ["location_id", "event_no", "target_col"]).select(
            "location_id", "row_no", "target_col", "stage", "event_no", F.col("anchor").alias("value"))
        setters = setters.unionByName(stuck_set)

    lo, hi = NOISE_FACTOR
    noise = covered.filter(F.col("stage") == 4).select(
        "location_id", "row_no", "target_col", "event_no", "offset",
        (F.lit(lo) + F.lit(hi - lo) * hash_uniform(seed, *key, F.col("offset"), purpose="noise")).alias("factor"),
    )

    per_cell_set = setters.groupBy("location_id", "row_no", "target_col").agg(
        F.max_by("value", F.struct("stage", "event_no")).alias("set_to"),
        F.lit(True).alias("is_set"),
    )
    per_cell_mult = noise.groupBy("location_id", "row_no", "target_col").agg(
        F.aggregate(
            F.array_sort(F.collect_list(F.struct("event_no", "offset", "factor"))),
            F.lit(1.0), lambda acc, e: acc * e["factor"],
        ).alias("factor")
    )
    cells = per_cell_set.join(per_cell_mult, ["location_id", "row_no", "target_col"], "full")
    row_stage = covered.groupBy("location_id", "row_no").agg(F.max("stage").alias("last_stage"))
    per_row = cells.groupBy("location_id", "row_no").agg(*[
        expr for c in FAULT_COLUMNS for expr in (
            F.max(F.when(F.col("target_col") == c, F.col("is_set"))).alias(f"{c}__is_set"),
            F.max(F.when(F.col("target_col") == c, F.col("set_to"))).alias(f"{c}__set"),
            F.max(F.when(F.col("target_col") == c, F.col("factor"))).alias(f"{c}__mult"),
        )
    ])
    return row_stage.join(per_row, ["location_id", "row_no"], "left")


def apply_effects(numbered: DataFrame, effects: DataFrame, relabel: bool = True) -> DataFrame:
    """Readings with the effects applied and their rows labelled; with
    ``relabel`` all other rows become normal, else they keep their labels."""
    names = F.create_map(*[x for k, v in STAGE.items() for x in (F.lit(v), F.lit(k))])
    out = numbered.join(effects, ["location_id", "row_no"], "left")
    cols = {}
    for c in FAULT_COLUMNS:
        base = F.when(F.col(f"{c}__is_set").isNotNull(), F.col(f"{c}__set")).otherwise(F.col(c))
        cols[c] = F.when(F.col(f"{c}__mult").isNotNull(), base * F.col(f"{c}__mult")).otherwise(base)
    cols["anomaly"] = F.when(F.col("last_stage").isNotNull(), F.lit(1)).otherwise(F.lit(0) if relabel else F.col("anomaly")).cast("int")
    cols["anomaly_type"] = F.when(F.col("last_stage").isNotNull(), names[F.col("last_stage")]).otherwise(
        F.lit("none") if relabel else F.col("anomaly_type"))
    return out.withColumns(cols)


def inject_faults(df: DataFrame, rate: float = 0.025, seed: int = 42, through: str = "noise_burst",
                  relabel: bool = True) -> DataFrame:
    """Corrupt a readings table with labelled faults; returns the 13 reading
    columns.  The same seed gives the same output."""
    # Saved once: the plan, the percentiles, the anchors and the output all read the numbered rows.
    numbered = cut_lineage(number_rows(df.select(*READING_COLUMNS)))
    plan = fault_plan(numbered.select("location_id"), rate, seed)
    effects = fault_effects(numbered, plan, seed, through)
    return apply_effects(numbered, effects, relabel).select(*READING_COLUMNS)


def inject_stage(df: DataFrame, through: str, rate: float = 0.025, seed: int = 42) -> DataFrame:
    """Rows after applying fault types up to ``through``; rows that no fault
    touches stay as they are, labels included."""
    return inject_faults(df, rate, seed, through, relabel=False).select(
        *KEYS, "solar_power_kw", "wind_power_kw", "anomaly", "anomaly_type")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the plan with rate 0.025 and seed 42,
# over the clean-readings expression.  Draws use the same md5 rule as
# ``hash_uniform``.


def _draw_sql(purpose: str) -> str:
    return ("((('0x' || substr(md5(concat_ws('|', '42', location_id, t, event_no::VARCHAR, '" + purpose
            + "')), 1, 13))::BIGINT + 0.5) / 4503599627370496.0)")


FAULT_PLAN_SQL = """SELECT location_id, t AS anomaly_type, event_no::INTEGER AS event_no,
  CASE WHEN """ + _draw_sql("column") + """ < 0.5 THEN 'solar_power_kw' ELSE 'wind_power_kw' END AS target_col,
  floor(""" + _draw_sql("start") + """ * n)::BIGINT AS start_row,
  (lo + floor(""" + _draw_sql("length") + """ * (hi - lo + 1)))::INTEGER AS length
  FROM (
    SELECT location_id, n, t, lo, hi, unnest(range(1, cnt + 1)) AS event_no FROM (
      SELECT s.location_id, s.n, f.t, f.lo, f.hi,
             floor(greatest(1, floor(s.n * 0.025::DOUBLE)) * f.share)::BIGINT AS cnt
      FROM (SELECT location_id, count(*) AS n FROM clean GROUP BY location_id) s,
           (VALUES ('spike', 0.30::DOUBLE, 1, 1), ('dropout', 0.30::DOUBLE, 1, 5),
                   ('stuck', 0.25::DOUBLE, 3, 11), ('noise_burst', 0.15::DOUBLE, 2, 7)) f(t, share, lo, hi))
    WHERE cnt > 0)"""


def _event_draw_sql(purpose: str, extra: str = "") -> str:
    return ("((('0x' || substr(md5(concat_ws('|', '42', c.location_id, c.anomaly_type, c.event_no::VARCHAR, "
            + extra + "'" + purpose + "')), 1, 13))::BIGINT + 0.5) / 4503599627370496.0)")


_CLEAN_FOR_FAULTS = CLEAN_READINGS_CTE.strip()


def inject_sql(through: str, columns: list[str], relabel: bool = True) -> str:
    """Reference SQL for the readings after fault types up to ``through``
    (rate 0.025, seed 42), over the clean-readings expression."""
    last = STAGE[through]
    order = "stage * 1000000 + event_no"
    cols = []
    for c in columns:
        if c in FAULT_COLUMNS:
            base = f"CASE WHEN s_{c}.is_set THEN s_{c}.set_to ELSE r.{c} END"
            cols.append(f"CASE WHEN m_{c}.factor IS NOT NULL THEN ({base}) * m_{c}.factor ELSE {base} END AS {c}")
        elif c == "anomaly":
            cols.append(f"CASE WHEN g.last_stage IS NULL THEN {'0' if relabel else 'r.anomaly'} ELSE 1 END::INTEGER AS anomaly")
        elif c == "anomaly_type":
            cols.append("CASE g.last_stage WHEN 1 THEN 'spike' WHEN 2 THEN 'dropout' WHEN 3 THEN 'stuck' "
                        "WHEN 4 THEN 'noise_burst' ELSE " + ("'none'" if relabel else "r.anomaly_type") + " END AS anomaly_type")
        else:
            cols.append(f"r.{c}")
    joins = "".join(
        f" LEFT JOIN cells s_{c} ON s_{c}.location_id = r.location_id AND s_{c}.row_no = r.row_no"
        f" AND s_{c}.target_col = '{c}'"
        f" LEFT JOIN mults m_{c} ON m_{c}.location_id = r.location_id AND m_{c}.row_no = r.row_no"
        f" AND m_{c}.target_col = '{c}'" for c in FAULT_COLUMNS)
    return f"""WITH {_CLEAN_FOR_FAULTS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY "timestamp") - 1 AS row_no,
                    count(*) OVER (PARTITION BY location_id) AS n FROM clean),
plan AS ({FAULT_PLAN_SQL}),
sizes AS (SELECT location_id, max(n) AS n FROM numbered GROUP BY location_id),
covered AS (
  SELECT c.*, c.start_row + c.off AS row_no,
         CASE c.anomaly_type WHEN 'spike' THEN 1 WHEN 'dropout' THEN 2 WHEN 'stuck' THEN 3 ELSE 4 END AS stage
  FROM (SELECT p.*, unnest(range(0, p.length)) AS off FROM plan p) c JOIN sizes s USING (location_id)
  WHERE c.start_row + c.off < s.n
    AND CASE c.anomaly_type WHEN 'spike' THEN 1 WHEN 'dropout' THEN 2 WHEN 'stuck' THEN 3 ELSE 4 END <= {last}),
p95 AS (SELECT location_id, quantile_cont(solar_power_kw, 0.95) AS p_solar,
               quantile_cont(wind_power_kw, 0.95) AS p_wind FROM numbered GROUP BY location_id),
setters AS (
  SELECT c.location_id, c.row_no, c.target_col, c.stage, c.event_no,
         (CASE WHEN c.target_col = 'solar_power_kw' THEN q.p_solar ELSE q.p_wind END)
           * (2.5 + 2.5 * {_event_draw_sql('factor')}) AS value
  FROM covered c LEFT JOIN p95 q USING (location_id) WHERE c.stage = 1
  UNION ALL
  SELECT location_id, row_no, target_col, stage, event_no, 0.0 FROM covered WHERE stage = 2),
before AS (SELECT location_id, row_no, target_col, arg_max_null(value, {order}) AS set_before
           FROM setters GROUP BY ALL),
anchors AS (
  SELECT DISTINCT st.location_id, st.event_no, st.target_col,
         coalesce(b.set_before, CASE WHEN st.target_col = 'solar_power_kw' THEN o.solar_power_kw
                                     ELSE o.wind_power_kw END) AS anchor
  FROM (SELECT DISTINCT location_id, event_no, target_col, start_row FROM covered WHERE stage = 3) st
  LEFT JOIN numbered o ON o.location_id = st.location_id AND o.row_no = st.start_row
  LEFT JOIN before b ON b.location_id = st.location_id AND b.row_no = st.start_row AND b.target_col = st.target_col),
all_setters AS (
  SELECT * FROM setters
  UNION ALL
  SELECT c.location_id, c.row_no, c.target_col, c.stage, c.event_no, a.anchor
  FROM covered c JOIN anchors a USING (location_id, event_no, target_col) WHERE c.stage = 3),
cells AS (SELECT location_id, row_no, target_col, arg_max_null(value, {order}) AS set_to, true AS is_set
          FROM all_setters GROUP BY location_id, row_no, target_col),
mults AS (SELECT location_id, row_no, target_col,
                 product(0.1 + 2.9 * {_event_draw_sql('noise', 'c.off::VARCHAR, ')}) AS factor
          FROM covered c WHERE stage = 4 GROUP BY location_id, row_no, target_col),
last_stage AS (SELECT location_id, row_no, max(stage) AS last_stage FROM covered GROUP BY location_id, row_no)
SELECT {", ".join(cols)}
FROM numbered r{joins}
LEFT JOIN last_stage g ON g.location_id = r.location_id AND g.row_no = r.row_no"""
