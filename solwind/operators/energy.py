"""Monthly energy beyond what the meters say: gaps and faults filled from the
weather, and totals as they stood at each reporting date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.functions.expressions import is_on_the_hour, nan_to_null, normalise_location, pv_power, wind_power
from solwind.functions.sizing import broadcast_if_small
from solwind.operators.months import every_month
from solwind.operators.power import PV_RAW_SQL, PV_SQL, WIND_SQL, site_dimension
from solwind.schema import KEYS, WEATHER_COLUMNS
from solwind.sources.corrections import classify_corrections
from solwind.sources.ingest import classify_readings


def complete_energy(clean: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy per site and month, faulty and missing hours estimated.

    Every hour from a site's first reading to its last is metered (no fault,
    both powers known), estimated from the weather by the site's capacities, or
    unknown.  Weather comes from the reading, or where it lacks a value from the
    weather table.  Columns: location_id, month, metered_hours, estimated_hours,
    unknown_hours, metered_mwh, estimated_mwh.

    Readings and weather meet in one exchange by site.  Hours that neither has
    are counted from the calendar, never built as rows.
    """
    metered = (F.col("anomaly") == 0) & F.col("solar_power_kw").isNotNull() & F.col("wind_power_kw").isNotNull()
    read = clean.select(*KEYS, metered.alias("_metered"), F.when(metered, F.col("solar_power_kw") + F.col("wind_power_kw")).alias("_power"),
                        *WEATHER_COLUMNS)
    seen = weather.filter(is_on_the_hour("timestamp")).select(
        normalise_location("location_id").alias("location_id"), "timestamp", *[nan_to_null(c).alias(f"_{c}") for c in WEATHER_COLUMNS])
    hours = read.unionByName(seen, allowMissingColumns=True).repartition("location_id").groupBy(*KEYS).agg(
        F.max("_metered").alias("_metered"), F.max("_power").alias("_power"),
        *[F.coalesce(F.max(c), F.max(f"_{c}")).alias(c) for c in WEATHER_COLUMNS])
    site = Window.partitionBy("location_id")
    reported = F.when(F.col("_metered").isNotNull(), F.col("timestamp"))
    within = hours.withColumns({"_first": F.min(reported).over(site), "_last": F.max(reported).over(site)}) \
        .filter(F.col("timestamp").between(F.col("_first"), F.col("_last")))
    estimate = (pv_power("ghi_w_m2", "ambient_temp_c", "solar_capacity_kw")
                + F.when(F.col("wind_speed_m_s").isNotNull(), wind_power("wind_speed_m_s", "wind_capacity_kw")))
    known = within.join(site_dimension(sites), "location_id").withColumn(
        "_estimate", F.when(~F.coalesce("_metered", F.lit(False)), estimate))
    months = known.groupBy("location_id", F.trunc(F.to_date("timestamp"), "MM").alias("_month")).agg(
        F.count_if("_metered").alias("metered_hours"), F.count("_estimate").alias("estimated_hours"),
        (F.sum("_power") / 1000).alias("metered_mwh"), (F.sum("_estimate") / 1000).alias("estimated_mwh"),
        F.min("_first").alias("_from"), F.max("_last").alias("_to"))
    own = {c: F.when(F.col("_own"), F.col(c)) for c in ("metered_hours", "estimated_hours", "metered_mwh", "estimated_mwh")}
    counted = every_month(months).withColumns({c: F.coalesce(v, F.lit(0)) for c, v in own.items()})
    return counted.select("location_id", "month", "metered_hours", "estimated_hours",
                          (F.col("hours_expected") - F.col("metered_hours") - F.col("estimated_hours")).alias("unknown_hours"),
                          "metered_mwh", "estimated_mwh")


def energy_restatement(raw: DataFrame, corrections: DataFrame, sites: DataFrame) -> DataFrame:
    """Each plant's energy of a month as it stood on later first days of months.

    A date sees, per site and hour, the latest reading or correction received
    before it; at equal times a delete wins, then the delivery with more
    energy.  Dates run from the month after to the first one that has seen
    every delivery for the plant and month.  Columns: plant_id, month, as_of,
    hours (that hold a row) and mwh.

    Each delivery counts from the first date that sees it to the one that sees
    its successor, so deliveries are summed by these two dates before they are
    laid out over the dates between: no running sum, and no copy of a row per
    date.
    """
    power = F.coalesce("solar_power_kw", F.lit(0.0)) + F.coalesce("wind_power_kw", F.lit(0.0))
    usable = F.col("_reject_reason").isNull()
    read = classify_readings(raw, sites).filter(usable).select(*KEYS, "received_at", F.lit(False).alias("_deleted"), power.alias("_power"))
    corrected = classify_corrections(corrections, sites).filter(usable).select(
        *KEYS, "received_at", (F.col("op") == "delete").alias("_deleted"), power.alias("_power"))

    def next_month(c):
        return F.add_months(F.trunc(F.to_date(c), "MM"), 1)

    order = Window.partitionBy(*KEYS).orderBy("received_at", "_deleted", "_power")
    deliveries = read.unionByName(corrected).withColumn("_seen", F.greatest(next_month("received_at"), next_month("timestamp"))) \
        .withColumn("_replaced", F.lead("_seen").over(order)).filter(F.col("_replaced").isNull() | (F.col("_replaced") > F.col("_seen")))
    plants = broadcast_if_small(sites.select(normalise_location("location_id").alias("location_id"), "plant_id"))
    sums = deliveries.join(plants, "location_id").groupBy("plant_id", next_month("timestamp").alias("_first"), "_seen", "_replaced").agg(
        F.count_if(~F.col("_deleted")).alias("_hours"), F.sum(F.when(~F.col("_deleted"), F.col("_power"))).alias("_kwh"))
    last = F.max("_seen").over(Window.partitionBy("plant_id", "_first"))
    dated = sums.withColumn("_last", last).withColumn("as_of", F.explode(F.expr("sequence(_first, _last, interval 1 month)")))
    valid = (F.col("as_of") >= F.col("_seen")) & (F.col("_replaced").isNull() | (F.col("as_of") < F.col("_replaced")))
    return dated.groupBy("plant_id", F.date_format(F.add_months("_first", -1), "yyyy-MM").alias("month"), "as_of").agg(
        F.coalesce(F.sum(F.when(valid, F.col("_hours"))), F.lit(0)).alias("hours"),
        (F.coalesce(F.sum(F.when(valid, F.col("_kwh"))), F.lit(0.0)) / 1000).alias("mwh"))


# Reference SQL (DuckDB dialect).  The first builds every hour of every site, over the
# clean-readings expression; the second looks up each date's latest deliveries.
_WEATHER = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in WEATHER_COLUMNS)

COMPLETE_ENERGY_BODY = f"""SELECT location_id, strftime("timestamp", '%Y-%m') AS month, count(*) FILTER (metered) AS metered_hours,
  count(*) FILTER (NOT metered AND known) AS estimated_hours, count(*) FILTER (NOT metered AND NOT known) AS unknown_hours,
  coalesce(sum(power) FILTER (metered), 0) / 1000 AS metered_mwh,
  coalesce(sum({PV_SQL} + {WIND_SQL}) FILTER (NOT metered AND known), 0) / 1000 AS estimated_mwh
  FROM (SELECT *, {PV_RAW_SQL} AS r, {" AND ".join(f"{c} IS NOT NULL" for c in WEATHER_COLUMNS)} AS known FROM site_hours)
  GROUP BY ALL"""

SITE_HOURS_CTE = f"""site_hours AS (
  SELECT h.location_id, h."timestamp", s.solar_capacity_kw, s.wind_capacity_kw, c.solar_power_kw + c.wind_power_kw AS power,
         coalesce(c.anomaly = 0 AND c.solar_power_kw IS NOT NULL AND c.wind_power_kw IS NOT NULL, false) AS metered,
         {", ".join(f"coalesce(c.{c}, w.{c}) AS {c}" for c in WEATHER_COLUMNS)}
  FROM (SELECT location_id, unnest(generate_series(min("timestamp"), max("timestamp"), INTERVAL 1 HOUR)) AS "timestamp"
        FROM clean GROUP BY location_id) h
  JOIN (SELECT upper(trim(location_id)) AS location_id, solar_capacity_kw, wind_capacity_kw FROM sites) s USING (location_id)
  LEFT JOIN clean c USING (location_id, "timestamp")
  LEFT JOIN (SELECT DISTINCT upper(trim(location_id)) AS location_id, "timestamp", {_WEATHER} FROM weather) w
    USING (location_id, "timestamp"))"""

_POWER = " + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END" for c in ("solar_power_kw", "wind_power_kw"))

ENERGY_RESTATEMENT_SQL = f"""WITH known AS (SELECT upper(trim(location_id)) AS site, plant_id FROM sites),
  deliveries AS (
    SELECT k.plant_id, d.*, date_trunc('month', ts)::DATE AS m FROM known k JOIN (
      SELECT upper(trim(location_id)) AS site, "timestamp" AS ts, received_at, false AS deleted, {_POWER} AS power FROM readings
      WHERE date_trunc('hour', "timestamp") = "timestamp"
      UNION ALL SELECT upper(trim(location_id)), "timestamp", received_at, op = 'delete', {_POWER} FROM reading_corrections) d USING (site)),
  dates AS (
    SELECT plant_id, m, unnest(generate_series(m + INTERVAL 1 MONTH, greatest(m, date_trunc('month', max(received_at))) + INTERVAL 1 MONTH,
                                               INTERVAL 1 MONTH))::DATE AS as_of FROM deliveries GROUP BY plant_id, m),
  stood AS (
    SELECT a.plant_id, a.m, a.as_of, max({{'at': received_at, 'deleted': deleted, 'power': power}}) AS won
    FROM dates a JOIN deliveries d ON d.plant_id = a.plant_id AND d.m = a.m AND d.received_at < a.as_of
    GROUP BY a.plant_id, a.m, a.as_of, d.site, d.ts)
  SELECT a.plant_id, strftime(a.m, '%Y-%m') AS month, a.as_of, count(s.won) AS hours, coalesce(sum(s.won.power), 0) / 1000 AS mwh
  FROM dates a LEFT JOIN stood s ON s.plant_id = a.plant_id AND s.m = a.m AND s.as_of = a.as_of AND NOT s.won.deleted
  GROUP BY a.plant_id, a.m, a.as_of"""
