"""Aggregate reports over raw and clean trips.

All reports are plain ``groupBy`` aggregations: Spark computes partial
aggregates map-side, so a hot key (one zone, file or category holding a large
share of rows) is collapsed before the shuffle and never lands whole in one
task.  Percentiles use ``percentile_approx`` (mergeable quantile sketches) and
distinct counts use HyperLogLog++ (``approx_count_distinct``), both partial
aggregates too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import features as ft
from meterline.functions import quality as q
from meterline.operators.clean import CLEAN_TRIPS_SQL, REJECTED_TRIPS_SQL, VALID_TRIP_SQL

# Rank accuracy of percentile_approx: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of HyperLogLog++ for distinct counts.
DISTINCT_RSD = 0.01


def hourly_trip_profile(clean: DataFrame) -> DataFrame:
    """Trips, mean speed and mean tip share per (weekday, hour)."""
    return (clean.groupBy("day_of_week", "hour_of_day")
            .agg(F.first("is_rush_hour").alias("is_rush_hour"),
                 F.count(F.lit(1)).alias("trips"),
                 F.avg("avg_speed").alias("avg_speed"),
                 F.avg("tip_percentage").alias("avg_tip_percentage")))


def rush_hour_share_by_category(clean: DataFrame) -> DataFrame:
    """Share of trips in rush hour per (distance category, weekday)."""
    rush = F.sum(F.when(F.col("is_rush_hour"), 1).otherwise(0)).cast("bigint")
    return (clean.groupBy("trip_category", "day_of_week")
            .agg(F.count(F.lit(1)).alias("trips"), rush.alias("rush_hour_trips"))
            .withColumn("rush_share", F.col("rush_hour_trips") / F.col("trips")))


def category_distribution(clean: DataFrame) -> DataFrame:
    """Trips, rush-hour trips and mean duration per distance category."""
    rush = F.sum(F.when(F.col("is_rush_hour"), 1).otherwise(0)).cast("bigint")
    return (clean.groupBy("trip_category")
            .agg(F.count(F.lit(1)).alias("trips"), rush.alias("rush_hour_trips"),
                 F.avg("trip_duration").alias("avg_duration")))


def clean_daily_counts(clean: DataFrame) -> DataFrame:
    """Trips, rush-hour trips, money total and mean tip share per pickup date."""
    rush = F.sum(F.when(F.col("is_rush_hour"), 1).otherwise(0)).cast("bigint")
    return (clean.groupBy(F.to_date(q.PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), rush.alias("rush_hour_trips"),
                 F.sum("total_amount").alias("total_amount_sum"),
                 F.avg("tip_percentage").alias("avg_tip_percentage")))


def duration_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per category."""
    pct = F.percentile_approx("trip_duration", [0.5, 0.9], accuracy)
    return (clean.groupBy("trip_category")
            .agg(F.count(F.lit(1)).alias("trips"), pct.alias("_p"))
            .select("trip_category", "trips", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90")))


def distinct_trips_per_file(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and approximate distinct trip ids per source file (never above rows)."""
    out = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trip_id", rsd).alias("_d"))
    return out.select("source_file", "rows",
                      F.least(F.col("_d"), F.col("rows")).cast("bigint").alias("distinct_trips"))


def quality_report_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: raw, valid and rejected counts, null pickups, pickup and load ranges."""
    valid = F.sum(F.when(q.is_valid(), 1).otherwise(0)).cast("bigint")
    nulls = F.sum(F.when(F.col(q.PICKUP).isNull(), 1).otherwise(0)).cast("bigint")
    return (raw.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows_raw"), valid.alias("rows_valid"), nulls.alias("null_pickups"),
                 F.min(q.PICKUP).alias("min_pickup"), F.max(q.PICKUP).alias("max_pickup"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
            .select("source_file", "rows_raw", "rows_valid",
                    (F.col("rows_raw") - F.col("rows_valid")).alias("rows_rejected"),
                    "null_pickups", "min_pickup", "max_pickup", "first_loaded", "last_loaded"))


def rejection_counts_by_rule(raw: DataFrame) -> DataFrame:
    """Rows failing each rule, plus 'any' (failing one or more) and 'none' (valid).

    One scan with one global aggregate; the single result row is unpivoted.
    """
    rules = q.trip_rules()
    aggs = [F.sum(F.when(r.fails, 1).otherwise(0)).cast("bigint").alias(r.name) for r in rules]
    aggs.append(F.sum(F.when(q.any_fails(rules), 1).otherwise(0)).cast("bigint").alias("any"))
    aggs.append(F.count(F.lit(1)).alias("_all"))
    wide = raw.agg(*aggs).withColumn("none", F.col("_all") - F.col("any")).drop("_all")
    names = [r.name for r in rules] + ["any", "none"]
    long = wide.unpivot([], names, "rule", "rows")
    return long.select("rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Trip ids delivered more than once, with their copy count and file.

    Copies of one id are equal in every column, so any row's file is the file.
    """
    return (raw.groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("source_file").alias("source_file"))
            .where(F.col("copies") > 1))


def dedup_trips(raw: DataFrame) -> DataFrame:
    """One row per trip id (copies are equal, so which one is kept does not matter)."""
    return raw.dropDuplicates(["trip_id"])


def zone_trip_report(raw: DataFrame, zone: str = "pu_location_id") -> DataFrame:
    """Per pickup zone: raw rows, clean rows, clean revenue and mean clean trip duration.

    One partial aggregate over the raw rows: a zone that holds a large share of
    all trips is summed map-side before the shuffle.
    """
    valid = q.is_valid()
    duration = ft.trip_duration(q.PICKUP, q.DROPOFF)
    return (raw.groupBy(zone)
            .agg(F.count(F.lit(1)).alias("rows_raw"),
                 F.sum(F.when(valid, 1).otherwise(0)).cast("bigint").alias("rows_clean"),
                 F.sum(F.when(valid, F.col("total_amount"))).alias("clean_total_amount"),
                 F.avg(F.when(valid, duration)).alias("avg_clean_duration")))


def raw_clean_reconciliation(raw: DataFrame) -> DataFrame:
    """Raw, clean, rejected and repeated row counts per pickup month.

    Copies of a trip id are equal rows, so one pass groups by id (collapsing
    copies map-side) and a second small aggregate rolls ids up by month: no
    window over trip ids and no join back to the raw rows.
    """
    per_id = (raw.groupBy("trip_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.first(F.trunc(F.col(q.PICKUP).cast("date"), "month")).alias("pickup_month"),
                   F.first(q.is_valid().cast("int")).alias("ok")))
    return (per_id.groupBy("pickup_month")
            .agg(F.sum("n").cast("bigint").alias("rows_raw"),
                 F.sum(F.col("n") * F.col("ok")).cast("bigint").alias("rows_clean"),
                 F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("bigint").alias("rows_repeated"))
            .select("pickup_month", "rows_raw", "rows_clean",
                    (F.col("rows_raw") - F.col("rows_clean")).alias("rows_rejected"), "rows_repeated"))


# DuckDB statements stating what each report returns, over the view taxi_trips.
_CLEAN_CTE = f"WITH clean AS ({CLEAN_TRIPS_SQL})\n"

HOURLY_TRIP_PROFILE_SQL = _CLEAN_CTE + """
SELECT day_of_week, hour_of_day, bool_or(is_rush_hour) AS is_rush_hour, count(*) AS trips,
       avg(avg_speed) AS avg_speed, avg(tip_percentage) AS avg_tip_percentage
FROM clean GROUP BY day_of_week, hour_of_day
"""

RUSH_HOUR_SHARE_BY_CATEGORY_SQL = _CLEAN_CTE + """
SELECT trip_category, day_of_week, count(*) AS trips,
       count(*) FILTER (WHERE is_rush_hour) AS rush_hour_trips,
       (count(*) FILTER (WHERE is_rush_hour)) / count(*) AS rush_share
FROM clean GROUP BY trip_category, day_of_week
"""

CATEGORY_DISTRIBUTION_SQL = _CLEAN_CTE + """
SELECT trip_category, count(*) AS trips, count(*) FILTER (WHERE is_rush_hour) AS rush_hour_trips,
       avg(trip_duration) AS avg_duration
FROM clean GROUP BY trip_category
"""

CLEAN_DAILY_COUNTS_SQL = _CLEAN_CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE is_rush_hour) AS rush_hour_trips,
       sum(total_amount) AS total_amount_sum, avg(tip_percentage) AS avg_tip_percentage
FROM clean GROUP BY 1
"""

QUALITY_REPORT_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS rows_raw,
       count(*) FILTER (WHERE {VALID_TRIP_SQL}) AS rows_valid,
       count(*) - count(*) FILTER (WHERE {VALID_TRIP_SQL}) AS rows_rejected,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM taxi_trips GROUP BY source_file
"""

REJECTION_COUNTS_BY_RULE_SQL = """
WITH r AS (SELECT unnest(reasons) AS rule FROM ({rejected}) AS x),
names AS (SELECT unnest(['pickup_null', 'dropoff_null', 'pickup_not_before_dropoff', 'trip_distance',
  'fare_amount', 'passenger_count', 'extra', 'mta_tax', 'improvement_surcharge', 'tip_amount',
  'tolls_amount', 'total_amount']) AS rule)
SELECT n.rule, count(r.rule) AS rows FROM names n LEFT JOIN r ON n.rule = r.rule GROUP BY n.rule
UNION ALL SELECT 'any', count(*) FILTER (WHERE NOT ({valid})) FROM taxi_trips
UNION ALL SELECT 'none', count(*) FILTER (WHERE {valid}) FROM taxi_trips
""".format(rejected=REJECTED_TRIPS_SQL, valid=VALID_TRIP_SQL)

DUPLICATE_RECORDS_SQL = """
SELECT trip_id, count(*) AS copies, any_value(source_file) AS source_file
FROM taxi_trips GROUP BY trip_id HAVING count(*) > 1
"""

DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"

RAW_CLEAN_RECONCILIATION_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY trip_id) AS copies FROM taxi_trips)
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS rows_raw, count(*) FILTER (WHERE {VALID_TRIP_SQL}) AS rows_clean,
       count(*) - count(*) FILTER (WHERE {VALID_TRIP_SQL}) AS rows_rejected,
       count(*) FILTER (WHERE copies > 1) AS rows_repeated
FROM t GROUP BY 1
"""

ZONE_TRIP_REPORT_SQL = _CLEAN_CTE + """
, r AS (SELECT pu_location_id, count(*) AS rows_raw FROM taxi_trips GROUP BY 1),
c AS (SELECT pu_location_id, count(*) AS n, sum(total_amount) AS amt, avg(trip_duration) AS dur
      FROM clean GROUP BY 1)
SELECT r.pu_location_id, r.rows_raw, coalesce(c.n, 0) AS rows_clean, c.amt AS clean_total_amount,
       c.dur AS avg_clean_duration
FROM r LEFT JOIN c ON r.pu_location_id IS NOT DISTINCT FROM c.pu_location_id
"""
