"""How many trips are under way, and how many start, where and when.

Both reports reduce trips to counts per moment or hour before anything is ordered, so a busy zone, day or
second costs no more than a quiet one after the first partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import quality as q
from meterline.operators.clean import CLEAN_TRIPS_SQL, one_per_trip
from meterline.sources.tables import shared_folder

PEAK_TRIPS_SQL = f"""
WITH trips AS (SELECT DISTINCT trip_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM ({CLEAN_TRIPS_SQL}) AS c),
changes AS (
  SELECT p AS moment, 1 AS change, 1 AS pickups FROM trips
  UNION ALL SELECT d, -1, 0 FROM trips
  UNION ALL SELECT DISTINCT date_trunc('day', p), 0, 0 FROM trips),
moments AS (SELECT moment, sum(change) AS change, sum(pickups) AS pickups FROM changes GROUP BY moment),
levels AS (SELECT moment, pickups, sum(change) OVER (ORDER BY moment) AS under_way FROM moments)
SELECT CAST(moment AS DATE) AS pickup_date, CAST(sum(pickups) AS BIGINT) AS pickups,
       CAST(max(under_way) AS BIGINT) AS peak_trips, arg_max(moment, (under_way, -epoch_us(moment))) AS peak_at
FROM levels GROUP BY 1 HAVING sum(pickups) > 0
"""

ZONE_HOURLY_DEMAND_SQL = f"""
WITH hours AS (
  SELECT pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS h, count(DISTINCT trip_id) AS n
  FROM ({CLEAN_TRIPS_SQL}) AS c GROUP BY ALL)
SELECT pu_location_id, hour_start, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(before) AS BIGINT) AS trips_week_before
FROM (SELECT pu_location_id, h AS hour_start, n, 0 AS before FROM hours
      UNION ALL SELECT pu_location_id, h + INTERVAL 168 HOUR, 0, n FROM hours) AS sides
GROUP BY ALL
"""


def _midnight(ts: str) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")


def _hour_start(ts: str) -> Column:
    return _midnight(ts) + F.make_dt_interval(hours=F.hour(ts))


def peak_trips_in_progress(clean: DataFrame) -> DataFrame:
    """Per pickup date: trips picked up, the most trips under way at one moment, and its first moment.

    A trip is under way from its pickup until just before its dropoff.  Pickups and dropoffs are changes to a
    running count.  The count is summed over the hours first (a short table, however many trips there are) and
    then within each hour, so trips that span days carry over and no task sees more than one hour's moments.
    """
    def change(at: Column, by: int, pickups: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(pickups).alias("pickups"))

    trips = one_per_trip(clean, q.PICKUP, q.DROPOFF)
    moments = (trips.select(F.inline(F.array(
        change(F.col(q.PICKUP), 1, 1), change(F.col(q.DROPOFF), -1, 0),
        change(_midnight(q.PICKUP), 0, 0))))                # every reported day has a count at midnight
        .groupBy("at").agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
        .withColumn("hour", _hour_start("at")))
    shared_folder(clean.sparkSession)                      # sets the checkpoint folder
    moments = moments.checkpoint()                          # read twice below
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("hour").agg(F.sum("change").alias("change"))
               .select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    levels = moments.withColumn("so_far", so_far).join(carried, "hour")
    level = F.col("carried") + F.col("so_far")
    highest = F.min(F.struct((-level).alias("below"), "at")).alias("highest")     # of equal levels the earliest
    return (levels.groupBy(F.to_date("at").alias("pickup_date")).agg(F.sum("pickups").alias("pickups"), highest)
            .where("pickups > 0")
            .select("pickup_date", "pickups", (-F.col("highest.below")).alias("peak_trips"), F.col("highest.at").alias("peak_at")))


def zone_hourly_demand(clean: DataFrame, lag_hours: int = 168) -> DataFrame:
    """Trips per pickup zone and hour, beside those of the same zone ``lag_hours`` earlier.

    Each hour's count is emitted twice, for its own hour and for the later one it is compared with, and the two
    are summed.  This needs no self-join, and an hour appears if either side had a trip.
    """
    hours = (one_per_trip(clean, "pu_location_id", q.PICKUP)
             .groupBy("pu_location_id", _hour_start(q.PICKUP).alias("hour_start")).count())
    both = F.array(
        F.struct("hour_start", F.col("count").alias("trips"), F.lit(0).cast("bigint").alias("trips_week_before")),
        F.struct((F.col("hour_start") + F.make_dt_interval(hours=F.lit(lag_hours))).alias("hour_start"),
                 F.lit(0).cast("bigint").alias("trips"), F.col("count").alias("trips_week_before")))
    return (hours.select("pu_location_id", F.inline(both)).groupBy("pu_location_id", "hour_start")
            .agg(F.sum("trips").alias("trips"), F.sum("trips_week_before").alias("trips_week_before")))
