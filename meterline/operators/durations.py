"""What a trip's duration should be: odd ones out among trips of the same route, and a model that predicts it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import quality as q
from meterline.operators.clean import CLEAN_TRIPS_SQL, one_per_trip
from meterline.operators.marks import ts_literal
from meterline.sources.tables import replace_table, run_folder

ROUTE = ("pu_location_id", "do_location_id")

UNUSUAL_DURATIONS_SQL = f"""
WITH trips AS (
  SELECT DISTINCT trip_id, pu_location_id, do_location_id, trip_duration FROM ({CLEAN_TRIPS_SQL}) AS c
  WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
compared AS (SELECT *, median(trip_duration) OVER (PARTITION BY pu_location_id, do_location_id) AS typical_duration FROM trips)
SELECT *, trip_duration / typical_duration AS duration_ratio FROM compared
WHERE typical_duration > 0 AND (round(trip_duration / typical_duration, 6) > 5 OR round(trip_duration / typical_duration, 6) < 0.2)
"""

#: Inputs of the duration model; a null counts as -1, which a tree can tell apart.
MODEL_INPUTS = ("trip_distance", "pu_location_id", "do_location_id", "passenger_count", "RatecodeID", "VendorID")
DEFAULT_SPLIT = dt.datetime(2016, 7, 1)
#: Trips that one task learns from (about 75 bytes each).
TASK_TRIPS = 200_000


def typical_durations(trips: DataFrame) -> DataFrame:
    """The exact median ``trip_duration`` of every route.

    Equal durations are counted first and the middle is found by running counts, so the work for a busy route
    grows with its distinct durations and its trips are never held together.
    """
    counts = trips.groupBy(*ROUTE, "trip_duration").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    up_to = F.sum("n").over(route.orderBy("trip_duration"))
    placed = counts.select("*", up_to.alias("up_to"), F.sum("n").over(route).alias("trips"))
    middle = (F.col("up_to") * 2 >= F.col("trips")) & ((F.col("up_to") - F.col("n")) * 2 <= F.col("trips"))
    return (placed.where(middle).groupBy(*ROUTE)
            .agg(((F.min("trip_duration") + F.max("trip_duration")) / 2).alias("typical_duration")))


def unusual_trip_durations(clean: DataFrame, factor: float = 5.0) -> DataFrame:
    """Trips that took over ``factor`` times, or under one ``factor``-th of, their route's median duration.

    Trips without a zone, and routes whose median is zero, are left out.
    """
    trips = one_per_trip(clean, *ROUTE, "trip_duration").where(" AND ".join(f"{c} IS NOT NULL" for c in ROUTE))
    typical = typical_durations(trips).where("typical_duration > 0")
    ratio = F.col("trip_duration") / F.nullif("typical_duration", F.lit(0.0))
    compared = F.round("duration_ratio", 6)
    return (trips.join(typical, list(ROUTE)).withColumn("duration_ratio", ratio)
            .where((compared > factor) | (compared < round(1 / factor, 6)))
            .select("trip_id", *ROUTE, "trip_duration", "typical_duration", "duration_ratio"))


def _inputs() -> list[Column]:
    """What is known when a trip starts; never its dropoff, speed or money."""
    known = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in MODEL_INPUTS]
    return [*known, F.hour(q.PICKUP).cast("double").alias("hour"), F.dayofweek(q.PICKUP).cast("double").alias("weekday")]


def predicted_durations(clean: DataFrame, split: dt.datetime = DEFAULT_SPLIT, trees: int = 12, depth: int = 4) -> DataFrame:
    """Predict the duration of trips picked up from ``split`` on, learning from earlier trips alone.

    Gradient-boosted trees are fitted to the logarithm of the duration, so that a few trips of days do not pull the
    others along.  Trees take missing values as they are, and a prediction is always finite and at least zero.
    Without earlier trips every prediction is zero.

    Each step of the fit goes over all earlier trips, so they are dealt to tasks by their number: one file of these
    few columns can hold many millions.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    spark = clean.sparkSession
    inputs = _inputs()
    names = [*MODEL_INPUTS, "hour", "weekday"]
    columns = [*MODEL_INPUTS, q.PICKUP, "trip_duration"]
    trips = one_per_trip(clean, *columns)
    later = (F.col(q.PICKUP) >= ts_literal(split)).alias("later")
    path = os.path.join(run_folder(spark, "duration_model"), "trips")
    replace_table(trips.select("trip_id", "trip_duration", F.log1p("trip_duration").alias("target"), later, *inputs), path)
    table = spark.read.parquet(path)
    earlier, wanted = table.where(~F.col("later")), table.where("later")
    known = earlier.count()
    if not known:
        return wanted.select("trip_id", "trip_duration", F.lit(0.0).alias("predicted_duration"))
    features = VectorAssembler(inputCols=names, outputCol="features")
    dealt = features.transform(earlier.repartition(known // TASK_TRIPS + 1, "trip_id"))
    model = GBTRegressor(labelCol="target", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(dealt)
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_duration")
    return model.transform(features.transform(wanted)).select("trip_id", "trip_duration", predicted)
