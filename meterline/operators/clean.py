"""Trip cleaning: drop anomalous rows, then add the seven derived columns.

``clean_trips`` is a single ``Filter`` + ``Project`` over its input: it plans
as one whole-stage-codegen stage with no shuffle, and its null/range tests are
pushed into the Parquet scan.  It passes through every input column, so it
works on the raw table and on freshly ingested CSV rows alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import features as ft
from meterline.functions import quality as q

DERIVED_COLUMNS: tuple[str, ...] = (
    "trip_duration", "avg_speed", "tip_percentage", "hour_of_day", "day_of_week",
    "is_rush_hour", "trip_category",
)


# Measures the rules and derived columns read, with their raw types.  A landed
# file may lack some of them; such a column counts as all null while cleaning.
# A table without pickup or dropoff times cannot be cleaned and raises an error.
RULE_INPUTS: dict[str, str] = {
    "passenger_count": "bigint",
    **{c: "double" for c in q.POSITIVE_COLUMNS + q.NON_NEGATIVE_COLUMNS},
}


def _absent_as_null(step: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Run ``step`` with absent rule inputs as typed null columns, then drop them again.

    The null literals are folded away by the optimizer, so a complete input
    plans exactly as before and an incomplete one needs no extra pass.
    """
    def run(df: DataFrame) -> DataFrame:
        present = {c.lower() for c in df.columns}         # Spark resolves names without regard to case
        absent = {c: t for c, t in RULE_INPUTS.items() if c.lower() not in present}
        if not absent:
            return step(df)
        filled = df.withColumns({c: F.lit(None).cast(t) for c, t in absent.items()})
        return step(filled).drop(*absent)
    run.__doc__ = step.__doc__
    return run


@_absent_as_null
def filter_valid(df: DataFrame) -> DataFrame:
    """Keep rows that pass every trip quality rule."""
    return df.where(q.is_valid())


@_absent_as_null
def filter_rejected(df: DataFrame) -> DataFrame:
    """Keep rows that fail at least one trip quality rule."""
    return df.where(q.any_fails(q.trip_rules()))


def add_trip_features(df: DataFrame) -> DataFrame:
    """Append the derived columns in their fixed order (speed uses the rounded duration)."""
    df = df.withColumn("trip_duration", ft.trip_duration(q.PICKUP, q.DROPOFF))
    return df.withColumns({
        "avg_speed": ft.avg_speed("trip_distance", "trip_duration"),
        "tip_percentage": ft.tip_percentage("tip_amount", "fare_amount"),
        "hour_of_day": ft.hour_of_day(q.PICKUP),
        "day_of_week": ft.day_of_week(q.PICKUP),
        "is_rush_hour": ft.is_rush_hour(ft.hour_of_day(q.PICKUP)),
        "trip_category": ft.trip_category("trip_distance"),
    })


@_absent_as_null
def clean_trips(df: DataFrame) -> DataFrame:
    """Valid rows of ``df`` with every input column unchanged plus the derived columns."""
    return df.transform(filter_valid).transform(add_trip_features)


def one_per_trip(trips: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each ``trip_id`` once; a record delivered again is an exact copy of the first."""
    return trips.select("trip_id", *columns).dropDuplicates(["trip_id"])


@_absent_as_null
def rejected_trips(df: DataFrame) -> DataFrame:
    """Rows the cleaning rules drop, with the names of the rules each one fails."""
    return df.transform(filter_rejected).withColumn("reasons", q.failed_rule_names())


# DuckDB statement over a view ``taxi_trips`` that states what ``clean_trips``
# returns.  ``round`` is applied to the double's shortest decimal text (Spark's
# rounding), Sunday is weekday 1, and durations use whole epoch seconds.
VALID_TRIP_SQL = """
tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
AND tpep_pickup_datetime < tpep_dropoff_datetime
AND (trip_distance IS NULL OR trip_distance > 0)
AND (total_amount IS NULL OR total_amount > 0)
AND (fare_amount IS NULL OR fare_amount >= 0)
AND (extra IS NULL OR extra >= 0)
AND (mta_tax IS NULL OR mta_tax >= 0)
AND (improvement_surcharge IS NULL OR improvement_surcharge >= 0)
AND (tip_amount IS NULL OR tip_amount >= 0)
AND (tolls_amount IS NULL OR tolls_amount >= 0)
AND (passenger_count IS NULL OR (passenger_count >= 1 AND passenger_count <= 6))
"""


def clean_trips_sql(source: str = "taxi_trips") -> str:
    """DuckDB SQL for the clean form of the rows of ``source`` (a table or subquery)."""
    r2 = "CAST(round(CAST(CAST({} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"
    dur = r2.format("(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0")
    return f"""
SELECT *,
  CASE WHEN trip_duration > 0 THEN {r2.format('trip_distance / (trip_duration / 60.0)')} END AS avg_speed,
  CASE WHEN fare_amount > 0 THEN {r2.format('tip_amount / fare_amount * 100.0')} END AS tip_percentage,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
  (hour(tpep_pickup_datetime) BETWEEN 7 AND 10 OR hour(tpep_pickup_datetime) BETWEEN 17 AND 20) AS is_rush_hour,
  CASE WHEN trip_distance IS NULL THEN NULL WHEN trip_distance < 2 THEN 'Short'
       WHEN trip_distance < 10 THEN 'Medium' WHEN trip_distance < 20 THEN 'Long'
       ELSE 'Very Long' END AS trip_category
FROM (SELECT *, {dur} AS trip_duration FROM {source} WHERE {VALID_TRIP_SQL}) AS v
"""


CLEAN_TRIPS_SQL = clean_trips_sql()

REJECTED_TRIPS_SQL = """
SELECT * EXCLUDE (r), list_filter(r, lambda x: x IS NOT NULL) AS reasons FROM (
SELECT *, [
  CASE WHEN tpep_pickup_datetime IS NULL THEN 'pickup_null' END,
  CASE WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_null' END,
  CASE WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'pickup_not_before_dropoff' END,
  CASE WHEN trip_distance <= 0 THEN 'trip_distance' END,
  CASE WHEN fare_amount < 0 THEN 'fare_amount' END,
  CASE WHEN passenger_count <= 0 OR passenger_count > 6 THEN 'passenger_count' END,
  CASE WHEN extra < 0 THEN 'extra' END,
  CASE WHEN mta_tax < 0 THEN 'mta_tax' END,
  CASE WHEN improvement_surcharge < 0 THEN 'improvement_surcharge' END,
  CASE WHEN tip_amount < 0 THEN 'tip_amount' END,
  CASE WHEN tolls_amount < 0 THEN 'tolls_amount' END,
  CASE WHEN total_amount <= 0 THEN 'total_amount' END] AS r
FROM taxi_trips WHERE NOT (""" + VALID_TRIP_SQL + """)) AS t
"""
