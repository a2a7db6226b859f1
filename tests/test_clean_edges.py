"""Cleaning rules and derived columns on hand-built rows at every bound."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from meterline.operators.clean import DERIVED_COLUMNS, clean_trips, rejected_trips

SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

T0 = dt.datetime(2016, 3, 13, 7, 0, 0)  # a Sunday


def row(i, pickup=T0, minutes=10.0, passengers=1, distance=2.5, fare=10.0, extra=0.0, tax=0.5,
        tip=1.0, tolls=0.0, surcharge=0.3, total=12.0):
    if minutes is None:
        drop = None
    else:
        drop = pickup + dt.timedelta(minutes=minutes) if pickup else T0
    return (i, pickup, drop, passengers, distance, fare, extra, tax, tip, tolls, surcharge, total)


KEPT = {
    1: row(1),
    2: row(2, passengers=None, distance=None, fare=None, total=None),   # null measures pass
    3: row(3, passengers=6),
    4: row(4, fare=0.0, extra=0.0, tip=0.0, tolls=0.0, surcharge=0.0, tax=0.0),
    5: row(5, minutes=1 / 60),                                            # one second
    6: row(6, distance=1.005, minutes=60.0),
    7: row(7, minutes=0.5 / 60),                                          # half a second
}
REJECTED = {
    11: (row(11, pickup=None), ["pickup_null"]),
    12: (row(12, minutes=None), ["dropoff_null"]),
    13: (row(13, minutes=0.0), ["pickup_not_before_dropoff"]),
    14: (row(14, minutes=-5.0), ["pickup_not_before_dropoff"]),
    15: (row(15, distance=0.0), ["trip_distance"]),
    16: (row(16, total=0.0), ["total_amount"]),
    17: (row(17, passengers=0), ["passenger_count"]),
    18: (row(18, passengers=7), ["passenger_count"]),
    19: (row(19, fare=-0.01, tip=-1.0), ["fare_amount", "tip_amount"]),
    20: (row(20, extra=-1.0, tax=-0.5, surcharge=-0.3, tolls=-1.0),
         ["extra", "mta_tax", "improvement_surcharge", "tolls_amount"]),
    21: (row(21, distance=-3.0, passengers=9, total=-5.0), ["trip_distance", "passenger_count", "total_amount"]),
}


@pytest.fixture(scope="module")
def trips(spark):
    rows = list(KEPT.values()) + [r for r, _ in REJECTED.values()]
    return spark.createDataFrame(rows, SCHEMA)


def test_kept_and_rejected_partition_the_input(trips):
    kept = {r.trip_id for r in clean_trips(trips).collect()}
    rejected = {r.trip_id: list(r.reasons) for r in rejected_trips(trips).collect()}
    assert kept == set(KEPT)
    assert set(rejected) == set(REJECTED)
    for i, (_, reasons) in REJECTED.items():
        assert rejected[i] == reasons, i


def test_derived_columns(trips):
    out = {r.trip_id: r for r in clean_trips(trips).collect()}
    assert clean_trips(trips).columns[-len(DERIVED_COLUMNS):] == list(DERIVED_COLUMNS)
    r = out[1]
    assert (r.trip_duration, r.avg_speed, r.tip_percentage) == (10.0, 15.0, 10.0)
    assert (r.hour_of_day, r.day_of_week, r.is_rush_hour, r.trip_category) == (7, 1, True, "Medium")
    assert out[2].trip_category is None and out[2].avg_speed is None and out[2].tip_percentage is None
    assert out[4].tip_percentage is None          # fare 0 gives no tip share
    assert out[5].trip_duration == 0.02 and out[5].avg_speed == 7500.0
    assert out[6].avg_speed == 1.01               # 1.005 rounds half up from its decimal form
    assert out[7].trip_duration == 0.0 and out[7].avg_speed is None


@pytest.mark.parametrize("clock,rush", [((6, 59, 59), False), ((7, 0, 0), True), ((10, 59, 59), True),
                                        ((11, 0, 0), False), ((16, 59, 59), False), ((17, 0, 0), True),
                                        ((20, 59, 59), True), ((21, 0, 0), False)])
def test_rush_hour_bounds(spark, clock, rush):
    pickup = dt.datetime(2016, 3, 12, *clock)    # a Saturday: weekends count too
    df = clean_trips(spark.createDataFrame([row(1, pickup=pickup)], SCHEMA))
    assert df.first().is_rush_hour is rush


@pytest.mark.parametrize("distance,label", [(0.01, "Short"), (1.99, "Short"), (2.0, "Medium"), (9.99, "Medium"),
                                            (10.0, "Long"), (19.99, "Long"), (20.0, "Very Long"),
                                            (98765.4, "Very Long")])
def test_category_edges(spark, distance, label):
    df = clean_trips(spark.createDataFrame([row(1, distance=distance)], SCHEMA))
    assert df.first().trip_category == label


def test_subsecond_times_use_whole_seconds(spark):
    p = dt.datetime(2016, 1, 1, 0, 0, 0, 900000)
    d = dt.datetime(2016, 1, 1, 0, 1, 1, 100000)
    r = (1, p, d, 1, 1.0, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 6.0)
    assert clean_trips(spark.createDataFrame([r], SCHEMA)).first().trip_duration == round(61 / 60, 2)


def test_times_ignore_the_session_time_zone(spark):
    """Across the spring clock change a 01:50 to 03:10 trip still lasts 80 minutes."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = row(1, pickup=dt.datetime(2016, 3, 13, 1, 50), minutes=80.0)
        out = clean_trips(spark.createDataFrame([r], SCHEMA)).first()
        assert (out.trip_duration, out.hour_of_day) == (80.0, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
