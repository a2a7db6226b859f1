"""Full and incremental loads, the mark store and replays, on hand-built raw rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.operators import arrivals, loads
from meterline.operators.clean import clean_trips
from meterline.operators.marks import MARK_SCHEMA, current_marks, start_mark

RAW_SCHEMA = ("trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count bigint, trip_distance double, total_amount double, loaded_at timestamp_ntz, "
              "fare_amount double, extra double, mta_tax double, improvement_surcharge double, "
              "tip_amount double, tolls_amount double")
MONEY = (12.0, 0.0, 0.5, 0.3, 1.0, 0.0)
D = dt.datetime


def trip(i, pickup, valid=True, landed=D(2016, 6, 1)):
    drop = None if pickup is None else pickup + dt.timedelta(minutes=12)
    return (i, pickup, drop, 1, 3.0 if valid else 0.0, 15.0, landed, *MONEY)


def ids(df):
    return sorted(r.trip_id for r in df.select("trip_id").collect())


def test_start_mark_ignores_uncommitted_and_other_names(spark):
    rows = [("trip_pickup_mark", "t", "p", D(2016, 1, 1), 1, True, D(2016, 1, 2)),
            ("trip_pickup_mark", "t", "p", D(2016, 5, 1), 2, False, D(2016, 5, 2)),
            ("Trip_Pickup_Mark", "t", "p", D(2017, 1, 1), 9, True, D(2017, 1, 2)),
            ("trip_pickup_mark ", "t", "p", D(2018, 1, 1), 9, True, D(2018, 1, 2))]
    marks = spark.createDataFrame(rows, MARK_SCHEMA)
    s = start_mark(marks)
    assert (s.value, s.load_id, s.next_load_id) == (D(2016, 1, 1), 1, 2)
    assert current_marks(marks).count() == 3


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "trip_id bigint, v string")
    batch = spark.createDataFrame([(1, "new"), (1, "new"), (3, "ins")], "trip_id bigint, v string")
    got = sorted(tuple(r) for r in loads.upsert_by_key(target, batch).collect())
    assert got == [(1, "new"), (2, "keep"), (3, "ins")]


pickups = st.lists(st.tuples(st.integers(0, 400), st.booleans()), min_size=1, max_size=25)


def test_late_rows_skipped_view(spark):
    rows = [("trip_pickup_mark", "t", "p", D(2016, 1, 10), 1, True, D(2016, 1, 11))]
    start = start_mark(spark.createDataFrame(rows, MARK_SCHEMA))
    raw = spark.createDataFrame([trip(1, D(2016, 1, 5), landed=D(2016, 1, 12)),      # skipped
                                 trip(2, D(2016, 1, 10), landed=D(2016, 1, 12)),     # tied: skipped
                                 trip(3, D(2016, 1, 5), valid=False, landed=D(2016, 1, 12)),
                                 trip(4, D(2016, 1, 5), landed=D(2016, 1, 10)),      # landed before the mark
                                 trip(5, D(2016, 1, 20), landed=D(2016, 1, 12))], RAW_SCHEMA)
    assert ids(arrivals.late_rows_skipped(raw, start)) == [1, 2]
    assert ids(arrivals.incremental_scan(raw, start)) == [5]


def test_late_arrivals_by_file(spark):
    raw = spark.createDataFrame([
        trip(1, D(2016, 1, 5), landed=D(2016, 2, 1)),
        trip(2, D(2016, 1, 3), landed=D(2016, 2, 1)),     # same landing time: not late
        trip(3, D(2016, 1, 4), landed=D(2016, 2, 2)),     # late: the 5th landed earlier
        trip(4, D(2016, 1, 5), landed=D(2016, 2, 3)),     # tied with the prior maximum: late
        trip(5, None, landed=D(2016, 2, 3)),
        trip(6, D(2016, 1, 9), landed=D(2016, 2, 4))], RAW_SCHEMA)
    raw = raw.withColumn("source_file", F.when(F.col("trip_id") <= 2, "a").otherwise("b"))
    got = {r.source_file: (r.rows, r.late_rows, r.null_pickups) for r in arrivals.late_arrivals_by_file(raw).collect()}
    assert got == {"a": (2, 0, 0), "b": (4, 2, 1)}


class FailingSink:
    """A target whose next write fails before writing anything."""

    def __init__(self, inner):
        self.inner = inner

    def write_load(self, df, load_id):
        raise OSError("target unavailable")
