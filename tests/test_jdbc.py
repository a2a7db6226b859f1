"""JDBC targets on an embedded in-process database: replace, append, sliced reads and pushdown."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators.marks import ts_literal
from meterline.plans.load_queries import derby_table

SCHEMA = "trip_id bigint, tpep_pickup_datetime timestamp_ntz, source_file string, fare_amount double"
ROWS = [(1, dt.datetime(2016, 3, 13, 2, 30), "trips 2016+03 é.csv", 10.0),
        (2, None, " spaced ", None),
        (3, dt.datetime(2016, 3, 14, 8, 0), "b.csv", 0.0),
        (3, dt.datetime(2016, 3, 14, 8, 0), "b.csv", 0.0),
        (40, dt.datetime(2016, 4, 1), "c.csv", 5.5)]


def test_round_trip_append_and_slices(spark):
    table = derby_table(spark, "t", "TRIPS")
    df = spark.createDataFrame(ROWS, SCHEMA)
    table.replace(df)
    back = table.read()
    assert dict(back.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)

    table.write_load(df.where("trip_id = 40"))
    sliced = table.read("trip_id", 2, 30, 3)      # bounds inside the data: end slices are open
    assert sliced.rdd.getNumPartitions() == 3
    assert sorted(r.trip_id for r in sliced.collect()) == [1, 2, 3, 3, 40, 40]

    table.replace(df.where("trip_id = 1"))
    assert [r.trip_id for r in table.read().collect()] == [1]


def test_mark_filter_reaches_the_database(spark):
    table = derby_table(spark, "p", "TRIPS")
    table.replace(spark.createDataFrame(ROWS, SCHEMA))
    inc = table.read().where(F.col("tpep_pickup_datetime") > ts_literal(dt.datetime(2016, 3, 13, 12)))
    plan = inc._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(tpep_pickup_datetime" in plan
    assert sorted(r.trip_id for r in inc.collect()) == [3, 3, 40]


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Moscow", "America/Sao_Paulo"])
def test_times_keep_their_reading_or_are_refused(spark, zone):
    table = derby_table(spark, "zones" + zone[-3:], "TIMES")
    df = spark.sql("SELECT TIMESTAMP '2015-11-01 05:13:27' AS t")
    zones, before = spark.sparkContext._jvm.java.util.TimeZone, spark.conf.get("spark.sql.session.timeZone")
    own = zones.getDefault()
    try:
        zones.setDefault(zones.getTimeZone("UTC"))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        table.replace(spark.sql("SELECT TIMESTAMP '2015-11-01 05:13:27' AS t"))
        assert table.read().selectExpr("string(t)").first()[0] == "2015-11-01 05:13:27"
        zones.setDefault(zones.getTimeZone(zone))
        with pytest.raises(RuntimeError, match="user.timezone"):
            table.replace(df)
    finally:
        zones.setDefault(own)
        spark.conf.set("spark.sql.session.timeZone", before)
