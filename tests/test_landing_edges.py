"""Landing files with unusual names, places and quoting, wider later loads, and zones with clock changes."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterline.operators import arrivals, clean
from meterline.plans import ingest_jobs
from meterline.sources.tables import read_table
from meterline.streaming import csv_stream

HEAD = "VendorID,store_and_fwd_flag,fare_amount"


def write(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_which_paths_each_selection_reads(spark, scratch):
    write(f"{scratch}/in", {n: "x" for n in ("t 2015.csv", "t_2016.csv", "t_2015.CSV", "note_2015.txt", "2015/t_2016.csv")})
    found = {r.file_name: tuple(r)[1:] for r in ingest_jobs.file_select(spark, f"{scratch}/in").collect()}
    no = (False,) * 4
    assert found == {"t 2015.csv": (True, True, True, False), "t_2016.csv": (True, True, False, True),
                     "t_2015.CSV": no, "note_2015.txt": no, "2015/t_2016.csv": no}


def test_stream_loads_hidden_names_once(spark, scratch):
    def run():
        csv_stream.start_csv_stream(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ckpt").awaitTermination()
        return sorted(r.VendorID for r in csv_stream.read_streamed_raw(spark, f"{scratch}/raw").collect())

    write(f"{scratch}/in", {"a.csv": f"{HEAD}\n1,N,5", "_b.csv": f"{HEAD}\n2,N,6", ".c.csv": f"{HEAD}\n3,N,7"})
    assert run() == [1, 2, 3]
    write(f"{scratch}/in", {"d.csv": f"{HEAD}\n4,N,5", "_e.csv": f"{HEAD}\n5,N,6"})
    assert run() == [1, 2, 3, 4, 5]


def test_stream_beside_subfolders(spark, scratch):
    write(f"{scratch}/in", {"a.csv": f"{HEAD}\n1,N,5", "b.csv": f"{HEAD}\n2,N,6", "year=2015/e.csv": f"{HEAD}\n3,N,7"})
    os.makedirs(f"{scratch}/other")
    folder = f"{scratch}/other/../in"
    csv_stream.start_csv_stream(spark, folder, f"{scratch}/raw", f"{scratch}/ckpt").awaitTermination()
    assert sorted(r.VendorID for r in csv_stream.read_streamed_raw(spark, f"{scratch}/raw").collect()) == [1, 2]


def test_column_names_in_another_case_are_still_checked(spark, small_dir):
    trips = read_table(spark, small_dir, "taxi_trips")
    renamed = clean.clean_trips(trips.withColumnRenamed("passenger_count", "Passenger_Count"))
    assert "Passenger_Count" in renamed.columns
    assert renamed.count() == clean.clean_trips(trips).count()
    for column in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        with pytest.raises(AnalysisException):
            clean.clean_trips(trips.drop(column)).count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_late_rows_around_clock_changes(spark, zone, kind):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = []
        for day in (dt.date(2015, 3, 8), dt.date(2015, 11, 1), dt.date(2015, 11, 2)):
            rows += [(f"{day}", f"{day} 12:00:00", f"{day} 13:00:00"), (f"{day}", f"{day} 11:00:00", f"{day} 13:00:00.5"),
                     (f"{day}", f"{day} 10:00:00", f"{day} 14:00:00")]
        raw = spark.createDataFrame(rows, "source_file string, p string, l string").select(
            "source_file", F.col("p").cast(kind).alias("tpep_pickup_datetime"), F.col("l").cast(kind).alias("loaded_at"))
        assert {r.late_rows for r in arrivals.late_arrivals_by_file(raw).collect()} == {2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
