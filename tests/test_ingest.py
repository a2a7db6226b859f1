"""Landing-folder ingest on a small hand-written folder with every kind of drift."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from meterline.plans import ingest_jobs as ij

HEAD_2015 = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RateCodeID,"
             "fare_amount,total_amount")
HEAD_2016 = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
             "fare_amount,total_amount")
# Made-up trip lines for the test.
FILES = {
    "trips_2015-01.csv": [HEAD_2015,
                          "1,2015-01-01 10:00:00,2015-01-01 10:10:00,1,2.5,1,10,12",
                          "",
                          "2,2015-02-30 07:00:00,2015-01-01 10:10:00,NaN,x,1,,12",
                          "1,2015-01-01 10:00:00,2015-01-01 10:10:00,1,2.5,1,10,12"],
    "trips 2016+01 é.csv": [HEAD_2016 + ",congestion_surcharge",
                            "2,2016-01-01T10:00:00,2016-01-01 10:20:00,1.5,3,2,15,17,2.5",
                            "2,2016-01-02 10:00:00.5,2016-01-02,2,3,2,15,17,"],
    "trips_2016-02.csv": ["fare_amount,total_amount,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,"
                          "passenger_count,trip_distance,RatecodeID\r",
                          "20,22,1,2016-02-01 08:00:00,2016-02-01 08:30:00,2,5,1\r",
                          "\r",
                          "21,23,2,2016-02-02 08:00:00,2016-02-02 08:30:00,3,6,1\r"],
    "trips_2016-03.csv": ['"VendorID","tpep_pickup_datetime","tpep_dropoff_datetime","passenger_count",'
                          '"trip_distance","RatecodeID","fare_amount","total_amount"',
                          '"1","2016-03-01 09:00:00","2016-03-01 09:05:00","1","0.5","1","5","6"'],
    "trips_2016-04.csv": [HEAD_2016],
    "trips_2016-09.csv": ["\ufeff" + HEAD_2016, "2,2016-09-01 09:00:00,2016-09-01 09:05:00,1,1.25,1,5,6"],
    "notes.txt": ["not a csv"],
    "sub/trips_2016-05.csv": [HEAD_2016, "1,2016-05-01 09:00:00,2016-05-01 09:05:00,1,1,1,5,6"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    for name, lines in FILES.items():
        path = os.path.join(str(root), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    return str(root)


def test_ingest_binds_by_name_and_parses_strictly(spark, folder, tmp_path):
    raw = ij.ingest_folder(spark, folder, str(tmp_path))
    rows = {(r.source_file, r.VendorID, r.fare_amount): r for r in raw.collect()}
    assert raw.count() == 9
    assert rows[("trips_2016-09.csv", 2, 5.0)].trip_distance == 1.25      # header began with a byte-order mark
    assert "RateCodeID" not in raw.columns and "congestion_surcharge" in raw.columns
    moved = rows[("trips_2016-02.csv", 1, 20.0)]
    assert moved.tpep_pickup_datetime == dt.datetime(2016, 2, 1, 8) and moved.passenger_count == 2
    bad = rows[("trips_2015-01.csv", 2, None)]
    assert bad.tpep_pickup_datetime is None and bad.passenger_count is None and bad.trip_distance is None
    t = [r for r in raw.collect() if r.source_file == "trips 2016+01 é.csv"]
    assert {(r.passenger_count, r.congestion_surcharge, r.tpep_dropoff_datetime) for r in t} == \
        {(None, 2.5, dt.datetime(2016, 1, 1, 10, 20)), (2, None, None)}
    assert all(r.tpep_pickup_datetime is None for r in t)
    quoted = rows[("trips_2016-03.csv", 1, 5.0)]
    assert quoted.trip_distance == 0.5 and quoted.congestion_surcharge is None


def test_limit_applies_per_file(spark, folder, tmp_path):
    raw = ij.ingest_folder(spark, folder, str(tmp_path), limit=1)
    got = sorted((r.source_file, r.VendorID) for r in raw.collect())
    assert got == [("trips 2016+01 é.csv", 2), ("trips_2015-01.csv", 1), ("trips_2016-02.csv", 1),
                   ("trips_2016-03.csv", 1), ("trips_2016-09.csv", 2)]


def test_no_matching_file_leaves_table_untouched(spark, folder, tmp_path):
    ij.ingest_folder(spark, folder, str(tmp_path), include="2015")
    again = ij.ingest_folder(spark, folder, str(tmp_path), include="1999")
    assert again.count() == 3


def test_append_keeps_existing_rows(spark, folder, tmp_path):
    raw = ij.ingest_then_append(spark, folder, str(tmp_path))
    assert raw.count() == 9


def test_counts_and_reports(spark, folder):
    counts = {r.source_file: r.rows for r in ij.landed_counts(spark, folder).collect()}
    assert counts == {"trips_2015-01.csv": 3, "trips 2016+01 é.csv": 2, "trips_2016-02.csv": 2,
                      "trips_2016-03.csv": 1, "trips_2016-04.csv": 0, "trips_2016-09.csv": 1, None: 9}
    repeated = [(r.file_name, r.copies) for r in ij.repeated_csv_lines(spark, folder).collect()]
    assert repeated == [("trips_2015-01.csv", 2)]
    drift = {r.file_name: r for r in ij.header_drift_report(spark, folder).collect()}
    assert drift["trips_2015-01.csv"].renamed is True
    assert "pickup_latitude" in drift["trips_2015-01.csv"].missing
    assert list(drift["trips 2016+01 é.csv"].extra) == ["congestion_surcharge"]
    bad = sorted((r.file_name, r.line_no, r.column, r.value) for r in ij.unparsable_values(spark, folder).collect())
    assert bad == [("trips 2016+01 é.csv", 2, "passenger_count", "1.5"),
                   ("trips 2016+01 é.csv", 2, "tpep_pickup_datetime", "2016-01-01T10:00:00"),
                   ("trips 2016+01 é.csv", 3, "tpep_dropoff_datetime", "2016-01-02"),
                   ("trips 2016+01 é.csv", 3, "tpep_pickup_datetime", "2016-01-02 10:00:00.5"),
                   ("trips_2015-01.csv", 4, "tpep_pickup_datetime", "2015-02-30 07:00:00"),
                   ("trips_2015-01.csv", 4, "trip_distance", "x")]


def test_csv_to_clean_records_the_mark(spark, folder, tmp_path):
    from meterline.operators.marks import MarkStore
    clean = ij.csv_to_clean(spark, folder, str(tmp_path))
    got = sorted((r.source_file, r.VendorID) for r in clean.collect())
    # rows with an unreadable pickup are dropped; the rest pass every rule
    assert got == [("trips_2015-01.csv", 1), ("trips_2015-01.csv", 1), ("trips_2016-02.csv", 1),
                   ("trips_2016-02.csv", 2), ("trips_2016-03.csv", 1), ("trips_2016-09.csv", 2)]
    mark = MarkStore(spark, os.path.join(str(tmp_path), "marks")).start()
    assert mark.value == dt.datetime(2016, 9, 1, 9) and mark.load_id == 0
