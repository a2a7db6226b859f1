"""The clean-trip stream delivers each raw record's clean form once across restarts."""

from __future__ import annotations

import os

from meterline.operators.clean import clean_trips
from meterline.sources.tables import read_table
from meterline.streaming.clean_stream import start_clean_stream


def test_clean_stream_restarts_without_loss_or_copies(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "taxi_trips")
    raw_folder, sink, ckpt = (os.path.join(str(tmp_path), n) for n in ("raw", "clean", "ckpt"))
    for cond in ("loaded_at < TIMESTAMP '2016-01-01 00:00:00'", "loaded_at >= TIMESTAMP '2016-01-01 00:00:00'"):
        raw.where(cond).write.mode("append").parquet(raw_folder)
        start_clean_stream(spark, raw_folder, raw.schema, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    start_clean_stream(spark, raw_folder, raw.schema, sink, ckpt).awaitTermination()   # nothing new
    got = spark.read.parquet(sink)
    want = clean_trips(raw)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_stream_takes_a_file_with_an_old_modification_time(spark, tmp_path):
    from meterline.streaming import csv_stream
    land = os.path.join(str(tmp_path), "landing")
    os.makedirs(land)
    raw_path, ckpt = os.path.join(str(tmp_path), "raw"), os.path.join(str(tmp_path), "ckpt")
    header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance"
    with open(os.path.join(land, "new.csv"), "w") as fh:
        fh.write(header + "\n1,2016-05-01 10:00:00,2016-05-01 10:10:00,1.5")
    csv_stream.start_csv_stream(spark, land, raw_path, ckpt).awaitTermination()
    old = os.path.join(land, "old.csv")
    with open(old, "w") as fh:
        fh.write(header + "\n2,2015-05-01 10:00:00,2015-05-01 10:10:00,2.5")
    os.utime(old, (1_000_000_000, 1_000_000_000))     # a copy that kept a 2001 timestamp
    csv_stream.start_csv_stream(spark, land, raw_path, ckpt).awaitTermination()
    got = sorted(r.VendorID for r in csv_stream.read_streamed_raw(spark, raw_path).collect())
    assert got == [1, 2]
