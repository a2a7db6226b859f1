"""Mark views and load jobs over the test tables equal the SQL stating their results."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from meterline.operators import arrivals, clean, marks
from meterline.plans import load_queries as lq
from meterline.plans import trip_queries as tq
from tests.compare import assert_same_rows, duck

CASES = [
    (lq.current_mark, marks.CURRENT_MARKS_SQL),
    (lq.incremental_scan, arrivals.INCREMENTAL_SCAN_SQL),
    (lq.empty_batch_guard, arrivals.EMPTY_BATCH_GUARD_SQL),
    (lq.watermark_advance, arrivals.WATERMARK_ADVANCE_SQL),
    (lq.late_rows_skipped, arrivals.LATE_ROWS_SKIPPED_SQL),
    (lq.future_pickups, arrivals.FUTURE_PICKUPS_SQL),
    (lq.late_arrivals_by_file, arrivals.LATE_ARRIVALS_BY_FILE_SQL),
    (lq.full_snapshot, lq.FULL_SNAPSHOT_SQL),
    (lq.full_snapshot_empty, lq.FULL_SNAPSHOT_EMPTY_SQL),
    (lq.incremental_load, lq.INCREMENTAL_LOAD_SQL),
    (lq.incremental_load_no_mark, clean.CLEAN_TRIPS_SQL),
    (lq.incremental_load_replay, lq.INCREMENTAL_LOAD_SQL),
    (lq.snapshot_by_load_partition, lq.SNAPSHOT_BY_LOAD_PARTITION_SQL),
    (lq.monthly_backfill, lq.MONTHLY_BACKFILL_SQL),
    (lq.incremental_equivalence_check, lq.INCREMENTAL_EQUIVALENCE_CHECK_SQL),
    (lq.upsert_clean_trips, lq.UPSERT_CLEAN_TRIPS_SQL),
    (lq.full_snapshot_jdbc, clean.CLEAN_TRIPS_SQL),
    (lq.jdbc_raw_scan, lq.JDBC_RAW_SCAN_SQL),
    (lq.incremental_load_jdbc, clean.CLEAN_TRIPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, small_dir, query, sql):
    cols, rows = duck(small_dir, sql)
    assert_same_rows(query(spark, small_dir), cols, rows)


def _valid(r):
    if r["tpep_pickup_datetime"] is None or r["tpep_dropoff_datetime"] is None:
        return False
    if not r["tpep_pickup_datetime"] < r["tpep_dropoff_datetime"]:
        return False
    pos = all(r[c] is None or r[c] > 0 for c in ("trip_distance", "total_amount"))
    nonneg = all(r[c] is None or r[c] >= 0 for c in ("fare_amount", "extra", "mta_tax", "improvement_surcharge",
                                                       "tip_amount", "tolls_amount"))
    pc = r["passenger_count"]
    return pos and nonneg and (pc is None or 1 <= pc <= 6)


def replay(sf_dir, cutoff):
    """Run 0 plus one run per landing day, simulated row by row: (loaded rows, {day: (loaded, valid)})."""
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{sf_dir}/taxi_trips.parquet')")
    cols = rel.columns
    raw = [dict(zip(cols, r)) for r in rel.fetchall()]
    first = [r for r in raw if r["loaded_at"] < cutoff]
    loaded = [r for r in first if _valid(r)]
    mark = max((r["tpep_pickup_datetime"] for r in loaded), default=None)
    per_day = {}
    for day in sorted({r["loaded_at"].date() for r in raw if r["loaded_at"] >= cutoff}):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        landed_today = [r for r in raw if r["loaded_at"] >= cutoff and r["loaded_at"].date() == day]
        visible = [r for r in raw if r["loaded_at"] < midnight]
        inc = visible if mark is None else [r for r in visible if r["tpep_pickup_datetime"] is not None
                                             and r["tpep_pickup_datetime"] > mark]
        new = [r for r in inc if _valid(r)]
        per_day[day] = (len(new), sum(1 for r in landed_today if _valid(r)))
        if inc:
            loaded += new
            mark = max((r["tpep_pickup_datetime"] for r in inc if r["tpep_pickup_datetime"] is not None),
                       default=mark)
    return loaded, per_day


def test_load_sequence_by_arrival_matches_a_replay_in_python(spark, small_dir):
    loaded, _ = replay(small_dir, lq.SEQUENCE_CUTOFF)
    got = collections.Counter(r.trip_id for r in lq.load_sequence_by_arrival(spark, small_dir).collect())
    assert got == collections.Counter(r["trip_id"] for r in loaded)


def test_late_row_recovery_matches_the_replay(spark, small_dir):
    _, per_day = replay(small_dir, lq.SEQUENCE_CUTOFF)
    got = {r.landing_date: (r.rows_loaded, r.rows_valid) for r in lq.late_row_recovery(spark, small_dir).collect()}
    assert got == per_day
    assert sum(v for _, v in per_day.values()) > sum(n for n, _ in per_day.values())


def test_approximate_reports_within_bounds(spark, small_dir):
    exact = {r.source_file: (r.n, r.d) for r in tq.raw_trips(spark, small_dir).groupBy("source_file")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trip_id").alias("d")).collect()}
    for r in tq.distinct_trips_per_file(spark, small_dir).collect():
        n, d = exact[r.source_file]
        assert r.rows == n and r.distinct_trips <= n
        assert abs(r.distinct_trips - d) <= 0.05 * d
    durations = collections.defaultdict(list)
    for r in tq.clean_trip_rows(spark, small_dir).select("trip_category", "trip_duration").collect():
        durations[r.trip_category].append(r.trip_duration)
    for r in tq.duration_quantiles(spark, small_dir).collect():
        vals = sorted(durations[r.trip_category])
        n = len(vals)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (r.trip_category, q, v)
