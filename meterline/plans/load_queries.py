"""Load jobs and mark views over a folder of Parquet tables.

Each function takes ``(spark, base_dir)``: ``base_dir`` holds the raw trip
table ``taxi_trips.parquet`` and the mark history ``load_marks.parquet``.
Jobs that write get a fresh run folder under the session's shared folder
(``spark.checkpoint.dir``): the mark store there starts from the stored mark
history, and each job returns what it wrote, read back from its target.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import quality as q
from meterline.operators import arrivals, loads
from meterline.operators.arrivals import INCREMENTAL_SCAN_SQL
from meterline.operators.clean import (CLEAN_TRIPS_SQL, VALID_TRIP_SQL, clean_trips, clean_trips_sql,
                                       filter_rejected)
from meterline.operators.marks import (START_MARK_SQL, TRIP_MARK, MarkStore, current_marks, start_mark,
                                       ts_literal)
from meterline.sources.sinks import JdbcTable, LoadPartitionedParquet
from meterline.sources.tables import read_table, run_folder

RAW_TRIPS = "taxi_trips"
LOAD_MARKS = "load_marks"

SEQUENCE_CUTOFF = dt.datetime(2015, 7, 1)
BACKFILL_END = dt.datetime(2017, 1, 1)
EQUIVALENCE_SPLIT = dt.datetime(2016, 1, 1)
UPSERT_CUTOFF = dt.datetime(2016, 1, 1)

RESULT_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()), T.StructField("mark", T.TimestampNTZType()),
])


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_TRIPS)


def _marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOAD_MARKS)


def _workspace(spark: SparkSession, label: str, seed_marks: DataFrame | None = None):
    root = run_folder(spark, label)
    store = MarkStore(spark, os.path.join(root, "marks"))
    if seed_marks is not None:
        store.seed(seed_marks)
    return root, store, LoadPartitionedParquet(spark, os.path.join(root, "clean"))


def _stored_start(spark: SparkSession, base_dir: str):
    return start_mark(_marks(spark, base_dir), TRIP_MARK)


# --- mark views -------------------------------------------------------------

def current_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_marks(_marks(spark, base_dir))


def incremental_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.incremental_scan(_raw(spark, base_dir), _stored_start(spark, base_dir))


def empty_batch_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.empty_batch_guard(_raw(spark, base_dir), _stored_start(spark, base_dir))


def watermark_advance(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.watermark_advance(_raw(spark, base_dir), _stored_start(spark, base_dir))


def late_rows_skipped(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.late_rows_skipped(_raw(spark, base_dir), _stored_start(spark, base_dir))


def future_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.future_pickups(_raw(spark, base_dir))


def late_arrivals_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.late_arrivals_by_file(_raw(spark, base_dir))


def late_row_recovery(spark: SparkSession, base_dir: str, cutoff: dt.datetime = SEQUENCE_CUTOFF) -> DataFrame:
    """Per landing day, rows a daily incremental history loads and skips (same cutoff as the replay)."""
    return arrivals.late_row_recovery(_raw(spark, base_dir), cutoff)


def etl_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrivals.run_history(_marks(spark, base_dir))


# --- load jobs --------------------------------------------------------------

def _result_frame(spark: SparkSession, r: loads.LoadResult) -> DataFrame:
    return spark.createDataFrame([(r.status, r.rows_read, r.rows_written, r.mark)], RESULT_SCHEMA)


def full_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the clean table from the whole raw table; one row with counts and the new mark."""
    _, store, target = _workspace(spark, "full-snapshot", _marks(spark, base_dir))
    return _result_frame(spark, loads.full_snapshot(_raw(spark, base_dir), target, store))


def full_snapshot_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full snapshot of only the rejected raw rows: empty target, null mark."""
    _, store, target = _workspace(spark, "full-snapshot-empty", _marks(spark, base_dir))
    r = loads.full_snapshot(filter_rejected(_raw(spark, base_dir)), target, store)
    after = store.start(TRIP_MARK)
    return (target.read().agg(F.count(F.lit(1)).alias("target_rows"))
            .select(F.lit(r.rows_read).cast("bigint").alias("rows_read"),
                    F.lit(r.rows_written).cast("bigint").alias("rows_written"),
                    ts_literal(after.value).alias("mark"), "target_rows"))


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the clean rows after the stored mark; the rows appended."""
    _, store, target = _workspace(spark, "incremental", _marks(spark, base_dir))
    raw = _raw(spark, base_dir)
    r = loads.incremental_load(raw, target, store)
    if r.load_id is None:
        return clean_trips(raw).limit(0)
    return target.read_load(r.load_id)


def incremental_load_no_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """First incremental load with an empty mark store: every clean row is appended."""
    _, store, target = _workspace(spark, "incremental-no-mark")
    raw = _raw(spark, base_dir)
    r = loads.incremental_load(raw, target, store)
    if r.load_id is None:
        return clean_trips(raw).limit(0)
    return target.read_load(r.load_id)


def incremental_load_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """An incremental load stopped before its mark record, then run again; the target after both."""
    _, store, target = _workspace(spark, "incremental-replay", _marks(spark, base_dir))
    raw = _raw(spark, base_dir)
    first = loads.incremental_load(raw, target, store, commit=False)
    if first.load_id is None:
        return clean_trips(raw).limit(0)
    loads.incremental_load(raw, target, store)
    return target.read()


def snapshot_by_load_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load 0: full snapshot up to the stored mark; load 1: incremental, replayed once."""
    _, store, target = _workspace(spark, "by-load")
    raw = _raw(spark, base_dir)
    split = _stored_start(spark, base_dir).value
    early = raw if split is None else raw.where(F.col(q.PICKUP).isNull()
                                                | (F.col(q.PICKUP) <= ts_literal(split)))
    loads.full_snapshot(early, target, store)
    loads.incremental_load(raw, target, store, commit=False)
    loads.incremental_load(raw, target, store)
    return target.read(with_load_id=True)


def load_sequence_by_arrival(spark: SparkSession, base_dir: str,
                             cutoff: dt.datetime = SEQUENCE_CUTOFF) -> DataFrame:
    _, store, target = _workspace(spark, "by-arrival")
    loads.load_sequence_by_arrival(_raw(spark, base_dir), target, store, cutoff)
    return target.read()


def monthly_backfill(spark: SparkSession, base_dir: str, end: dt.datetime = BACKFILL_END) -> DataFrame:
    root, store, target = _workspace(spark, "backfill")
    raw = _raw(spark, base_dir)
    if not loads.monthly_backfill(raw, target, store, end, stage_path=os.path.join(root, "by_month")):
        return clean_trips(raw).limit(0)
    return target.read()


def incremental_equivalence_check(spark: SparkSession, base_dir: str,
                                  split: dt.datetime = EQUIVALENCE_SPLIT) -> DataFrame:
    """Full load of early trips plus one incremental load, compared with one full load."""
    _, store, target = _workspace(spark, "equivalence")
    raw = _raw(spark, base_dir)
    p = F.col(q.PICKUP)
    loads.full_snapshot(raw.where(p.isNull() | (p < ts_literal(split))), target, store)
    loads.incremental_load(raw, target, store)
    return loads.multiset_difference(clean_trips(raw), target.read())


def upsert_clean_trips(spark: SparkSession, base_dir: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Clean rows landed before ``cutoff`` merged with the later clean rows by trip id."""
    root = run_folder(spark, "upsert")
    raw = _raw(spark, base_dir)
    landed = F.col("loaded_at")
    first, merged = os.path.join(root, "clean_v0"), os.path.join(root, "clean_v1")
    clean_trips(raw.where(landed < ts_literal(cutoff))).dropDuplicates(["trip_id"]).write.parquet(first)
    batch = clean_trips(raw.where(landed >= ts_literal(cutoff)))
    loads.upsert_by_key(spark.read.parquet(first), batch).write.parquet(merged)
    return spark.read.parquet(merged)


# --- JDBC targets -----------------------------------------------------------

def derby_table(spark: SparkSession, label: str, table: str) -> JdbcTable:
    """A table in an embedded in-memory Derby database inside the Spark JVM (tests and demos)."""
    db = f"{label}_{os.urandom(4).hex()}"
    return JdbcTable(spark, f"jdbc:derby:memory:{db};create=true", table,
                     {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})


def full_snapshot_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    _, store, _ = _workspace(spark, "full-snapshot-jdbc", _marks(spark, base_dir))
    target = derby_table(spark, "clean", "CLEAN_TRIPS")
    loads.full_snapshot(_raw(spark, base_dir), target, store)
    loads.full_snapshot(_raw(spark, base_dir), target, store)
    return target.read()


def jdbc_raw_scan(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Store the raw table in a database, then read it back in id-range slices."""
    table = derby_table(spark, "raw", "TAXI_TRIPS")
    raw = _raw(spark, base_dir)
    table.replace(raw)
    lo, hi = table.id_bounds("trip_id")
    lo, hi = (lo or 0), (hi or 0)
    # Bounds narrower than the data: rows outside them are still read by the open end slices.
    span = max(hi - lo, 1)
    return table.read("trip_id", lo + span // 4, hi - span // 4, slices)


def incremental_load_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """A database target holding the clean rows up to the stored mark gets the later ones appended."""
    _, store, _ = _workspace(spark, "incremental-jdbc", _marks(spark, base_dir))
    target = derby_table(spark, "clean", "CLEAN_TRIPS")
    raw = _raw(spark, base_dir)
    start = store.start(TRIP_MARK)
    p = F.col(q.PICKUP)
    early = raw if start.value is None else raw.where(p <= ts_literal(start.value))
    target.replace(clean_trips(early))
    loads.incremental_load(raw, target, store)
    return target.read()


# --- DuckDB statements stating what each job above returns ----------------
# Views: taxi_trips and load_marks.  Parameters take their default values.

def _ts(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value.isoformat(sep=' ')}'"


_CLEAN_CTE = f"WITH clean AS ({CLEAN_TRIPS_SQL})\n"

FULL_SNAPSHOT_SQL = _CLEAN_CTE + """
SELECT 'success' AS status, (SELECT count(*) FROM taxi_trips) AS rows_read,
       count(*) AS rows_written, max(tpep_pickup_datetime) AS mark FROM clean
"""

FULL_SNAPSHOT_EMPTY_SQL = f"""
SELECT count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_written, CAST(NULL AS TIMESTAMP) AS mark,
       CAST(0 AS BIGINT) AS target_rows
FROM taxi_trips WHERE NOT ({VALID_TRIP_SQL})
"""

INCREMENTAL_LOAD_SQL = clean_trips_sql(f"({INCREMENTAL_SCAN_SQL})")

SNAPSHOT_BY_LOAD_PARTITION_SQL = _CLEAN_CTE + f"""
SELECT *, CAST(CASE WHEN tpep_pickup_datetime <= {START_MARK_SQL} THEN 0 ELSE 1 END AS BIGINT) AS load_id
FROM clean
"""

MONTHLY_BACKFILL_SQL = _CLEAN_CTE + f"SELECT * FROM clean WHERE tpep_pickup_datetime < {_ts(BACKFILL_END)}"

INCREMENTAL_EQUIVALENCE_CHECK_SQL = _CLEAN_CTE + "SELECT CAST(NULL AS VARCHAR) AS side, * FROM clean WHERE false"

UPSERT_CLEAN_TRIPS_SQL = _CLEAN_CTE + f"""
, target AS (SELECT * FROM clean WHERE loaded_at < {_ts(UPSERT_CUTOFF)}
             QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
batch AS (SELECT * FROM clean WHERE loaded_at >= {_ts(UPSERT_CUTOFF)}
          QUALIFY row_number() OVER (PARTITION BY trip_id) = 1)
SELECT * FROM target WHERE trip_id NOT IN (SELECT trip_id FROM batch)
UNION ALL SELECT * FROM batch
"""

JDBC_RAW_SCAN_SQL = "SELECT * FROM taxi_trips"
