"""Full and incremental loads of the clean trip table, driven by a high-water mark.

Each load is one Spark write job.  Counts and the new mark are gathered with
``DataFrame.observe`` while the write runs, so no load re-scans its source to
report what it did.  The incremental load first fixes the upper end ``hi`` of
its increment with one aggregate over the pickup column only (the mark filter
is pushed into the scan), then writes exactly the rows in ``(mark, hi]``: rows
that land while it runs are left for the next load instead of being skipped
behind a mark taken after the write.

The mark is recorded only after the write returns.  Semantics kept on purpose:

* the comparison is strict (``pickup > mark``), so rows tied with the mark or
  landing late with an earlier pickup are never loaded incrementally;
* a full load sets the mark to the latest *clean* pickup (it may move back or
  become null); an incremental load sets it to the latest pickup of the whole
  raw increment, rejected rows included;
* with no committed mark an incremental load reads the whole raw table and
  appends it, even to a filled target.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterline.operators.clean import clean_trips
from meterline.operators.marks import FULL_RUN, MarkSpec, MarkStore, RunStats, StartMark, ts_literal


@dataclass(frozen=True)
class LoadResult:
    status: str
    kind: str
    load_id: int | None
    start: StartMark
    rows_read: int
    rows_written: int
    mark: dt.datetime | None
    duration_sec: float
    committed: bool


def _count() -> Column:
    return F.count(F.lit(1)).alias("rows")


def full_snapshot(raw: DataFrame, sink, store: MarkStore, spec: MarkSpec = MarkSpec()) -> LoadResult:
    """Replace the target with the clean form of ``raw`` and reset the mark to its latest pickup."""
    t0 = time.monotonic()
    start = store.start(spec.name)
    load_id = start.next_load_id
    # An uncommitted start record marks the target untrusted until the commit record follows.
    store.record(spec, None, load_id, committed=False, stats=RunStats(FULL_RUN))
    read_obs, out_obs = Observation("raw_read"), Observation("clean_written")
    clean = (clean_trips(raw.observe(read_obs, _count()))
             .observe(out_obs, _count(), F.max(spec.expression).alias("mark")))
    sink.replace(clean, load_id)
    rows_read = int(read_obs.get.get("rows", 0) or 0)
    out = out_obs.get
    rows_written, mark = int(out.get("rows", 0) or 0), out.get("mark")
    if rows_written == 0:
        sink.ensure_schema(clean, load_id)
    took = time.monotonic() - t0
    store.record(spec, mark, load_id, stats=RunStats(FULL_RUN, rows_read, rows_written, took))
    return LoadResult("success", "full", load_id, start, rows_read, rows_written, mark, took, True)


def after_mark(raw: DataFrame, column: str, start: StartMark) -> DataFrame:
    """The raw increment: rows with ``column`` strictly after the mark, or every row without one."""
    if start.value is None:
        return raw
    return raw.where(F.col(column) > ts_literal(start.value))


def incremental_load(raw: DataFrame, sink, store: MarkStore, spec: MarkSpec = MarkSpec(),
                     commit: bool = True) -> LoadResult:
    """Append the clean form of the rows after the mark, then advance the mark.

    ``commit=False`` stops after the write, before the mark is recorded, as a
    crash there would; running again from the same mark rewrites the same
    load part of a load-partitioned target.
    """
    t0 = time.monotonic()
    start = store.start(spec.name)
    if start.unfinished_full:
        raise RuntimeError(f"the last full load of {spec.name!r} did not finish; "
                           "run a full load before loading incrementally")
    load_id = start.next_load_id
    col = F.col(spec.expression)
    increment = after_mark(raw, spec.expression, start)
    probe = increment.agg(_count(), F.max(col).alias("hi")).collect()[0]
    if probe["rows"] == 0:
        return LoadResult("success", "incremental", None, start, 0, 0, start.value,
                          time.monotonic() - t0, False)
    hi = probe["hi"]
    bound = col <= ts_literal(hi)
    if start.value is None:
        bound = bound | col.isNull()
    bounded = increment.where(bound)
    read_obs, out_obs = Observation("raw_read"), Observation("clean_written")
    clean = clean_trips(bounded.observe(read_obs, _count())).observe(out_obs, _count())
    sink.write_load(clean, load_id)
    rows_read = int(read_obs.get.get("rows", 0) or 0)
    rows_written = int(out_obs.get.get("rows", 0) or 0)
    took = time.monotonic() - t0
    if commit:
        store.record(spec, hi, load_id, stats=RunStats("incremental", rows_read, rows_written, took))
    return LoadResult("success", "incremental", load_id, start, rows_read, rows_written, hi, took, commit)


def window_load(raw: DataFrame, sink, store: MarkStore, lo: dt.datetime, hi: dt.datetime,
                spec: MarkSpec = MarkSpec(), start: StartMark | None = None) -> LoadResult:
    """Append the clean form of rows with ``lo <= column < hi``, then set the mark to ``hi``.

    ``start`` may be passed by a caller that already knows the store's state.
    """
    t0 = time.monotonic()
    start = store.start(spec.name) if start is None else start
    load_id = start.next_load_id
    col = F.col(spec.expression)
    part = raw.where((col >= ts_literal(lo)) & (col < ts_literal(hi)))
    read_obs, out_obs = Observation("raw_read"), Observation("clean_written")
    clean = clean_trips(part.observe(read_obs, _count())).observe(out_obs, _count())
    sink.write_load(clean, load_id)
    rows_read, rows_written = int(read_obs.get.get("rows", 0) or 0), int(out_obs.get.get("rows", 0) or 0)
    took = time.monotonic() - t0
    store.record(spec, hi, load_id, stats=RunStats("window", rows_read, rows_written, took))
    return LoadResult("success", "window", load_id, start, rows_read, rows_written, hi, took, True)


def month_starts(first: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """First instants of the months from the month of ``first`` up to ``end`` (exclusive)."""
    cur = dt.datetime(first.year, first.month, 1)
    out = []
    while cur < end:
        out.append(cur)
        cur = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


STAGE_MONTH = "_month"


def stage_by_month(raw: DataFrame, column: str, lo: dt.datetime, end: dt.datetime, path: str) -> DataFrame:
    """Write the rows with ``lo <= column < end`` to ``path`` partitioned by their month; read them back.

    Rows are range-partitioned by (month, row hash) before the write, so a
    month holding a large share of the rows is split evenly over many tasks,
    each task writes few files, and a retried task writes the same rows.
    """
    col = F.col(column)
    spark = raw.sparkSession
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        parts = 200
    (raw.where((col >= ts_literal(lo)) & (col < ts_literal(end)))
     .withColumn(STAGE_MONTH, (F.year(col) * 100 + F.month(col)).cast("int"))
     .repartitionByRange(parts, STAGE_MONTH, F.xxhash64(*raw.columns))
     .write.mode("overwrite").partitionBy(STAGE_MONTH).parquet(path))
    return spark.read.parquet(path)


def monthly_backfill(raw: DataFrame, sink, store: MarkStore, end: dt.datetime,
                     spec: MarkSpec = MarkSpec(), stage_path: str | None = None) -> list[LoadResult]:
    """From an empty target, one bounded load per calendar month until the mark reaches ``end``.

    With ``stage_path`` the rows are first staged by pickup month, so each
    monthly load reads only its own month's files instead of scanning the
    whole raw table again.
    """
    first = raw.agg(F.min(spec.expression)).collect()[0][0]
    if first is None:
        return []
    months = month_starts(first, end)
    if not months:
        return []
    source = raw
    if stage_path is not None:
        source = stage_by_month(raw, spec.expression, months[0], end, stage_path)
    results: list[LoadResult] = []
    start = store.start(spec.name)
    for lo in months:
        nxt = dt.datetime(lo.year + (lo.month == 12), lo.month % 12 + 1, 1)
        part = source
        if stage_path is not None:
            part = source.where(F.col(STAGE_MONTH) == lo.year * 100 + lo.month).drop(STAGE_MONTH)
        r = window_load(part, sink, store, lo, min(nxt, end), spec, start)
        results.append(r)
        start = StartMark(True, r.mark, r.load_id, None)
    return results


def landing_days(raw: DataFrame, cutoff: dt.datetime, landed: str = "loaded_at") -> list[dt.date]:
    """Calendar dates on or after ``cutoff`` on which rows landed (one row per date to the driver)."""
    days = (raw.where(F.col(landed) >= ts_literal(cutoff))
            .select(F.to_date(landed).alias("d")).distinct().orderBy("d").collect())
    return [r["d"] for r in days]


def load_sequence_by_arrival(raw: DataFrame, sink, store: MarkStore, cutoff: dt.datetime,
                             spec: MarkSpec = MarkSpec(), landed: str = "loaded_at") -> list[LoadResult]:
    """A full load of rows landed before ``cutoff``, then one incremental load per later landing day.

    Each daily run sees the rows landed before the next midnight, as the raw
    table looked when that run would have started.
    """
    results = [full_snapshot(raw.where(F.col(landed) < ts_literal(cutoff)), sink, store, spec)]
    previous = None
    for day in landing_days(raw, cutoff, landed):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        visible = raw.where(F.col(landed) < ts_literal(midnight))
        if previous is not None:
            # Every committed run leaves the mark at or above the pickup of each
            # row visible to it, so rows landed before the previous run's
            # midnight can never pass the mark again.  Bounding the read to the
            # new landing day gives the same increment and lets the scan skip
            # the older files and row groups.
            visible = visible.where(F.col(landed) >= ts_literal(previous))
        results.append(incremental_load(visible, sink, store, spec))
        previous = midnight
    return results


def multiset_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Surplus copies on each side: ``missing`` from ``actual``, ``extra`` in ``actual``."""
    cols = expected.columns
    missing = expected.exceptAll(actual.select(*cols)).withColumn("side", F.lit("missing"))
    extra = actual.select(*cols).exceptAll(expected).withColumn("side", F.lit("extra"))
    return missing.unionByName(extra).select("side", *cols)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str = "trip_id") -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``: batch rows replace or insert, others stay.

    A key repeated in the batch is taken once.  One shuffle join on the key
    (an anti join keeps the target rows the batch does not touch).
    """
    batch = batch.dropDuplicates([key])
    kept = target.join(batch.select(key), on=key, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))
