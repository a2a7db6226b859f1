"""Views of the raw table against the high-water mark and the landing order.

These answer "what would the next load do?" and "what will incremental loads
never see?" without writing anything.  The mark is a literal in the filter, so
Catalyst pushes it into the raw table's scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import quality as q
from meterline.operators.clean import VALID_TRIP_SQL
from meterline.operators.loads import after_mark
from meterline.operators.marks import (HAS_START_MARK_SQL, START_MARK_SQL, START_MARK_TIME_SQL,
                                        TRIP_MARK, StartMark, ts_literal)
from meterline.sources.tables import shared_folder


def incremental_scan(raw: DataFrame, start: StartMark, column: str = q.PICKUP) -> DataFrame:
    """The raw rows an incremental load reads from ``start``, unchanged."""
    return after_mark(raw, column, start)


def empty_batch_guard(raw: DataFrame, start: StartMark, column: str = q.PICKUP) -> DataFrame:
    """One row: ``is_empty`` is true when the increment has no row (a LIMIT 1 probe)."""
    probe = incremental_scan(raw, start, column).select(F.lit(1).alias("one")).limit(1)
    return probe.agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def watermark_advance(raw: DataFrame, start: StartMark, column: str = q.PICKUP) -> DataFrame:
    """One row: start mark, rows read and written, the new mark, and whether the write is skipped."""
    inc = incremental_scan(raw, start, column)
    valid = F.sum(F.when(q.is_valid(), 1).otherwise(0)).cast("bigint")
    agg = inc.agg(F.count(F.lit(1)).alias("rows_read"), valid.alias("_valid"),
                  F.max(column).alias("_hi"))
    skipped = F.col("rows_read") == 0
    return agg.select(
        ts_literal(start.value).alias("start_mark"),
        "rows_read",
        F.coalesce(F.col("_valid"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.when(skipped, ts_literal(start.value)).otherwise(F.col("_hi")).alias("new_mark"),
        skipped.alias("skipped"))


def late_rows_skipped(raw: DataFrame, start: StartMark, column: str = q.PICKUP,
                      landed: str = "loaded_at") -> DataFrame:
    """Valid rows landed after the mark was recorded whose pickup is not after it."""
    if start.value is None or start.recorded_at is None:
        return raw.limit(0)
    return raw.where((F.col(landed) > ts_literal(start.recorded_at))
                     & F.col(column).isNotNull()
                     & (F.col(column) <= ts_literal(start.value))
                     & q.is_valid())


def future_pickups(raw: DataFrame, column: str = q.PICKUP, landed: str = "loaded_at") -> DataFrame:
    """Rows picked up after the latest landing time, with their validity.

    The latest landing time is an uncorrelated scalar subquery, so the whole
    query is one plan and the subquery runs once.
    """
    last_landed = raw.select(F.max(landed)).scalar()
    return raw.where(F.col(column) > last_landed).withColumn("is_valid", q.is_valid())


def prior_max_by_landing(raw: DataFrame, column: str = q.PICKUP, landed: str = "loaded_at") -> DataFrame:
    """For each distinct landing time: the greatest pickup among rows landed strictly earlier.

    A running maximum over the whole table in landing order would need one
    task; instead it is built from three bounded pieces and combined:
    earlier *days* (one row per landing day), earlier *seconds* of the same day
    (at most 86,400 per day) and earlier instants within the same second.
    Every step is a partial aggregate or a window over a small partition.
    Building the result runs one job that writes the per-instant summary.
    """
    # The per-instant summary feeds all three levels; it is computed once and
    # written to the shared checkpoint folder instead of rescanning the raw table.
    shared_folder(raw.sparkSession)
    # Seconds must rise with the landing time on days when clocks change, too.
    at = F.col(landed)
    second = (F.unix_timestamp(at) if dict(raw.dtypes)[landed] == "timestamp"
              else F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at))
    per_instant = (raw.groupBy(landed).agg(F.max(column).alias("m"))
                   .withColumn("_sec", second)
                   .withColumn("_day", F.to_date(landed))
                   .checkpoint())
    per_sec = per_instant.groupBy("_day", "_sec").agg(F.max("m").alias("ms"))
    per_day = per_sec.groupBy("_day").agg(F.max("ms").alias("md"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    day_prior = per_day.select("_day", F.max("md").over(before.orderBy("_day")).alias("p_day"))
    sec_prior = per_sec.select("_day", "_sec",
                               F.max("ms").over(before.partitionBy("_day").orderBy("_sec")).alias("p_sec"))
    inst_prior = per_instant.select(landed, "_day", "_sec",
                                    F.max("m").over(before.partitionBy("_day", "_sec").orderBy(landed)).alias("p_in"))
    return (inst_prior.join(sec_prior, ["_day", "_sec"]).join(day_prior, "_day")
            .select(landed, F.greatest("p_day", "p_sec", "p_in").alias("prior_max")))


def late_arrivals_by_file(raw: DataFrame, column: str = q.PICKUP, landed: str = "loaded_at",
                          file_col: str = "source_file") -> DataFrame:
    """Per file: rows, rows whose pickup is no later than a pickup landed earlier, null pickups."""
    prior = prior_max_by_landing(raw, column, landed)
    p = F.col(column)
    late = F.sum(F.when(p.isNotNull() & F.col("prior_max").isNotNull() & (p <= F.col("prior_max")), 1)
                 .otherwise(0)).cast("bigint")
    nulls = F.sum(F.when(p.isNull(), 1).otherwise(0)).cast("bigint")
    return (raw.select(file_col, landed, column).join(prior, landed, "left")
            .groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"), late.alias("late_rows"),
                                   nulls.alias("null_pickups")))


def late_row_recovery(raw: DataFrame, cutoff, column: str = q.PICKUP, landed: str = "loaded_at") -> DataFrame:
    """Per landing day from ``cutoff`` on: what a daily incremental history loads and what it skips.

    The history is a full load of the rows landed before ``cutoff`` and then
    one incremental load per landing day.  Its mark only rises: before the
    run of a day it is the greatest of the full load's mark and, once a run
    has happened, every pickup landed before that day (the first run sees
    every row landed so far).  So the mark before each day is a prefix
    maximum over one row per landing day, and each row is loaded exactly
    when it is valid and its pickup is after its day's mark.  ``rows_skipped``
    are the valid rows only a full load would recover.  One pass over the raw
    table; the per-day table is bounded by the number of calendar days.
    """
    lt, p = F.col(landed), F.col(column)
    start = ts_literal(cutoff)
    seed = raw.where((lt < start) & q.is_valid()).select(F.max(column)).scalar()
    early = raw.where(lt < start).select(F.max(column)).scalar()
    later = raw.where(lt >= start).withColumn("landing_date", F.to_date(landed))
    per_day = later.groupBy("landing_date").agg(F.max(column).alias("_dmax"))
    before = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select(
        "landing_date",
        F.when(F.count(F.lit(1)).over(before) > 0,
               F.greatest(seed, early, F.max("_dmax").over(before))).otherwise(seed).alias("mark_before"))
    loaded = q.is_valid() & (F.col("mark_before").isNull() | (p > F.col("mark_before")))
    return (later.join(F.broadcast(marks), "landing_date")
            .groupBy("landing_date", "mark_before")
            .agg(F.count(F.lit(1)).alias("rows_landed"),
                 F.sum(q.is_valid().cast("int")).cast("bigint").alias("rows_valid"),
                 F.sum(loaded.cast("int")).cast("bigint").alias("rows_loaded"))
            .select("landing_date", "mark_before", "rows_landed", "rows_valid", "rows_loaded",
                    (F.col("rows_valid") - F.col("rows_loaded")).alias("rows_skipped")))


def run_history(marks: DataFrame) -> DataFrame:
    """Past runs per mark name in load order: status, rows, duration and how the mark moved.

    A run that recorded its start and then its commit is one run; a start with
    no commit is listed as unfinished.  Row counts and durations are null for
    records that carry none.
    """
    stats = ["kind", "rows_read", "rows_written", "duration_sec"]
    cols = [F.col(c) if c in marks.columns else F.lit(None).alias(c) for c in stats]
    one = Window.partitionBy("name", "load_id").orderBy(F.col("committed").desc(), F.col("recorded_at").desc())
    runs = (marks.select("name", "entity", "expression", "load_id", "value", "committed", "recorded_at", *cols)
            .withColumn("_r", F.row_number().over(one)).where(F.col("_r") == 1).drop("_r"))
    w = Window.partitionBy("name").orderBy("load_id")
    prev_value = F.lag("value").over(w)
    prev_at = F.lag("recorded_at").over(w)
    return runs.select(
        "name", "entity", "expression", "load_id",
        F.when(F.col("committed"), F.lit("success")).otherwise(F.lit("unfinished")).alias("status"),
        F.col("kind").cast("string").alias("kind"),
        F.col("value").alias("mark"), prev_value.alias("previous_mark"),
        (F.unix_timestamp("value") - F.unix_timestamp(prev_value)).alias("mark_advance_sec"),
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.col("rows_written").cast("bigint").alias("rows_written"),
        F.col("duration_sec").cast("double").alias("duration_sec"),
        "recorded_at",
        (F.unix_timestamp("recorded_at") - F.unix_timestamp(prev_at)).alias("since_previous_sec"))


# DuckDB statements over the views taxi_trips and load_marks stating what each
# view above returns for the stored trip mark.
INCREMENT_PREDICATE_SQL = (f"(NOT {HAS_START_MARK_SQL} OR {START_MARK_SQL} IS NULL "
                           f"OR tpep_pickup_datetime > {START_MARK_SQL})")

INCREMENTAL_SCAN_SQL = f"SELECT * FROM taxi_trips WHERE {INCREMENT_PREDICATE_SQL}"

EMPTY_BATCH_GUARD_SQL = f"SELECT NOT EXISTS ({INCREMENTAL_SCAN_SQL}) AS is_empty"

WATERMARK_ADVANCE_SQL = f"""
SELECT {START_MARK_SQL} AS start_mark, count(*) AS rows_read,
       count(*) FILTER (WHERE {VALID_TRIP_SQL}) AS rows_written,
       CASE WHEN count(*) = 0 THEN {START_MARK_SQL} ELSE max(tpep_pickup_datetime) END AS new_mark,
       count(*) = 0 AS skipped
FROM ({INCREMENTAL_SCAN_SQL}) AS inc
"""

LATE_ROWS_SKIPPED_SQL = f"""
SELECT * FROM taxi_trips
WHERE loaded_at > {START_MARK_TIME_SQL} AND tpep_pickup_datetime IS NOT NULL
  AND tpep_pickup_datetime <= {START_MARK_SQL} AND {VALID_TRIP_SQL}
"""

FUTURE_PICKUPS_SQL = f"""
SELECT *, ({VALID_TRIP_SQL}) AS is_valid FROM taxi_trips
WHERE tpep_pickup_datetime > (SELECT max(loaded_at) FROM taxi_trips)
"""

LATE_ARRIVALS_BY_FILE_SQL = """
WITH per AS (SELECT loaded_at, max(tpep_pickup_datetime) AS m FROM taxi_trips GROUP BY loaded_at),
prior AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          AS prior_max FROM per)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND prior_max IS NOT NULL
                        AND tpep_pickup_datetime <= prior_max) AS late_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups
FROM taxi_trips JOIN prior USING (loaded_at) GROUP BY source_file
"""


MARK_LAG_SQL = """
WITH days AS (SELECT CAST(loaded_at AS DATE) AS landing_date, max(tpep_pickup_datetime) AS latest_pickup FROM taxi_trips GROUP BY 1),
held AS (
  SELECT landing_date, latest_pickup,
         (SELECT struct_pack(v := value) FROM load_marks WHERE committed AND name = 'trip_pickup_mark'
          AND recorded_at < landing_date + INTERVAL 1 DAY ORDER BY load_id DESC LIMIT 1).v AS mark
  FROM days)
SELECT *, CAST(floor(epoch(mark)) - floor(epoch(latest_pickup)) AS BIGINT) AS lag_seconds FROM held
"""


def mark_lag_by_day(raw: DataFrame, marks: DataFrame, name: str = TRIP_MARK, column: str = q.PICKUP,
                    landed: str = "loaded_at") -> DataFrame:
    """Per landing date: the latest pickup that landed, the mark that held at the day's end, and how far it is ahead.

    The mark is that of the committed record with the highest ``load_id`` among those made before the next midnight;
    if that record has no value, neither has the day.  Days and records are put in one order of time, in which a running
    maximum carries the latest record along: one row a day and one a run, whatever the size of ``raw``.
    """
    day = F.to_date(landed).alias("landing_date")
    days = raw.groupBy(day).agg(F.max(column).alias("latest_pickup"))
    no_record = F.lit(None).cast("struct<load_id: bigint, value: timestamp_ntz>")
    ends = days.select(F.date_add("landing_date", 1).cast("timestamp_ntz").alias("at"), F.lit(0).alias("kind"),
                       "landing_date", "latest_pickup", no_record.alias("record"))
    made = (marks.where(F.col("committed") & (F.col("name") == F.lit(name)))
            .select(F.col("recorded_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("date").alias("landing_date"),
                    F.lit(None).cast("timestamp_ntz").alias("latest_pickup"), F.struct("load_id", "value").alias("record")))
    held = F.max("record").over(Window.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lag = F.unix_timestamp("mark") - F.unix_timestamp("latest_pickup")
    return (ends.unionAll(made).withColumn("mark", held["value"]).where("kind = 0")
            .select("landing_date", "latest_pickup", "mark", lag.alias("lag_seconds")))
