"""High-water marks kept in a small append-only state table.

A mark record is ``(name, entity, expression, value, load_id, committed,
recorded_at)``.  Loads never update a record in place: each successful run
appends one committed row with the next ``load_id`` for its name, so the
history doubles as a run log.  The mark a load starts from is the value of the
committed row with the highest ``load_id`` for exactly its name (case and
trailing spaces matter); uncommitted rows are ignored.

The state table grows by one row per run, so reading it is cheap at any data
scale; only the single start value of a mark is brought to the driver, where
it becomes a literal that Catalyst pushes into the raw table's scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions import quality as q

TRIP_MARK = "trip_pickup_mark"
TRIP_ENTITY = "taxi_trips"

MARK_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("entity", T.StringType(), False),
    T.StructField("expression", T.StringType(), False),
    T.StructField("value", T.TimestampNTZType(), True),
    T.StructField("load_id", T.LongType(), False),
    T.StructField("committed", T.BooleanType(), False),
    T.StructField("recorded_at", T.TimestampNTZType(), False),
])

# What each run did, kept beside its mark record; null for records other systems left.
RUN_FIELDS = [
    T.StructField("kind", T.StringType(), True),
    T.StructField("rows_read", T.LongType(), True),
    T.StructField("rows_written", T.LongType(), True),
    T.StructField("duration_sec", T.DoubleType(), True),
]
STORE_SCHEMA = T.StructType(MARK_SCHEMA.fields + RUN_FIELDS)
FULL_RUN = "full"


@dataclass(frozen=True)
class MarkSpec:
    """Which mark a load reads and advances."""
    name: str = TRIP_MARK
    entity: str = TRIP_ENTITY
    expression: str = q.PICKUP


@dataclass(frozen=True)
class RunStats:
    kind: str
    rows_read: int | None = None
    rows_written: int | None = None
    duration_sec: float | None = None


@dataclass(frozen=True)
class StartMark:
    """Where a load starts: the mark value and the last committed load number.

    ``exists`` is false when the name has no committed row at all; a committed
    row may still hold a null value (a full load that found no valid rows).
    """
    exists: bool
    value: dt.datetime | None
    load_id: int | None
    recorded_at: dt.datetime | None
    unfinished_full: bool = False

    @property
    def next_load_id(self) -> int:
        return 0 if self.load_id is None else self.load_id + 1


def ts_literal(value: dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal (no session time zone is involved)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def current_marks(marks: DataFrame) -> DataFrame:
    """Per distinct name with a committed row: the latest committed value, load_id, recorded_at."""
    latest = F.max_by(F.struct("value", "load_id", "recorded_at"), "load_id")
    return (marks.where(F.col("committed"))
            .groupBy("name").agg(latest.alias("m"))
            .select("name", "m.value", "m.load_id", "m.recorded_at"))


def start_mark(marks: DataFrame | None, name: str = TRIP_MARK) -> StartMark:
    """The mark a load named ``name`` starts from (one small aggregate, one row to the driver).

    ``unfinished_full`` is set when a full load of this name recorded its start
    after the last committed record and never committed: its target is not
    to be trusted by incremental loads.
    """
    if marks is None:
        return StartMark(False, None, None, None)
    own = marks.where(F.col("name") == F.lit(name))
    latest = F.max_by(F.struct("value", "load_id", "recorded_at"), F.when(F.col("committed"), F.col("load_id")))
    aggs = [latest.alias("m"), F.max(F.when(F.col("committed"), F.col("load_id"))).alias("last_committed")]
    if "kind" in marks.columns:
        started = F.when(~F.col("committed") & (F.col("kind") == F.lit(FULL_RUN)), F.col("load_id"))
        aggs.append(F.max(started).alias("last_full_start"))
    else:
        aggs.append(F.lit(None).cast("bigint").alias("last_full_start"))
    r = own.agg(*aggs).collect()[0]
    unfinished = r["last_full_start"] is not None and (r["last_committed"] is None
                                                        or r["last_full_start"] > r["last_committed"])
    if r["last_committed"] is None:
        return StartMark(False, None, None, None, unfinished)
    m = r["m"]
    return StartMark(True, m["value"], m["load_id"], m["recorded_at"], unfinished)


class MarkStore:
    """A Parquet folder of mark records, appended to one row per successful run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame | None:
        from meterline.sources.tables import table_exists
        if not table_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def start(self, name: str = TRIP_MARK) -> StartMark:
        return start_mark(self.read(), name)

    def seed(self, history: DataFrame) -> None:
        """Append existing mark records (for example those a previous system left)."""
        cols = [(F.col(f.name) if f.name in history.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in STORE_SCHEMA.fields]
        history.select(*cols).write.mode("append").parquet(self.path)

    def record(self, spec: MarkSpec, value: dt.datetime | None, load_id: int,
               committed: bool = True, stats: RunStats | None = None) -> None:
        """Append one mark record stamped with the current time, with what the run did."""
        now = dt.datetime.now().replace(microsecond=0)
        st = stats or RunStats(None)
        row = [(spec.name, spec.entity, spec.expression, value, load_id, committed, now,
                st.kind, st.rows_read, st.rows_written, st.duration_sec)]
        self.spark.createDataFrame(row, STORE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


# DuckDB expressions over a view ``load_marks`` for the trip mark a load starts
# from: the value of the committed row with the highest load_id, and whether
# such a row exists.
START_MARK_SQL = (f"(SELECT value FROM load_marks WHERE name = '{TRIP_MARK}' AND committed "
                  "ORDER BY load_id DESC LIMIT 1)")
START_MARK_TIME_SQL = (f"(SELECT recorded_at FROM load_marks WHERE name = '{TRIP_MARK}' AND committed "
                       "ORDER BY load_id DESC LIMIT 1)")
HAS_START_MARK_SQL = f"EXISTS (SELECT 1 FROM load_marks WHERE name = '{TRIP_MARK}' AND committed)"

CURRENT_MARKS_SQL = """
SELECT name, value, load_id, recorded_at FROM load_marks WHERE committed
QUALIFY row_number() OVER (PARTITION BY name ORDER BY load_id DESC) = 1
"""
