"""Ingest jobs over a landing folder of trip CSV files.

Each function takes the landing folder and a folder for the tables it writes,
runs the job, and returns what it wrote, read back (or the report it computes).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import ingest, loads
from meterline.operators.marks import MarkStore
from meterline.sources.landing import list_files, select_files
from meterline.sources.sinks import LoadPartitionedParquet
from meterline.sources.tables import table_exists

YEAR_MARKER = "2015"


def raw_path(work: str) -> str:
    return os.path.join(work, "raw")


def ingest_folder(spark: SparkSession, folder: str, work: str, mode: str = "replace",
                  include: str | None = None, exclude: str | None = None,
                  limit: int | None = None) -> DataFrame | None:
    """Ingest the selected top-level CSV files; the raw table after the load (None if never created)."""
    files = select_files(list_files(spark, folder), include, exclude)
    ingest.ingest_csv(spark, files, raw_path(work), mode, limit)
    if not table_exists(spark, raw_path(work)):
        return None
    return ingest.read_raw(spark, raw_path(work))


def ingest_then_append(spark: SparkSession, folder: str, work: str, marker: str = YEAR_MARKER) -> DataFrame:
    """Load the files naming ``marker``, then append all the others to the same raw table."""
    ingest_folder(spark, folder, work, "replace", include=marker)
    return ingest_folder(spark, folder, work, "append", exclude=marker)


def landed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each top-level CSV file yields (0 for a header-only file) and their total."""
    files = select_files(list_files(spark, folder))
    rows = ingest.read_landing(spark, ingest.with_headers(spark, files))
    return ingest.ingest_counts(spark, files, rows)


def landing_load_audit(spark: SparkSession, folder: str, raw: DataFrame) -> DataFrame:
    """Which top-level CSV files were never loaded into ``raw``, loaded in part, or loaded more than once."""
    return ingest.load_audit(landed_counts(spark, folder), raw)


def file_select(spark: SparkSession, folder: str) -> DataFrame:
    """Every path under the folder with the selection modes that read it."""
    paths = spark.createDataFrame([(f.relative,) for f in list_files(spark, folder)], "file_name string")
    return ingest.file_selection(paths, marker=YEAR_MARKER)


def csv_scan(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Typed rows of the one top-level CSV file whose base name starts with ``prefix``."""
    files = [f for f in select_files(list_files(spark, folder)) if f.name.startswith(prefix)]
    df = ingest.read_landing(spark, ingest.with_headers(spark, files))
    if df is None:
        raise FileNotFoundError(f"no readable CSV file starting with {prefix!r} in {folder}")
    return df.drop(ingest.SOURCE_FILE)


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    files = select_files(list_files(spark, folder))
    return ingest.header_drift(spark, ingest.with_headers(spark, files))


def repeated_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    files = select_files(list_files(spark, folder))
    return ingest.repeated_lines(spark, ingest.with_headers(spark, files))


def unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    files = select_files(list_files(spark, folder))
    return ingest.unparsable_values(spark, ingest.with_headers(spark, files))


def csv_to_clean(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Ingest every top-level CSV file, then rebuild the clean table from the new raw table."""
    raw = ingest_folder(spark, folder, work)
    target = LoadPartitionedParquet(spark, os.path.join(work, "clean"))
    loads.full_snapshot(raw, target, MarkStore(spark, os.path.join(work, "marks")))
    return target.read()


def reingest_then_incremental(spark: SparkSession, folder: str, work: str, marks: DataFrame) -> DataFrame:
    """Replace the raw table from the folder, then load incrementally from the stored mark."""
    store = MarkStore(spark, os.path.join(work, "marks"))
    store.seed(marks)
    raw = ingest_folder(spark, folder, work)
    target = LoadPartitionedParquet(spark, os.path.join(work, "clean"))
    r = loads.incremental_load(raw, target, store)
    if r.load_id is None:
        from meterline.operators.clean import clean_trips
        return clean_trips(raw).limit(0)
    return target.read_load(r.load_id)
