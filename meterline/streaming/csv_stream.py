"""Ingest landing CSV files continuously, each file once.

A file-stream source over the landing folder yields only the *paths* of newly
landed top-level ``.csv`` files (the binary-file format reads no content when
only the path is selected).  Each micro-batch hands its paths to the batch
ingest, which groups files by header and binds columns by name, and writes
the rows to its own ``batch_id=N`` part of the raw table.  A micro-batch that
is replayed after a failure overwrites its own part, so together with the
stream's offset log every file is loaded exactly once.  Parts written later
may carry new columns; reading the table merges the schemas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.operators import ingest
from meterline.sources.landing import LandingFile, list_files, qualified, select_files
from meterline.sources.tables import table_exists

BATCH_COLUMN = "batch_id"
_BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# How long the stream remembers files it has read.  Spark's default (7 days)
# also skips any new file whose modification time is that much older than the
# newest file seen, so a late file copied with its original time would be lost.
KEEP_FILES_FOR = "36500d"


def landed_paths(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the paths of ``.csv`` files as they land in ``folder`` or below it.

    The recursive look-up keeps a ``key=value`` subfolder from turning the folder into a partitioned
    table, which would hide its own files.  Spark's streams never see names that start with ``_`` or ``.``;
    ``hidden_files`` finds those.
    """
    reader = (spark.readStream.format("binaryFile").schema(_BINARY_SCHEMA)
              .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
              .option("maxFileAge", KEEP_FILES_FOR))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path")


def hidden_files(spark: SparkSession, folder: str, raw_path: str, batch_id: int) -> list[LandingFile]:
    """Landed ``.csv`` files whose names Spark's stream passes over and that no other batch has loaded.

    They are rare, so the raw table is only asked about them if the folder holds any.
    """
    found = [f for f in select_files(list_files(spark, folder, recursive=False)) if f.name.startswith(("_", "."))]
    if not found or not table_exists(spark, raw_path):
        return found
    table = spark.read.option("mergeSchema", True).parquet(raw_path)
    others = table.where((F.col(BATCH_COLUMN) != batch_id) & F.col(ingest.SOURCE_FILE).isin([f.name for f in found]))
    loaded = {r[0] for r in others.select(ingest.SOURCE_FILE).distinct().collect()}
    return [f for f in found if f.name not in loaded]


def batch_part(raw_path: str, batch_id: int) -> str:
    return os.path.join(raw_path, f"{BATCH_COLUMN}={batch_id}")


def start_csv_stream(spark: SparkSession, folder: str, raw_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start loading CSV files that land directly in ``folder`` into the raw table at ``raw_path``.

    A file whose name starts with ``_`` or ``.`` starts no batch itself; it is loaded with the next file that does.
    """
    root = qualified(spark, folder)

    def load_batch(paths: DataFrame, batch_id: int) -> None:
        # One row per landed file: the list is bounded by the files per trigger.
        found = sorted(r["path"].rpartition("/") for r in paths.collect())
        files = [LandingFile(f"{parent}/{name}", name, name) for parent, _, name in found if parent == root]
        files += hidden_files(spark, folder, raw_path, batch_id)
        rows = ingest.read_landing(spark, ingest.with_headers(spark, files)) if files else None
        if rows is not None:
            rows.write.mode("overwrite").parquet(batch_part(raw_path, batch_id))

    writer = (landed_paths(spark, folder, max_files_per_trigger).writeStream
              .foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_streamed_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table the stream wrote, parts merged by column name, without the batch column."""
    df = spark.read.option("mergeSchema", True).parquet(raw_path)
    return df.drop(BATCH_COLUMN)


def output_columns(df: DataFrame) -> DataFrame:
    """Standard column order for a raw table read back from parts of differing width."""
    from meterline.functions.parsing import output_order
    cols = output_order(set(df.columns) - {ingest.SOURCE_FILE})
    return df.select(*[F.col(c) for c in cols], ingest.SOURCE_FILE)
