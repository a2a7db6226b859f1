"""Clean the raw trip table as an append-only stream.

The raw table is a Parquet folder that only ever gains files.  A file-stream
source reads each new file once; every record goes through the same
``clean_trips`` filter and derivation as the batch loads (no mark on pickup,
so late records are loaded too) and valid records are appended to a Parquet
sink.  The source offsets and the sink's commit log live under the
checkpoint folder, so a stopped stream restarts where it left off without
losing or repeating a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterline.operators.clean import clean_trips

# How long the stream remembers files it has read.  Spark's default (7 days)
# also skips any new file whose modification time is that much older than the
# newest file seen, so a late file copied with its original time would be lost.
KEEP_FILES_FOR = "36500d"


def raw_trip_stream(spark: SparkSession, raw_folder: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of the raw folder as a stream of raw trip records."""
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_FILES_FOR)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(raw_folder)


def start_clean_stream(spark: SparkSession, raw_folder: str, schema: StructType, sink_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start appending the clean form of newly arrived raw files to ``sink_path``.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the stream keeps polling the folder.
    """
    clean = clean_trips(raw_trip_stream(spark, raw_folder, schema, max_files_per_trigger))
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)
