"""Token ids in ORC files: run-length encoded integers, row indexes and Bloom filters on document ids.

Files hold the documents in ascending id order, so a range of ids touches few files and few stripes,
and the Bloom filter rules out stripes for a single id.  Readers take stripes in parallel.  A small table
beside the files says how many ids come before each, so that a single document needs no other file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.staging import map_batches
from meterline.llm.token_ids import TextEncoder, vocabulary_path

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(16 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
#: Bytes of text whose ids go to one file.
FILE_BYTES = 128 << 20
#: Pieces of text whose ids a worker remembers.  One task encodes a whole file's text, where rare words return late.
REMEMBERED = 1_000_000
#: One row per document; ``file_start`` counts the ids before it in its file.
LAYOUT = "part int, doc_id long, file_start long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, path: str, end_id: int, vocabulary: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text",
                      file_bytes: int = FILE_BYTES) -> None:
    """Encode every whole text, add ``end_id`` and write the ids to ORC files in the new folder ``path``/ids.

    ``path``/starts gets one row per file: the ids in all files before it.

    A null text counts as empty and leaves the end id alone.  Rows with equal ids are all kept, in the
    order of their texts; an empty table leaves a readable table without rows.
    """
    vocabulary = vocabulary_path(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, part, at = TextEncoder.of(vocabulary, REMEMBERED), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = [encoder.encode(t.as_py()) + end for t in rows.column(1)]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(n)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32),
                                                 np.frombuffer(b"".join(ids), "<i4").astype(np.int32, copy=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), part, np.int32)), rows.column(0), pa.array(at + ends - n),
                     pa.array(n.astype(np.int32)), lists],
                    names=["part", "doc_id", "file_start", "n_tokens", "ids"])
                at += int(ends[-1])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (chosen.repartitionByRange(size // file_bytes + 1, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, LAYOUT).write.options(**ORC_OPTIONS).orc(f"{path}/ids"))
    sizes = (docs.sparkSession.read.schema(LAYOUT).orc(f"{path}/ids")
             .groupBy("part").agg(F.sum("n_tokens").alias("ids_in_part")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)         # one row per file
    sizes.select("part", F.coalesce(F.sum("ids_in_part").over(before), F.lit(0)).alias("ids_before")).write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it.

    A condition on ``doc_id`` reaches the files, whose statistics and Bloom filters rule out most of them.
    """
    files = spark.read.schema(LAYOUT).orc(f"{path}/ids")
    starts = spark.read.schema("part int, ids_before long").parquet(f"{path}/starts")
    return (files.join(F.broadcast(starts), "part")        # one row per file
            .select("doc_id", (F.col("ids_before") + F.col("file_start")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as unsigned 32-bit little-endian."""
    def crc(batch: pa.RecordBatch) -> dict:
        ids = batch.column(3)
        bounds = ids.offsets.to_numpy().tolist()
        data = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
        return {"doc_id": batch.column(0), "start": batch.column(1), "n_tokens": batch.column(2),
                "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]}

    return map_batches(tokens.select("doc_id", "start", "n_tokens", "ids"), crc,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")
