"""From raw documents to packed training sequences, one written table per stage.

``run(spark, folder)`` reads ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet`` in
``folder``.  Each stage works on everything its predecessor kept, and its table is a restart point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import cotraining, decontaminate, packing, secret_scan, simhash
from meterline.llm.staging import staged
from meterline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return cotraining.good_documents(docs, cotraining.fit(spark, docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of SimHash near copies.

    Of rows that share an id one stays; rows without an id all stay.
    """
    groups = staged(spark, simhash.near_duplicates(spark, docs, shingle_words=3, max_bits=2), "simhash_groups")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    repeated = (groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("repeated_id")).count()
                .where("count > 1").select("repeated_id"))
    first = docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
    again = docs["doc_id"] == repeated["repeated_id"]
    return (first.join(repeated, again, "left_anti")
            .union(docs.join(repeated, again, "left_semi").dropDuplicates(["doc_id"])))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret and ``n_chars`` to match."""
    found = secret_scan.scan_secrets(spark, docs)
    text = secret_scan.masked(F.col("text"), F.col("secrets"))
    length = F.when(F.size("secrets") > 0, F.char_length(text)).otherwise(F.col("n_chars"))
    types = dict(docs.dtypes)
    return found.withColumns({"n_chars": length.cast(types["n_chars"]), "text": text}).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in training sequences of 2048 ids."""
    return packing.pack(docs, end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
