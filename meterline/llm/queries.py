"""Ready-made jobs over a folder of corpus tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (cotraining, cover_tree, decontaminate, language_model, license_scan, packing, page_text, phrases,
                           secret_scan, simhash, token_files)
from meterline.sources.tables import read_table, run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its SimHash fingerprint in hexadecimal and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(spark, _documents(spark, folder), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 ids, each with a checksum of its ids."""
    pieces = packing.pack(_documents(spark, folder), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to ORC files, and list from those where each document's ids lie."""
    path = os.path.join(run_folder(spark, "token_files"), "tokens")
    token_files.write_token_files(_documents(spark, folder), path, end_id=0)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how alike document and item are."""
    return decontaminate.leaked_items(spark, _documents(spark, folder), read_table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it has, and where all secrets lie."""
    found = secret_scan.scan_secrets(spark, _documents(spark, folder), keep=["doc_id"])
    secrets, names = F.col("secrets"), secret_scan.KINDS
    known = F.filter(secrets, lambda s: s["rank"] != names.index(secret_scan.RANDOM))
    ranks = F.transform(secrets, lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(names[:-1])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
                        secret_scan.span_list(secrets).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences whose notices each document carries."""
    return license_scan.license_notices(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good and harmless, and whether to keep it."""
    docs = _documents(spark, folder)
    return cotraining.score(docs, cotraining.fit(spark, docs, read_table(spark, folder, "labels")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector the number of near-equal vectors of its label and the smallest id of its group."""
    return cover_tree.near_vectors(spark, read_table(spark, folder, "embeddings"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under the language model, and under single word frequencies."""
    return language_model.document_scores(spark, _documents(spark, folder))


def mined_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return phrases.collocations(spark, _documents(spark, folder))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return page_text.extract(pages, page_text.fit(pages))
