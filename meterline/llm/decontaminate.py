"""Benchmark decontamination: find documents that hold a benchmark item, word for word or edited.

1. Runs of three words of the benchmark set bits in a bitmap of fixed size, which every task gets.
   Documents are read once; two runs whose bits are set, no further apart than the longest item is long, mark a
   passage, which is kept with as many words on both sides as that item has.
2. Each distinct passage is paired with the items that share a run with it, however many documents hold the
   passage.  A run that many items share, such as a stock phrase, pairs a passage only with those items of which
   it also has a rare word.  That loses nothing: a passage as similar as asked lacks few of an item's words, so it
   has one of any few more than that.
3. Each pair with enough words in common is aligned by the Smith-Waterman method over words.  The similarity is
   the best local score over the item's length.

At a similarity of 0.8 or more, changed and dropped words alone always leave two such runs.  Inserted words cost
less, so a copy with a word put in after every second word of the item could still be similar enough; it is not found.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.staging import map_batches, staged
from meterline.llm.words import run_hashes, word_hashes

SEED_WORDS, LEAST_RUNS = 3, 2
#: Bits of the bitmap (4 MB), whatever the size of the benchmark; false hits fall out in the join.
FILTER_BITS = 1 << 25
#: A run that more items share pairs them with a passage only together with a rare word.
SHARED_BY = 8
MATCH, MISMATCH, GAP = 1.0, -0.25, -0.25
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def local_alignment(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of two arrays of word hashes, and the passage position after its end."""
    steps = -GAP * np.arange(1, len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        own = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        own = np.maximum(own, 0)
        row = np.concatenate(([0], np.maximum.accumulate(own + steps) - steps))
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def _item_runs(items: DataFrame) -> DataFrame:
    def runs(batch: pa.RecordBatch) -> dict:
        found = [word_hashes.of(words_of(t)) for t in batch.column(1).to_pylist()]
        return {"item_id": batch.column(0), "item_words": [w.view(np.int64) for w in found],
                "runs": [np.unique(run_hashes(w, SEED_WORDS)).view(np.int64) for w in found]}

    return map_batches(items, runs, "item_id long, item_words array<long>, runs array<long>")


def _bitmap(runs: DataFrame) -> np.ndarray:
    slot = F.col("run").bitwiseAND(FILTER_BITS - 1)
    rows = (runs.groupBy(F.shiftright(slot, 3).cast("int").alias("at"))
            .agg(F.bit_or(F.pow(F.lit(2), slot.bitwiseAND(7)).cast("int")).alias("bits")).toPandas())
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    bitmap[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return bitmap


def _passages(docs: DataFrame, bitmap: np.ndarray, reach: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "first_word": [], "passage": [], "words": [], "runs": []}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = word_hashes.of(words_of(text.as_py()))
                runs = run_hashes(words, SEED_WORDS)
                slot = runs & np.uint64(FILTER_BITS - 1)
                hits = np.flatnonzero(held[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                for group in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
                    if len(group) < LEAST_RUNS:
                        continue
                    first = max(int(group[0]) - reach, 0)
                    out["doc_id"].append(doc_id)
                    out["first_word"].append(first)
                    own = words[first:int(group[-1]) + SEED_WORDS + reach]
                    out["passage"].append(blake2b(own.tobytes(), digest_size=16).digest())
                    out["words"].append(own.view(np.int64))
                    out["runs"].append(np.unique(runs[group]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc_id"], batch.schema.field(0).type), pa.array(out["first_word"], pa.int64()),
                 pa.array(out["passage"], pa.binary()), pa.array(out["words"], pa.list_(pa.int64())),
                 pa.array(out["runs"], pa.list_(pa.int64()))],
                names=list(out))

    return docs.mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, first_word long, passage binary, words array<long>, runs array<long>")


def _pairs(passages: DataFrame, items: DataFrame, item_runs: DataFrame, least_similarity: float) -> DataFrame:
    """(passage, item_id): all pairs with a run in common that can be as similar as ``least_similarity``."""
    held = item_runs.join(item_runs.groupBy("run").agg(F.count(F.lit(1)).alias("items")), "run")
    own = held.where(F.col("items") <= SHARED_BY).select("run", "item_id")
    shared = held.where(F.col("items") > SHARED_BY).select("run", "item_id")
    pairs = passages.select("passage", F.explode("runs").alias("run")).join(own, "run").select("passage", "item_id")

    words = items.select("item_id", "item_words", F.explode("item_words").alias("word"))
    usual = words.groupBy("word").agg(F.count_distinct("item_id").alias("items"))
    lacking = F.floor((1 - least_similarity) * F.size("item_words") + 1e-9).cast("int")
    rare = (words.join(usual, "word").groupBy("item_id", "item_words")
            .agg(F.sort_array(F.collect_list(F.struct("items", "word"))).alias("by_use"))
            .select("item_id", F.explode(F.slice("by_use", F.lit(1), lacking + 1)["word"]).alias("word")).distinct())
    marked = (passages.select("passage", "words", F.explode("runs").alias("run"))
              .join(shared.select("run").distinct(), "run", "left_semi")
              .select("passage", "run", F.explode(F.array_distinct("words")).alias("word")))
    return pairs.union(marked.join(shared.join(rare, "item_id"), ["run", "word"]).select("passage", "item_id")).distinct()


def leaked_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                 least_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, end_word): benchmark items that documents hold, edited or not.

    ``end_word`` is the number of document words up to the end of the best copy.  Case and punctuation do
    not count.  Null texts count as empty; items of fewer than four words are too short to tell and match
    nothing.  Repeated rows give one result per pair of ids.  Empty tables give an empty result.
    """
    return _leaked(spark, docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), benchmark,
                   least_similarity)


def _leaked(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least_similarity: float) -> DataFrame:
    items = staged(spark, _item_runs(benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string"))), "benchmark_runs")
    item_runs = items.select("item_id", F.explode("runs").alias("run")).distinct()
    reach = items.agg(F.max(F.size("item_words"))).first()[0] or 0
    passages = staged(spark, _passages(docs, _bitmap(item_runs), max(reach, 1)), "marked_passages")

    texts = items.select("item_id", "item_words").distinct()
    paired = (_pairs(passages, texts, item_runs, least_similarity)
              .join(passages.select("passage", "words").dropDuplicates(["passage"]), "passage")
              .join(texts, "item_id").select("passage", "item_id", "words", "item_words"))

    def align(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"passage": [], "item_id": [], "similarity": [], "end": []}
        passage_ids, item_ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for i, (passage, item) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            words, wanted = passage.values.to_numpy(), item.values.to_numpy()
            if np.isin(wanted, words).sum() < math.floor(least_similarity * len(wanted)):
                continue                                       # the score is at most the number of words found
            score, end = local_alignment(words, wanted)
            for name, value in zip(out, (passage_ids[i], item_ids[i], score / len(wanted), end), strict=True):
                out[name].append(value)
        return out

    scored = (map_batches(paired, align, "passage binary, item_id long, similarity double, end long")
              .where(F.col("similarity") >= least_similarity)
              .join(passages.select("doc_id", "first_word", "passage"), "passage")
              .withColumn("end_word", F.col("first_word") + F.col("end")))
    best = F.max(F.struct("similarity", (-F.col("end_word")).alias("before")))
    return (scored.groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", "b.similarity", (-F.col("b.before")).alias("end_word")))


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are told apart by their texts, so that null and repeated ids do no harm.
    """
    text = F.md5(docs["text"].cast("binary"))
    found = _leaked(spark, docs.select(text.alias("doc_id"), docs["text"].cast("string")), benchmark, least_similarity)
    leaked = staged(spark, found.select(F.col("doc_id").alias("leaked_text")).distinct(), "leaked_texts")
    return docs.join(leaked, text == leaked["leaked_text"], "left_anti")
