"""SimHash near-duplicate detection: fingerprints of word shingles, joined as a binary trie.

Texts with many shingles in common get 64-bit fingerprints that differ in few bits.  The join finds
every pair of different fingerprints within a bit budget:

* Two fingerprints within ``max_bits`` bits agree on at least one of ``max_bits + 1`` blocks of bits.
  Each fingerprint is therefore filed once per block, rotated so that the block comes first, and Spark
  brings together those that share the block.  The block is the top of a binary trie.
* Within a block, pairs of trie nodes are walked down together.  Each step adds the bits in which the
  two branches differ, and a pair of nodes is dropped as soon as that exceeds the budget.

Equal texts and equal fingerprints are one trie leaf, so thousands of copies cost no more than one.
Links found in a block leave it as one link per fingerprint to the smallest it reaches, never as all
pairs; ``components`` then joins the blocks' links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import components, smallest_labels
from meterline.llm.staging import map_batches, staged, whole_groups

SEED = 42
BITS = 64
#: Trie nodes paired at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 1_000_000
#: Fingerprints put into one trie at least, where a task has more than one block.
TRIE_ROWS = 200_000


def text_fingerprint(data: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text: a bit is set if it is set in over half the shingles' hashes."""
    from xxhash import xxh64_intdigest
    words = data.lower().split() if data else []
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    span = min(shingle_words, len(words))
    n = len(words) - span + 1
    shingles = map(text.__getitem__, map(slice, starts[:n].tolist(), (ends[span - 1:] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    return int((np.uint64(1) << np.flatnonzero(ones.sum(axis=0) * 2 > n).astype(np.uint64)).sum())


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fingerprint long) of each document; a null or blank text has fingerprint zero."""
    def of_batch(batch: pa.RecordBatch) -> dict:
        texts = batch.column(1).to_pylist()
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return {"id": batch.column(0), "fingerprint": found.view(np.int64)}

    return map_batches(docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")),
                       of_batch, "id long, fingerprint long")


def trie_links(keys: np.ndarray, groups: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """For each of ``keys`` (sorted within its group) the smallest row linked to it, or itself.

    ``groups`` holds the bounds of the groups; the keys of a group share their first ``depth`` bits.
    """
    labels = np.arange(len(keys))
    lo, hi = groups[:-1], groups[1:]
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    stack = [(depth, lo, hi, lo, hi, np.zeros(len(lo), np.int8))] if len(lo) else []
    ones_before: dict[int, np.ndarray] = {}
    while stack:
        depth, *pairs = stack.pop()
        if len(pairs[0]) > PAIRS_AT_ONCE:
            stack += [(depth, *(p[i:i + PAIRS_AT_ONCE // 4] for p in pairs))
                      for i in range(0, len(pairs[0]), PAIRS_AT_ONCE // 4)]
            continue
        alo, ahi, blo, bhi, bits = pairs
        leaf = (ahi - alo == 1) & (bhi - blo == 1)
        if leaf.any():
            a, b = alo[leaf], blo[leaf]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
            labels = smallest_labels(labels, a[near], b[near])
            alo, ahi, blo, bhi, bits = (p[~leaf] for p in (alo, ahi, blo, bhi, bits))
        if not len(alo) or depth == BITS:
            continue
        if depth not in ones_before:
            bit = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones_before[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int64))))
        ones = ones_before[depth]
        amid, bmid = ahi - (ones[ahi] - ones[alo]), bhi - (ones[bhi] - ones[blo])
        same = alo == blo
        below = [
            (alo, amid, blo, bmid, bits),
            (amid, ahi, bmid, bhi, bits),
            (alo, amid, bmid, bhi, bits + 1),
            (*(p[~same] for p in (amid, ahi, blo, bmid)), bits[~same] + 1),
        ]
        alo, ahi, blo, bhi, bits = (np.concatenate(p) for p in zip(*below, strict=True))
        keep = (ahi > alo) & (bhi > blo) & (bits <= max_bits) & ~((alo == blo) & (ahi - alo == 1))
        if keep.any():
            stack.append((depth + 1, *(p[keep] for p in (alo, ahi, blo, bhi, bits))))
    return labels


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (id, other) that join all ``prints`` (id, fingerprint; no fingerprint twice) within ``max_bits``."""
    blocks = max_bits + 1
    starts = [BITS * i // blocks for i in range(blocks)]
    least_width = min(b - a for a, b in zip(starts, [*starts[1:], BITS], strict=True))
    rotated = F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftleft("fingerprint", s).bitwiseOR(
            F.shiftrightunsigned("fingerprint", BITS - s)).alias("key")) if s else
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").alias("key")) for i, s in enumerate(starts)])
    filed = (prints.select("id", F.explode(rotated).alias("at")).select("id", "at.block", "at.key")
             .withColumn("top", F.shiftrightunsigned("key", BITS - least_width)))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block", "top"], TRIE_ROWS):
            ids, block, top = (table.column(c).to_numpy() for c in ("id", "block", "top"))
            keys = table.column("key").to_numpy().view(np.uint64)
            new = np.flatnonzero((block[1:] != block[:-1]) | (top[1:] != top[:-1])) + 1
            labels = trie_links(keys, np.concatenate(([0], new, [len(ids)])), least_width, max_bits)
            linked = np.flatnonzero(labels != np.arange(len(ids)))
            yield pa.RecordBatch.from_pydict({"id": ids[linked], "other": ids[labels[linked]]})

    return (filed.repartition("block", "top").sortWithinPartitions("block", "top", "key")
            .mapInArrow(links, "id long, other long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int, max_bits: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, fingerprint long, component_id long): the group of near copies each document is in.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most ``max_bits``
    bits.  Documents without words share fingerprint zero and are linked like any others.  Rows with
    equal ids are kept; rows without an id link nothing, and are in the group of rows with their fingerprint if
    any of those has an id, else in none.  An empty table gives an empty result.
    """
    prints = staged(spark, fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = staged(spark, prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_prints")
    joined = components(spark, near_links(distinct.where("id is not null"), max_bits))
    first = (distinct.join(joined, distinct["id"] == joined["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(first, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
