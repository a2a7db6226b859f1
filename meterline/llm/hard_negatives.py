"""Hard negatives for contrastive training: rows of another label that score nearly as well as a true match.

Some rows of a vector table are anchors.  Every anchor meets every row in blocks, twice: first to find its best rows of
the same label (its positives), then to find, for each positive, the best rows of other labels within a window of
scores below it.  Components are whole numbers, so that scores are exact and ties are real ties.

Spark gives each task one block of rows and lets the anchors stream past it, so a task holds one block and one tile of
scores.  A tile is a product of int64 matrices by Strassen's recursion: seven half-size products instead of eight, with
odd sizes padded by zeros.  Each block keeps the best few rows of every anchor, and such lists merge into the final ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.staging import staged

#: Rows in a block, and anchors scored against it at a time.
BLOCK_ROWS = 32_768
TILE_ANCHORS = 128
#: Sides of a product below which Strassen's extra additions cost more than they save.
SMALLEST_SIDE = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of int64 matrices by Strassen's recursion."""
    if min(*a.shape, b.shape[1]) <= SMALLEST_SIDE:
        return _small_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Floating point multiplies faster and is exact while every sum stays below 2**53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def whole_vectors(spark: SparkSession, vectors: DataFrame, scale: int) -> DataFrame:
    """(key, id, label, v): components times ``scale``, rounded down, for rows with an id, a label and finite numbers."""
    scaled = F.transform("vector", lambda x: x.cast("double") * scale)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = vectors.where("id is not null and label is not null and vector is not null").where(finite)
    return staged(spark, table.select(
        F.monotonically_increasing_id().alias("key"), F.col("id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"), F.transform(scaled, lambda x: F.floor(x)).alias("v")), "whole_vectors")


def _check_range(rows: DataFrame) -> tuple[int, int]:
    """Number of rows and their longest vector; an error if a score might not fit 64 bits."""
    largest = F.array_max(F.transform("v", lambda x: F.abs(x.cast("double"))))
    n, width, top = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(largest)).first()
    if n and 100 * (top or 0.0) ** 2 * max(width, 1) >= 2**63:
        raise ValueError(f"components up to {top:.3g} would overflow 64-bit scores; use a smaller scale")
    return n, width or 0


def _against_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, result: str,
                    best: Callable[..., dict[str, np.ndarray]]) -> DataFrame:
    """Stream ``anchors`` (key, label, v, limits) past every block of ``rows`` and collect what ``best`` picks."""
    def matrix(column: pa.ListArray) -> np.ndarray:
        out = np.zeros((len(column), width), np.int64)
        sizes = np.diff(column.offsets.to_numpy())
        out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block, table = None, None
        for batch in batches:
            numbers = 2 * batch.column(0).to_numpy() + batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                number, is_anchor = divmod(int(numbers[first]), 2)
                if number != block:
                    block, table, held = number, None, []
                if not is_anchor:
                    held.append(part)
                    continue
                if table is None and held:
                    whole = pa.Table.from_batches(held).combine_chunks()
                    keys, ids, labels = (whole.column(c).to_numpy() for c in ("key", "id", "label"))
                    order = np.argsort(ids, kind="stable")     # so that the first of equal scores has the smallest id
                    table = (keys[order], ids[order], labels[order],
                             np.ascontiguousarray(matrix(whole.column("v").combine_chunks())[order].T))
                    held = []
                if table is None:
                    continue
                for at in range(0, part.num_rows, TILE_ANCHORS):
                    tile = part.slice(at, TILE_ANCHORS)
                    scores = multiply(matrix(tile.column("v")), table[3])
                    yield picked(tile, scores, table)

    def picked(tile: pa.RecordBatch, scores: np.ndarray, table: tuple) -> pa.RecordBatch:
        keys, labels, limits = (tile.column(c).to_pylist() for c in ("key", "label", "limits"))
        found = [best(keys[i], labels[i], limit, scores[i], table)
                 for i in range(tile.num_rows) for limit in limits[i] or [None]]
        return pa.RecordBatch.from_pydict({name: np.concatenate([f[name] for f in found]) for name in found[0]})

    home = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    columns = ["key", "id", "label", "v", "limits"]
    limits = F.lit(None).cast(dict(anchors.dtypes)["limits"]).alias("limits")
    met = (rows.select(home, F.lit(0).alias("anchor"), "key", "id", "label", "v", limits)
           .unionAll(anchors.select(everywhere, F.lit(1).alias("anchor"), *columns)))
    return met.repartitionById(blocks, "block").sortWithinPartitions("block", "anchor").mapInArrow(run, result)


def first_rows(scores: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest ``scores`` among ``allowed`` places; of equal ones the first."""
    places = np.flatnonzero(allowed)
    if len(places) > n:
        least = np.partition(scores[places], len(places) - n)[len(places) - n]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")[:n]]


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives of every anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has columns ``id``, ``label`` and ``vector``, others don't matter; ``anchor`` is a condition on ``id``.
    Components are multiplied by ``scale`` and rounded down; a score is the inner product with the anchor, and shorter
    vectors count as ending in zeros.  An anchor's positives are its ``positives`` best other rows of the same label.
    For each, the ``negatives`` best rows of other labels are returned whose score is within ``window`` per cent of the
    positive's.  Equal scores rank by id.

    Rows take no part if their id, label, vector or a component is null or a component is not finite.  Rows that share an
    id are rows of their own, also as anchors.  Fewer partners give fewer rows, and an empty table gives none.
    """
    rows = whole_vectors(spark, vectors, scale)
    count, width = _check_range(rows)
    blocks = max(-(-count // block_rows), 1)
    low, high = window

    def positive(key: int, label: int, limit: None, scores: np.ndarray, table: tuple) -> dict[str, np.ndarray]:
        keys, ids, labels, _ = table
        at = first_rows(scores, (labels == label) & (keys != key), positives)
        return {"anchor": np.full(len(at), key), "other": keys[at], "id": ids[at], "score": scores[at]}

    def negative(key: int, label: int, limit: dict, scores: np.ndarray, table: tuple) -> dict[str, np.ndarray]:
        keys, ids, labels, _ = table
        score = limit["score"]
        near = (labels != label) & (100 * scores >= low * score) & (100 * scores <= high * score)
        at = first_rows(scores, near, negatives)
        return {"anchor": np.full(len(at), key), "other": np.full(len(at), limit["other"]), "id": ids[at], "score": scores[at]}

    def best_few(found: DataFrame, by: list[str], n: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    result = "anchor long, other long, id long, score long"
    anchors = rows.where(anchor)
    limits = F.lit(None).cast("array<struct<other: long, score: long>>").alias("limits")
    matches = staged(spark, best_few(
        _against_blocks(rows, anchors.select("*", limits), blocks, width, result, positive), ["anchor"], positives), "positives")
    wanted = matches.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(F.struct("other", "score")).alias("limits"))
    found = best_few(_against_blocks(rows, anchors.join(wanted, "key"), blocks, width, result, negative),
                     ["anchor", "other"], negatives)
    names = anchors.select(F.col("key").alias("anchor"), F.col("id").alias("anchor_id"))
    pairs = (matches.join(names, "anchor")
             .select("anchor", "other", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    return found.join(pairs, ["anchor", "other"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
