"""Packing token ids into fixed-size training sequences by multiway differencing.

A document longer than a sequence fills whole sequences of its own; what is left over (its tail) is
dealt into shared sequences, called windows.  The tails of a batch are split among k windows by the
Karmarkar-Karp differencing method: every part starts as k sums of which one is not zero, and the two
least balanced partial splits are merged again and again, the fullest window of one with the emptiest of
the other, until one split is left.  To let the sums even out, every few tails are cut into parts
of falling size.  k starts at the fewest windows that could hold the tails and rises by one for as long as
a window exceeds the capacity.

Documents never leave their task: a batch is a run of rows of one partition, so packing needs no shuffle
and a lost task is redone alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.token_ids import TextEncoder, vocabulary_path

#: Windows filled from one batch of tails.
WINDOWS = 256
#: One tail in so many is cut into halves, quarters and so on, to even out the windows.
CUT_EVERY = 4

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def balanced_windows(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each part when ``lengths`` are split into ``windows`` near-equal sums."""
    if windows == 1 or not len(lengths):
        return np.zeros(len(lengths), np.int64)
    heap, merged = [], []
    for i, n in enumerate(lengths.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[0] = n                                        # sums fall; the least is always zero
        heap.append((-n, i, sums))
    heapq.heapify(heap)
    node = len(lengths)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        sums = x + y[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        merged.append((a, b, order))
        heapq.heappush(heap, (-int(sums[0]), node, sums))
        node += 1
    place = {node - 1: np.arange(windows)}                 # the window of each place of a split
    found = np.zeros(len(lengths), np.int64)
    for n, (a, b, order) in zip(range(node - 1, len(lengths) - 1, -1), reversed(merged), strict=True):
        at = place.pop(n)
        own = np.empty(windows, np.int64)
        own[order] = at
        for child, places in ((a, own), (b, own[::-1])):
            if child < len(lengths):
                found[child] = places[0]
            else:
                place[child] = places
    return found


def pack_lengths(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Cut documents of ``tokens`` ids each and place the pieces in sequences.

    Returns arrays (document, start, length, sequence, offset) with one entry per piece.  No sequence
    holds more than ``capacity`` ids; documents without ids have no piece.
    """
    full, tail = tokens // capacity, tokens % capacity
    doc = np.repeat(np.arange(len(tokens)), full)
    first = np.cumsum(full) - full
    own = np.arange(len(doc))
    start = (own - first[doc]) * capacity
    tails = np.flatnonzero(tail)
    part_doc, part_start, part_length = [], [], []
    for i, d in enumerate(tails.tolist()):
        at, left = int(full[d]) * capacity, int(tail[d])
        while i % CUT_EVERY == 0 and left > 1:
            half = left // 2
            part_doc.append(d), part_start.append(at), part_length.append(half)
            at, left = at + half, left - half
        part_doc.append(d), part_start.append(at), part_length.append(left)
    lengths = np.array(part_length, np.int64)
    windows = -(-int(lengths.sum()) // capacity)
    while len(lengths):
        window = balanced_windows(lengths, windows)
        if np.bincount(window, lengths, windows).max() <= capacity:
            break
        windows += 1
    else:
        window = lengths
    order = np.lexsort((part_start, part_doc, window))
    window, lengths = window[order], lengths[order]
    before = np.cumsum(lengths) - lengths
    new = np.concatenate(([True], window[1:] != window[:-1])) if len(window) else np.zeros(0, bool)
    offset = before - before[new][np.cumsum(new) - 1] if len(window) else before
    pieces = (doc, start, np.full(len(doc), capacity), own, np.zeros(len(doc), np.int64))
    parts = (np.array(part_doc, np.int64)[order], np.array(part_start, np.int64)[order], lengths,
             len(doc) + (np.cumsum(new) - 1), offset)
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(pieces, parts, strict=True))


def pack(docs: DataFrame, end_id: int, capacity: int = 2048, vocabulary: str | None = None,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents' token ids, packed into sequences of at most ``capacity`` ids.

    Each text is encoded whole and gets ``end_id`` at its end; a null or empty text is that id alone.
    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit
    integers.  Rows that share an id are packed as documents of their own.
    """
    path = vocabulary_path(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = TextEncoder.of(path)
        next_sequence = TaskContext.get().partitionId() << 40
        names, held, tails = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            tokens = np.array([len(x) // 4 for x in held], np.int64)
            doc, start, length, sequence, offset = pack_lengths(tokens, capacity)
            ids = [held[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(),
                                                                 strict=True)]
            out = pa.RecordBatch.from_pydict({
                "doc_id": pa.array([names[d] for d in doc.tolist()], pa.int64()), "start": start, "length": length,
                "doc_tokens": tokens[doc], "sequence_id": next_sequence + sequence, "offset": offset,
                "ids": pa.array(ids, pa.binary())})
            next_sequence += int(sequence.max()) + 1
            return out

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append(encoder.encode(text.as_py()) + end)
                names.append(name)
                tails += len(held[-1]) // 4
                if tails >= WINDOWS * capacity:
                    yield packed()
                    names, held, tails = [], [], 0
        if held:
            yield packed()

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, PIECES)
