"""Chat formatting as a prefix tree: turns that conversations share at their start are written once.

A turn is identified by a digest of itself and all turns before it, so equal beginnings fall together in
one aggregate.  Sorting the conversations by their digests puts them in depth-first order: every
conversation follows the one it shares most with, and adds only its new turns.  Token positions in that one
long sequence are then running sums.

Each tree node carries what a trainer needs to attend from a token to its own conversation alone:

* ``position``: tokens before the node in its conversation, for position ids;
* ``start`` and ``visible_until``: tokens of the sequence from ``start`` up to ``visible_until`` descend from
  the node and attend to it; all others do not.

Turns are marked ``<|im_start|>role``, text, ``<|im_end|>``.  Marks inside texts are escaped reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.staging import map_batches, staged
from meterline.llm.token_ids import TextEncoder, vocabulary_path

OPEN, CLOSE, TRAINED_ROLE = "<|im_start|>", "<|im_end|>", "assistant"


def escaped(text: str) -> str:
    """``text`` without ``<|``: a backslash goes in before the bar, and one more where some stand there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _linked_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order with their node and place, and after them one row that holds the path of nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "node", "role", "text", "path"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string(), pa.binary()]
        now, node, path = None, b"", bytearray()
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv != now:
                    if path:
                        rows.append((now, -1, None, None, None, bytes(path)))
                    now, node, path = conv, b"", bytearray()
                head = role.encode()
                node = blake2b(b"%s%d %s%s" % (node, len(head), head, text.encode()), digest_size=16).digest()
                rows.append((conv, len(path) // 16, node, role, text, None))
                path += node
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if path:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip((now, -1, None, None, None, bytes(path)), types)], names=names)

    chosen = conversations.select(F.col("conv_id").cast("long"), "turn", *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return (chosen.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, depth long, node binary, role string, text string, path binary"))


def _formatted(nodes: DataFrame, vocabulary: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> dict:
        encode = TextEncoder.of(vocabulary).encode
        ids, n, start, length = [], [], [], []
        for role, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            head, body = encode(f"{OPEN}{quote(role, safe=' ')}\n"), encode(escaped(text))
            ids.append(head + body + encode(f"{CLOSE}\n"))
            n.append(len(ids[-1]) // 4)
            start.append(len(head) // 4)
            length.append(len(body) // 4 if role == TRAINED_ROLE else 0)
        return {"node": batch.column(0), "ids": ids, "n_tokens": n, "loss_start": start, "loss_tokens": length}

    return map_batches(nodes, run, "node binary, ids binary, n_tokens long, loss_start long, loss_tokens long")


def format_conversations(spark: SparkSession, conversations: DataFrame,
                         vocabulary: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of all conversations (conv_id, turn, role, text), and which nodes each one follows.

    The first table has one row per node: ``node``, ``ids`` (unsigned 32-bit little-endian), ``n_tokens``,
    ``loss_start`` and ``loss_tokens`` (the tokens of an assistant's text), ``position``, ``start`` and
    ``visible_until``.  The second has ``conv_id``, ``depth`` and ``node``.

    Turns are taken by number, then role and text, so ties and repeated rows have a fixed order and are all
    kept.  Null roles and texts are empty.  An empty table gives two empty ones.
    """
    turns = staged(spark, _linked_turns(conversations), "linked_turns")
    paths = turns.where("path is not null").select("conv_id", "path")
    ranked = staged(spark, paths.groupBy("path").agg(F.min("conv_id").alias("first_conv")).orderBy("path")
                    .select("first_conv", "path", F.monotonically_increasing_id().alias("rank")), "ordered_paths")
    members = turns.where("path is null").select("conv_id", "depth", "node")
    # every distinct conversation once, in depth-first order
    walked = members.join(ranked.select(F.col("first_conv").alias("conv_id"), "rank"), "conv_id")
    reach = walked.groupBy("node").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    texts = turns.where("path is null").groupBy("node").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    nodes = staged(spark, _formatted(texts, vocabulary_path(vocabulary)).join(reach, "node"), "formatted_nodes")

    own = (walked.join(nodes.select("node", "n_tokens", "first", "last"), "node")
           .withColumn("position", F.coalesce(F.sum("n_tokens").over(
               Window.partitionBy("rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .where(F.col("rank") == F.col("first")).withColumn("part", F.shiftright("rank", 33)))
    in_part = own.withColumn("start", F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("rank", "depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # one row per partition of the sorted table
    parts = own.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = staged(spark, in_part.join(parts, "part").select(
        "node", "rank", "last", "position", (F.col("start") + F.col("before")).alias("start"), "n_tokens"), "placed_nodes")
    ends = placed.groupBy("rank").agg(F.max(F.col("start") + F.col("n_tokens")).alias("visible_until"))
    tree = (nodes.drop("first", "last").join(
        placed.select("node", "position", "start", "last").join(ends.withColumnRenamed("rank", "last"), "last").drop("last"), "node"))
    return tree, members


def read_conversations(tree: DataFrame, members: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read whole conversations back from their token ids: one row of counts and digests for each.

    ``turns_sha256`` covers role, line end, text, line end of each turn; ``loss_sha256`` and ``loss_chars``
    the text that the loss mask marks; ``formatted_chars`` is the length with marks and escapes.
    """
    path = vocabulary_path(vocabulary)

    def decode(batch: pa.RecordBatch) -> dict:
        read = TextEncoder.of(path).decode
        out: dict[str, list] = {"role": [], "text": [], "loss": [], "chars": []}
        for ids, start, length in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            ids = np.frombuffer(ids, "<u4")
            whole = read(ids)
            role, _, text = whole[len(OPEN):-len(CLOSE) - 1].partition("\n")
            out["role"].append(unquote(role))
            out["text"].append(unescaped(text))
            out["loss"].append(unescaped(read(ids[start:start + length])) if length else "")
            out["chars"].append(len(whole))
        return {"node": batch.column(0), **out}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, turns, loss, counts = None, sha256(), sha256(), [0, 0, 0]

        def done() -> tuple:
            return now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            rows = []
            for conv, role, text, trained, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != now:
                    if counts[0]:
                        rows.append(done())
                    now, turns, loss, counts = conv, sha256(), sha256(), [0, 0, 0]
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + chars]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))
        if counts[0]:
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(names, done())})

    texts = map_batches(tree.select("node", "ids", "loss_start", "loss_tokens"), decode,
                        "node binary, role string, text string, loss string, chars long")
    return (members.join(texts, "node").repartition("conv_id").sortWithinPartitions("conv_id", "depth")
            .select("conv_id", "role", "text", "loss", "chars")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
                                " formatted_chars long"))
