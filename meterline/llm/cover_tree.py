"""Embedding near-duplicates by cover trees: every pair of vectors from a cosine on, and no others.

Vectors of equal label and length are compared as points of the unit sphere, where a cosine is a distance.

* Equal vectors become one point with a weight.
* Where a label has many points, some of them serve as centres.  Each point joins the cell of its nearest
  centre, and two cells meet only if their covering radii leave room for a near pair.
* Cells are dealt into blocks of bounded size.  For each two blocks that meet, a task builds two cover
  trees, whose levels halve the radius, and walks down both at once.  A pair of nodes goes no further once
  their centres lie further apart than both radii and the threshold together.

Tasks return one row per point: how many vectors it is linked to, and the smallest point it reaches there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import components, smallest_labels
from meterline.llm.staging import staged, whole_groups

#: Points of a cell, on average, and of a block, at most on average.
CELL_POINTS = 4096
#: Centres of all labels together, at most: a bound on what tasks are sent (2 MB for 64 dimensions).
CENTRES = 4096
#: A tree node with this few points is not split further.
LEAF_POINTS = 32
SLACK = 1e-9


def _unit(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)           # keeps the squares of extreme values finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


class Node:
    """Points around a centre; children have half the radius, leaves hold their points."""

    def __init__(self, points: np.ndarray, at: np.ndarray, centre: int, radius: float):
        self.centre, self.children, self.at = centre, [], at
        distance = _distances(points[[centre]], points[at])[0]
        self.cover = float(distance.max()) + SLACK
        while len(at) > LEAF_POINTS and radius > self.cover:
            radius /= 2
        if len(at) <= LEAF_POINTS or self.cover < 1e-6:
            return
        left = at
        while len(left):
            near = _distances(points[left[:1]], points[left])[0] <= radius
            near[0] = True
            self.children.append(Node(points, left[near], int(left[0]), radius / 2))
            left = left[~near]
        self.centres = np.array([c.centre for c in self.children])
        self.covers = np.array([c.cover for c in self.children])


def near_pairs(x: np.ndarray, y: np.ndarray | None, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs between unit vectors ``x`` and ``y``, or within ``x``, from ``cosine`` on."""
    apart = math.sqrt(max(2 - 2 * cosine, 0)) + SLACK
    one = Node(x, np.arange(len(x)), 0, 2.0)
    other = one if y is None else Node(y, np.arange(len(y)), 0, 2.0)
    y, within = (x, True) if y is None else (y, False)
    stack = [(one, other)]
    while stack:
        a, b = stack.pop()
        if not a.children and not b.children:
            i, j = np.nonzero(x[a.at] @ y[b.at].T >= cosine)
            i, j = a.at[i], b.at[j]
            once = i < j if within and a is b else slice(None)
            yield i[once], j[once]
            continue
        # a leaf stands for itself beside the other node's children
        ac, ar = (a.centres, a.covers) if a.children else (np.array([a.centre]), np.array([a.cover]))
        bc, br = (b.centres, b.covers) if b.children else (np.array([b.centre]), np.array([b.cover]))
        for first in range(0, len(ac), 1024):
            rows = slice(first, first + 1024)
            i, j = np.nonzero(_distances(x[ac[rows]], y[bc]) <= apart + ar[rows, None] + br[None, :])
            i = i + first
            if within and a is b:
                i, j = i[i <= j], j[i <= j]
            stack += [(a.children[p] if a.children else a, b.children[q] if b.children else b)
                      for p, q in zip(i.tolist(), j.tolist(), strict=True)]


def _centres(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Groups with over ``CELL_POINTS`` points: the group and unit vector of each centre."""
    large = points.groupBy("group").count().where(F.col("count") > CELL_POINTS)
    chosen = points.join(large, "group").where(
        F.pmod(F.xxhash64("point"), F.lit(CELL_POINTS)) == 0).select("group", "vector")
    rows = chosen.orderBy(F.xxhash64("vector")).limit(CENTRES).toArrow()
    if not rows.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, 1))
    width = max(len(v) for v in rows.column("vector").to_pylist())
    units = np.zeros((rows.num_rows, width))
    for i, v in enumerate(rows.column("vector")):
        units[i, :len(v)] = _unit(pa.array([v.as_py()]))[0]
    return rows.column("group").to_numpy(), units


def _in_cells(points: DataFrame, groups: np.ndarray, centres: np.ndarray) -> DataFrame:
    sent = points.sparkSession.sparkContext.broadcast((groups, centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, centres = sent.value
        for batch in batches:
            cell, distance = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            of = batch.column(0).to_numpy()
            for group in np.intersect1d(of, groups):
                at, own = np.flatnonzero(of == group), np.flatnonzero(groups == group)
                x = _unit(batch.column(3).take(pa.array(at)))
                d = _distances(x, centres[own][:, :x.shape[1]])
                cell[at], distance[at] = own[d.argmin(axis=1)], d.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)],
                                             names=[*batch.schema.names, "cell", "distance"])

    return points.mapInArrow(run, "group long, point long, weight long, vector array<float>, cell long, distance double")


def _meetings(cells: DataFrame, centres: np.ndarray, groups: np.ndarray, cosine: float) -> list[tuple]:
    """(cell, its blocks, other cell, its blocks) for cells of one group that may hold a near pair."""
    known = {r["cell"]: (r["n"], r["cover"]) for r in cells.where("cell >= 0").groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("distance").alias("cover")).collect()}
    apart, found = math.sqrt(max(2 - 2 * cosine, 0)) + SLACK, []
    ids = np.array(sorted(known), np.int64)
    blocks = {c: -(-known[c][0] // CELL_POINTS) for c in known}
    cover = np.array([known[c][1] for c in ids.tolist()])
    for i, c in enumerate(ids.tolist()):
        others = np.flatnonzero((groups[ids] == groups[c]) & (np.arange(len(ids)) >= i))
        d = _distances(centres[[c]], centres[ids[others]])[0]
        found += [(c, blocks[c], int(o), blocks[int(o)]) for o in ids[others[d <= apart + cover[i] + cover[others]]]]
    return found


def _point_links(points: DataFrame, cosine: float) -> DataFrame:
    """(point, links, other): per task that a point takes part in, its linked weight and smallest neighbour."""
    spark = points.sparkSession
    groups, centres = _centres(points)
    cells = staged(spark, _in_cells(points, groups, centres), "cells")
    meetings = spark.createDataFrame(_meetings(cells, centres, groups, cosine) or [(-2, 1, -2, 1)],
                                     "a long, a_blocks long, b long, b_blocks long")
    block = F.pmod(F.xxhash64("point"), F.col("own_blocks"))
    # each meeting of two cells is one task for every two of their blocks
    sides = (meetings.select(F.col("a").alias("cell"), "a", "b", F.lit(0).alias("side"), F.col("a_blocks").alias("own_blocks"),
                             F.col("b_blocks").alias("other_blocks"))
             .union(meetings.where("a <> b").select("b", "a", "b", F.lit(1), "b_blocks", "a_blocks")))
    split = (cells.join(sides, "cell").withColumn("block", block)
             .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1))))
    own, partner = F.col("block"), F.col("partner")
    same = F.col("a") == F.col("b")
    keyed = split.select(
        "a", "b", F.when(same, F.least(own, partner)).when(F.col("side") == 0, own).otherwise(partner).alias("i"),
        F.when(same, F.greatest(own, partner)).when(F.col("side") == 0, partner).otherwise(own).alias("j"),
        F.when(same, (own > partner).cast("int")).otherwise(F.col("side")).alias("side"), "point", "weight", "vector")
    small = cells.where("cell < 0").select(
        F.col("group").alias("a"), F.lit(-1).cast("long").alias("b"), F.lit(0).cast("long").alias("i"),
        F.lit(0).cast("long").alias("j"), F.lit(0).alias("side"), "point", "weight", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["a", "b", "i", "j"], 1):
            keys = np.column_stack([table.column(c).to_numpy() for c in ("a", "b", "i", "j")])
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for lo, hi in zip(bounds, bounds[1:]):
                rows = table.slice(lo, hi - lo)
                point, weight, side = (rows.column(c).to_numpy() for c in ("point", "weight", "side"))
                first = int((side == 0).sum())
                apart = (keys[lo, 0] != keys[lo, 1] and keys[lo, 1] >= 0) or keys[lo, 2] != keys[lo, 3]
                if len(point) < 2 or apart and first in (0, len(point)):
                    continue
                x = _unit(rows.column("vector"))
                links, labels = np.zeros(len(x), np.int64), np.arange(len(x))
                for i, j in near_pairs(x[:first], x[first:], cosine) if apart else near_pairs(x, None, cosine):
                    j = j + first if apart else j
                    np.add.at(links, i, weight[j])
                    np.add.at(links, j, weight[i])
                    labels = smallest_labels(labels, i, j)
                at = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"point": point[at], "links": links[at], "other": point[labels[at]]})

    return (keyed.union(small).repartition("a", "b", "i", "j").sortWithinPartitions("a", "b", "i", "j", "side")
            .mapInArrow(compare, "point long, links long, other long"))


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    ``n_links`` counts the other vectors of the same label with at least this ``cosine``, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the vector with that id.  Vectors that are null, empty or
    zero, or hold null or non-finite numbers, and those without a label are linked with nothing.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding"),
                          F.col("label").cast("long").alias("label"))
    equal = staged(spark, rows.where(valid).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("weight")), "points")
    points = equal.select(F.xxhash64("label", F.size("embedding")).alias("group"), "point", "weight",
                          F.col("embedding").alias("vector"))
    links = staged(spark, _point_links(points, cosine), "point_links")
    joined = components(spark, links.select("point", "other"))
    found = (equal.join(links.groupBy("point").agg(F.sum("links").alias("links")), "point", "left")
             .join(joined, F.col("point") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "point").alias("component_id")))
    grouped = rows.where(valid).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~valid).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return grouped.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
