"""Connected components of a link table, as joins and aggregates that need no node in memory.

Each pass hangs the neighbours of every node on its smallest neighbour, first the larger ones and then
the smaller ones (the "large star, small star" method of Kiveris et al., 2014), until the links no
longer change and every component is a star around its smallest node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.staging import staged


def smallest_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each a smaller or equal row number) after joining rows ``a`` to rows ``b``."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        low, high = np.minimum(la, lb), np.maximum(la, lb)
        np.minimum.at(labels, high, low)
        while (labels != (up := labels[labels])).any():
            labels = up
    return labels


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One half pass over links (node, other): hang others on the smallest of node and others."""
    if larger:
        links = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = (links.groupBy("node").agg(F.min("other").alias("low"))
             .select("node", F.least("node", "low").alias("low")))
    joined = links.join(least, "node")
    if larger:
        return joined.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    moved = joined.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.union(least.select("node", F.col("low").alias("other"))).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node that ``links`` (two long columns) names.

    ``component`` is the smallest node reachable.  Links of a node to itself and nulls are ignored;
    no links give an empty result.
    """
    a, b = links.columns
    now = (links.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    now = staged(spark, now, "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = staged(spark, _star(_star(now, True), False), "links")
    return (now.select("node", F.col("other").alias("component"))
            .union(now.select("other", "other")).distinct())
