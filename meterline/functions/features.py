"""Derived trip columns as built-in Spark column expressions.

Every function returns a ``Column`` so the whole derivation stays inside one
whole-stage-codegen span: no Python UDF, no shuffle.  Each column depends on
its own row only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours: hour_of_day ranges, both ends included (07:00:00-10:59:59 and
# 17:00:00-20:59:59), weekends included.
RUSH_HOUR_RANGES: tuple[tuple[int, int], ...] = ((7, 10), (17, 20))

# Distance category edges in miles and their labels: below 2 Short, [2, 10)
# Medium, [10, 20) Long, 20 and above Very Long.
CATEGORY_EDGES: tuple[float, ...] = (2.0, 10.0, 20.0)
CATEGORY_LABELS: tuple[str, ...] = ("Short", "Medium", "Long", "Very Long")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column) -> Column:
    """Round half away from zero to 2 places from the double's shortest decimal form.

    Spark's ``round`` on a double goes through ``BigDecimal(Double.toString)``,
    so 1.005 rounds to 1.01 (not 1.0 as a binary-exact rounding would give).
    """
    return F.round(x, 2)


def trip_duration(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minutes between pickup and dropoff from whole epoch seconds, 2 places."""
    secs = F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))
    return round2(secs / F.lit(60.0))


def avg_speed(distance: str | Column, duration: str | Column) -> Column:
    """Miles per hour from the already rounded duration; null unless duration > 0."""
    d = _col(duration)
    return F.when(d > 0, round2(_col(distance) / (d / F.lit(60.0))))


def tip_percentage(tip: str | Column, fare: str | Column) -> Column:
    """Tip as a percentage of the fare, 2 places; null unless fare > 0."""
    f = _col(fare)
    return F.when(f > 0, round2(_col(tip) / f * F.lit(100.0)))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(_col(ts)).cast("int")


def is_rush_hour(hour: str | Column,
                 ranges: Sequence[tuple[int, int]] = RUSH_HOUR_RANGES) -> Column:
    h = _col(hour)
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | h.between(lo, hi)
    # A null hour cannot occur on a valid row; keep null-in, null-out anyway.
    return F.when(h.isNotNull(), cond)


def bucket_label(x: str | Column, edges: Sequence[float] = CATEGORY_EDGES,
                 labels: Sequence[str] = CATEGORY_LABELS) -> Column:
    """Label of the half-open bucket [edge_i, edge_i+1) that holds x; null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    v = _col(x)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def trip_category(distance: str | Column) -> Column:
    return bucket_label(distance, CATEGORY_EDGES, CATEGORY_LABELS)
