"""Declarative trip quality rules.

A rule is a name plus a boolean ``Column`` that is true when a row *fails* it.
Every failure expression is built so it is never null, so ``valid`` is simply
"no rule fails" and the same list drives the clean filter, the quarantine
reasons and the per-rule counts.  All expressions are built-in predicates, so
Catalyst can push the null/range tests of a plain filter into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Measures that must be null or strictly positive.
POSITIVE_COLUMNS: tuple[str, ...] = ("trip_distance", "total_amount")
# Measures that must be null or zero and above.
NON_NEGATIVE_COLUMNS: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "improvement_surcharge", "tip_amount", "tolls_amount",
)
# Passenger count must be null or within (0, 6].
PASSENGER_RANGE: tuple[int, int] = (1, 6)

# Order in which failed rules are listed for a rejected row.
RULE_ORDER: tuple[str, ...] = (
    "pickup_null", "dropoff_null", "pickup_not_before_dropoff", "trip_distance",
    "fare_amount", "passenger_count", "extra", "mta_tax", "improvement_surcharge",
    "tip_amount", "tolls_amount", "total_amount",
)


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column


def _present_and(c: str, ok: Column) -> Column:
    """Fails only for a non-null value outside the allowed range."""
    return F.col(c).isNotNull() & ~ok


def times_rules(pickup: str = PICKUP, dropoff: str = DROPOFF) -> list[Rule]:
    p, d = F.col(pickup), F.col(dropoff)
    return [
        Rule("pickup_null", p.isNull()),
        Rule("dropoff_null", d.isNull()),
        Rule("pickup_not_before_dropoff", p.isNotNull() & d.isNotNull() & ~(p < d)),
    ]


def positive_rule(c: str) -> Rule:
    return Rule(c, _present_and(c, F.col(c) > 0))


def non_negative_rule(c: str) -> Rule:
    return Rule(c, _present_and(c, F.col(c) >= 0))


def range_rule(c: str, lo: int, hi: int) -> Rule:
    return Rule(c, _present_and(c, F.col(c).between(lo, hi)))


def trip_rules() -> list[Rule]:
    """The trip cleaning rules, in reason order."""
    by_name = {r.name: r for r in times_rules()}
    for c in POSITIVE_COLUMNS:
        by_name[c] = positive_rule(c)
    for c in NON_NEGATIVE_COLUMNS:
        by_name[c] = non_negative_rule(c)
    by_name["passenger_count"] = range_rule("passenger_count", *PASSENGER_RANGE)
    return [by_name[n] for n in RULE_ORDER]


def any_fails(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.fails
    return out


def is_valid(rules: Sequence[Rule] | None = None) -> Column:
    """True when the row passes every rule (never null)."""
    return ~any_fails(trip_rules() if rules is None else rules)


def failed_rule_names(rules: Sequence[Rule] | None = None) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    rules = trip_rules() if rules is None else rules
    tagged = F.array(*[F.when(r.fails, F.lit(r.name)) for r in rules])
    return F.filter(tagged, lambda x: x.isNotNull())
