"""Secret scanning with built-in functions only: known credential forms, and strings too random for text.

Known forms are found by pattern: assigned passwords and tokens, access key ids, long hexadecimal runs.
Any other unbroken string of 20 or more key characters is put to three tests.  Each asks how far the
string departs from what ordinary words, names and paths of its length would show:

* chi-squared uniformity over the alphabet of its inferred encoding (ordinary text repeats its letters);
* the number of runs of lower case, upper case and digits (ordinary text changes class rarely);
* the serial correlation of neighbouring classes (ordinary text keeps to one part of the alphabet).

Signs are left out of the last two, since paths and names are joined by them.

The combined p-values of all strings in the corpus are then cut by the Benjamini-Hochberg rule, apart for
each doubling of length, so that at most ``false_discovery`` of the strings reported for a length are
expected to be ordinary text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.staging import staged

#: Kind, pattern, and the group and its least length that make a match count; kinds sort in this order.
KNOWN_FORMS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in KNOWN_FORMS] + [RANDOM]
KEY_STRING = r"[A-Za-z0-9+/_=-]{20,}+"
#: Encodings tried in turn: pattern of the whole string, and the size of its alphabet.
ENCODINGS = [
    (r"^[0-9]+$", 10), (r"^([0-9a-f]+|[0-9A-F]+)$", 16), (r"^([a-z]+|[A-Z]+)$", 26), (r"^[A-Z2-7]+=*$", 32),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 36), (r"^[A-Za-z]+$", 52), (r"^[A-Za-z0-9]+$", 62),
]
#: Ordinary text: chance that two of its letters are equal, class changes a character, serial correlation.
TEXT_COINCIDENCE, TEXT_CHANGES, TEXT_CORRELATION = 0.066, 0.12, 0.4
MASK = "[SECRET]"


def _spans(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters, with code-point positions.

    The text between matches and the matches themselves alternate, so their lengths add up to positions.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(hits.alias("hit"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("key"),
                         F.slice(F.split(text, pattern, -1), 1, F.size(hits)).alias("gap"))
    rank = KINDS.index(kind)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,hit:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["2"])
        end = start + F.char_length(part["0"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["0"].alias("hit"))
        return F.struct(end.alias("at"), F.when(F.char_length(part["1"]) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    named = F.transform(parts, lambda p: F.struct(p["hit"].alias("0"), p["key"].alias("1"), p["gap"].alias("2")))
    found = F.aggregate(named, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _normal_cdf(z: Column) -> Column:
    """Chance of a standard normal value below ``z``: a logistic fit, and the usual tail series below -3."""
    tail = F.exp(-z * z / 2) / (-z * math.sqrt(2 * math.pi)) * (1 - 1 / (z * z))
    return F.when(z < -3, tail).otherwise(1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z))))


def _char_class(c: Column) -> Column:
    return F.when(c.between("a", "z"), 3.0).when(c.between("A", "Z"), 2.0).otherwise(1.0)


def _tested(span: Column) -> Column:
    """``span`` with its length class and how rare it would be as text, as -10 log10 of the p-value."""
    text = span["hit"]
    n = F.char_length(text).cast("double")
    alphabet = F.lit(64)
    for pattern, letters in reversed(ENCODINGS):
        alphabet = F.when(text.rlike(pattern), letters).otherwise(alphabet)
    chars = F.split(text, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                          lambda s, c: s + F.pow(n - F.char_length(F.replace(text, c, F.lit(""))), F.lit(2.0)))
    excess = n * F.greatest(alphabet * TEXT_COINCIDENCE - 1, F.lit(0.5))
    uniform = ((alphabet * squares / n - n) - (alphabet - 1 + excess)) / F.sqrt(2 * (alphabet - 1) + 4 * excess)

    classes = F.transform(F.split(F.regexp_replace(text, "[^A-Za-z0-9]", ""), ""), _char_class)
    pairs = F.arrays_zip(F.slice(classes, 1, F.size(classes) - 1).alias("a"), F.slice(classes, 2, F.size(classes)).alias("b"))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("changes", "ab", "a", "aa")])
    sums = F.aggregate(pairs, zero, lambda s, p: F.struct(
        (s["changes"] + F.when(p["a"] != p["b"], 1.0).otherwise(0.0)).alias("changes"), (s["ab"] + p["a"] * p["b"]).alias("ab"),
        (s["a"] + p["a"]).alias("a"), (s["aa"] + p["a"] * p["a"]).alias("aa")))
    m = F.greatest(F.size(classes) - 1, F.lit(1))

    def combined(s: Column) -> Column:
        mean = s["a"] / m
        spread = s["aa"] / m - mean * mean
        runs = (TEXT_CHANGES * n - s["changes"]) / F.sqrt(TEXT_CHANGES * n)
        serial = ((s["ab"] / m - mean * mean) / spread - TEXT_CORRELATION) * F.sqrt(n)
        return F.when(spread > 1e-9, (uniform + runs + serial) / math.sqrt(3)).otherwise(uniform)

    p = _normal_cdf(F.element_at(F.transform(F.array(sums), combined), 1))
    rarity = F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(3000)).cast("int")
    return F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"),
                    F.floor(F.log2(n)).cast("int").alias("length_class"), rarity.alias("rarity"))


def _least_rarity(found: DataFrame, false_discovery: float) -> dict[int, int]:
    """Per length class, the rarity from which strings are reported (a bounded table: classes by rarities)."""
    counts = (found.select(F.explode("_secret_scan.tested").alias("t")).groupBy("t.length_class", "t.rarity")
              .agg(F.count(F.lit(1)).alias("n")))
    own = Window.partitionBy("length_class")
    ranked = counts.withColumn("rank", F.sum("n").over(own.orderBy(F.desc("rarity")))).withColumn("all", F.sum("n").over(own))
    admitted = ranked.where(F.pow(F.lit(10.0), -F.col("rarity") / 10) * F.col("all") / F.col("rank") <= false_discovery)
    return {r[0]: r[1] for r in admitted.groupBy("length_class").agg(F.min("rarity")).collect()}


def scan_secrets(spark: SparkSession, docs: DataFrame, keep: list[str] | None = None,
                 false_discovery: float = 0.01) -> DataFrame:
    """Add ``secrets`` to the columns ``keep`` (all by default) of ``docs``, which has a ``text`` column.

    ``secrets`` lists (start, rank, end) by start and kind: code-point positions, end exclusive, and the
    kind's place in ``KINDS``.  Random strings that overlap a known form are left out.  A null or empty text has an
    empty list; a ``secrets`` column of the input is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(*[_spans(text, p, g, least, kind) for kind, p, g, least in KNOWN_FORMS])
    columns = [c for c in (keep or docs.columns) if c.lower() != "secrets"]
    found = docs.select(*columns, F.struct(
        F.array_sort(F.transform(known, lambda s: F.struct(s["start"], s["rank"], s["end"]))).alias("known"),
        F.transform(_spans(text, KEY_STRING, 0, 20, RANDOM), _tested).alias("tested")).alias("_secret_scan"))
    found = staged(spark, found, "secret_scan")
    limits = _least_rarity(found, false_discovery)
    known = F.col("_secret_scan.known")

    def reported(t: Column) -> Column:
        rare = F.lit(False)
        for length_class, rarity in limits.items():
            rare = rare | ((t["length_class"] == length_class) & (t["rarity"] >= rarity))
        return rare & ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))

    random = F.transform(F.filter("_secret_scan.tested", reported), lambda t: F.struct(t["start"], t["rank"], t["end"]))
    return found.select(*columns, F.array_sort(F.concat(known, random)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, secrets: Column) -> Column:
    """``text`` with each secret, or run of overlapping ones, replaced by a mask."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(part)))
                        .otherwise(state["parts"]).alias("parts"))

    done = F.aggregate(secrets, start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)
