"""Phrase mining and hard negatives on small tables, against SQL and plain loops."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm import hard_negatives as hn
from meterline.llm import phrases


@pytest.fixture(scope="module")
def texts():
    """Made-up documents of few words, so that phrases repeat, with odd ones among them."""
    rng = random.Random(3)
    words = ["the", "of", "Ship", "ship", "to", "sea", "new", "york", "a\x01b", "über", "É", "x\xa0y"]
    weights = [30, 20, 5, 5, 9, 4, 6, 6, 1, 2, 1, 1]
    rows = [(rng.choice(["en", "en", "en", "de", None]),
             "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "; "]) for w in rng.choices(words, weights, k=60)))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " .,; "), ("und", "one"), ("en", "of the sea. " * 20_000), ("en", "of the sea " * 200), *[("de", "new york to sea")] * 500]
    return rows


def test_phrases_equal_sql_whatever_the_ranges(spark, texts):
    docs = spark.createDataFrame([(t, lang, "made up", 1) for lang, t in texts], "text string, lang string, phrase string, words int")
    found = [tuple(r) for r in phrases.collocations(spark, docs).collect()]
    split = [tuple(r) for r in phrases.collocations(spark, docs, range_bytes=20_000).collect()]
    with duckdb.connect() as db:
        db.register("documents", pa.table({"lang": [r[0] for r in texts], "text": [r[1] for r in texts]}))
        expected = db.sql(phrases.PHRASES_SQL).fetchall()
    assert len(expected) > 50 and sorted(found) == sorted(expected) == sorted(split)


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(spark, docs).count() == 0
    assert phrases.collocations(spark, spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0


def test_quicksort_counts_every_frequent_run():
    rng = np.random.default_rng(5)
    windows = [rng.integers(1, 5, rng.integers(1, 5)).tolist() for _ in range(400)]
    weights = rng.integers(1, 4, 400)
    words = np.array([w for window in windows for w in [*window, 0]])
    starts = np.append(0, np.flatnonzero(words == 0)[:-1] + 1)
    expected = Counter()
    for window, weight in zip(windows, weights.tolist(), strict=True):
        expected.update({tuple(window[:n]): weight for n in range(1, len(window) + 1)})
    found = {tuple(words[s:s + n].tolist()): c for s, n, c in phrases.frequent_runs(words, starts, weights, 20)}
    assert found == {p: c for p, c in expected.items() if c >= 20}


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 90), (131, 67, 200)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(0)
    a, b = rng.integers(-300, 300, shape[:2]), rng.integers(-300, 300, shape[1:])
    assert (hn.multiply(a, b) == a @ b).all()
    large = a * 10**13                                     # beyond what floating point holds exactly
    assert (hn.multiply(large, b) == large @ b).all()


def expected_negatives(rows, positives=5, negatives=5):
    """Every anchor against every row, in plain Python."""
    valid = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for at, (anchor, label, v) in enumerate(valid):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for n, (i, other, w) in enumerate(valid) if n != at)
        for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -ps <= 100 * -s[0] <= 100 * -ps][:negatives]
            out += [(anchor, p, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [1000, 17])
def test_hard_negatives_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), np.round(rng.normal(0.3, 0.3, 6), 1).tolist()) for i in range(150)]
    rows += [(20, 1, [0.5] * 6), (20, 1, [0.5] * 6), (30, 2, [0.1, 0.2]), (200, 0, []), (210, None, [1.0] * 6), (220, 1, None),
             (None, 1, [1.0] * 6), (230, 1, [1.0, None]), (240, 1, [float("nan")]), (250, 1, [float("inf")])]
    table = spark.createDataFrame([(*r, 0, "made up") for r in rows], "id long, label int, vector array<double>, key int, score string")
    found = hn.hard_negatives(spark, table, F.col("id") % 10 == 0, block_rows=block_rows).collect()
    assert len(found) > 50 and sorted(tuple(r) for r in found) == expected_negatives(rows)


def test_hard_negatives_of_nothing_and_too_much(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert hn.hard_negatives(spark, none, F.col("id") % 10 == 0).count() == 0
    huge = spark.createDataFrame([(0, 1, [1e30]), (1, 1, [1.0])], "id long, label int, vector array<double>")
    with pytest.raises(ValueError, match="overflow"):
        hn.hard_negatives(spark, huge, F.col("id") % 10 == 0)
