"""Phrase mining: word groups that stand together more often than their parts explain.

A window is a word and up to three that follow it in the same piece of a text.  In sorted order all windows that
start with a phrase stand side by side, so the size of that run is the phrase's count.

1. Runs of documents are cut into windows.  A task sorts its own, so that a repeated window travels once, with a
   count.
2. Windows go to tasks by ranges of their leading words, as many words as it takes: the ranges come from a sample of
   the corpus and only decide which task does the work.  A common word or word pair thus spreads over many tasks.
3. Each task runs a multikey quicksort over pointers to its windows: a part is split in three by one word, and the
   part of equal words, whose size is a phrase's count, is split again by the next word.  Parts with fewer windows than
   a phrase needs are abandoned.
4. A phrase at the end of a range may go on in the next one.  Tasks report those whatever their size, and their counts
   are added up before the threshold applies.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.staging import staged

LONGEST = 4
#: Bytes of text whose windows a task sorts at once, and bytes of text for each range of windows.
RANGE_BYTES = 12_000_000
#: Text sampled for each range, and the step between the windows taken from it.
SAMPLE_BYTES, SAMPLE_STEP = 40_000, 200

_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_ZSTD = "zstd"

#: The same result in DuckDB SQL over a ``documents`` table, with every phrase counted (a list of 2,000 a language).
PHRASES_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
words AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda x: x <> '') AS w FROM pieces),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
grams AS (SELECT lang, w, i, unnest([1, 2, 3, 4]) AS k FROM starts),
counts AS (SELECT lang, k, array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*) AS f
           FROM grams WHERE i + k - 1 <= len(w) GROUP BY ALL),
totals AS (SELECT lang, sum(f) AS n FROM counts WHERE k = 1 GROUP BY lang),
candidates AS (SELECT lang, k, phrase, f AS a, string_split(phrase, ' ') AS w FROM counts WHERE k > 1 AND f >= 30),
cuts AS (SELECT *, unnest(range(1, k)) AS cut FROM candidates),
scored AS (
  SELECT c.lang, c.phrase, c.k, c.a, c.cut, x.f AS l, y.f AS r, (2000000::HUGEINT * c.a) // (x.f + y.f) AS score
  FROM cuts c JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[:c.cut], ' ')
              JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[c.cut + 1:], ' ')),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
kept AS (
  SELECT * FROM lowest s WHERE NOT EXISTS (
    SELECT 1 FROM candidates c WHERE c.lang = s.lang AND c.k > s.k AND 100 * c.a >= 80 * s.a
    AND contains(' ' || c.phrase || ' ', ' ' || s.phrase || ' ')))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
       phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""


class _Numbers(dict):
    """Word -> a number of its own; the mark between pieces is 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def piece_words(texts: list[bytes]) -> list[bytes]:
    """The lower-cased words of UTF-8 texts, with ``.`` wherever a piece ends."""
    return b".".join(texts).lower().translate(_ENDS).replace(b".", b" . ").split()


class SortedWindows:
    """The distinct windows of some texts in the order of their words, with counts."""

    def __init__(self, texts: list[bytes]):
        numbers = _Numbers()
        found = numbers.of(piece_words(texts))
        del numbers[b"."]
        self.names = [b"", *sorted(numbers)]                # no word: a window that ends with its piece
        rank = np.zeros(len(self.names), np.int64)
        rank[[numbers[w] for w in self.names[1:]]] = np.arange(1, len(self.names))
        ids = np.concatenate((rank[found], np.zeros(LONGEST, np.int64)))
        first = np.flatnonzero(ids)
        columns = [ids[first]]
        for i in range(1, LONGEST):
            columns.append(np.where(columns[-1] > 0, ids[first + i], 0))
        high, low = columns[0] << 32 | columns[1], columns[2] << 32 | columns[3]
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        at = np.flatnonzero(new)
        self.counts = np.diff(np.append(at, len(high)))
        self.columns = [c[order[at]] for c in columns]

    def __len__(self) -> int:
        return len(self.counts)

    def window(self, i: int) -> tuple[bytes, ...]:
        return tuple(self.names[c[i]] for c in self.columns)

    def joined(self, first: int, last: int) -> bytes:
        """Windows ``first`` to ``last`` as text, each closed by a ``.``."""
        names = pa.array([None, *self.names[1:]], pa.binary())
        words = [names.take(pa.array(c[first:last])) for c in self.columns]
        texts = pc.binary_join_element_wise(*words, b". ", b" ", null_handling="skip")
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
        return texts.buffers()[2][int(offsets[0]):int(offsets[-1])].to_pybytes()


def frequent_runs(words: np.ndarray, starts: np.ndarray, weights: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Multikey quicksort of the windows at ``starts``: (start of one window, words, count) of each frequent phrase.

    ``words`` holds numbers, with 0 after each window; a window counts ``weights`` times.
    """
    found = []
    todo = [(starts, weights, 0)] if weights.sum() >= least else []
    while todo:
        part, weight, depth = todo.pop()
        word = words[part + depth]
        pivot = word[len(word) // 2]
        same = word == pivot
        if pivot:
            count = int(weight[same].sum())
            if count >= least:
                inside = part[same]
                found.append((int(inside[0]), depth + 1, count))
                if depth + 1 < LONGEST:
                    todo.append((inside, weight[same], depth + 1))
        for side in (word < pivot, word > pivot):
            rest = weight[side]
            if rest.sum() >= least:
                todo.append((part[side], rest, depth))
    return found


def _language_texts(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, about ``chunk`` bytes at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = text.as_py()
            held[lang].append(data)
            size += len(data)
            if size >= chunk:
                yield held
                held, size = defaultdict(list), 0
    if held:
        yield held


def _range_ends(texts: DataFrame, total: int, range_bytes: int) -> list[tuple]:
    """The first window of each range but the lowest, from a sample of the texts."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _language_texts(batches, range_bytes):
            for lang, some in held.items():
                found = SortedWindows(some)
                at = np.unique(np.searchsorted(np.cumsum(found.counts), np.arange(1, found.counts.sum() + 1, SAMPLE_STEP)))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(at), pa.string()),
                    "words": pa.array([found.window(i) for i in at.tolist()], pa.list_(pa.binary()))})

    ranges = -(-total // range_bytes)
    share = min(1.0, ranges * SAMPLE_BYTES / total)
    rows = texts.sample(share, seed=1).mapInArrow(sampled, "lang string, words array<binary>").collect()
    windows = sorted((r.lang, *map(bytes, r.words)) for r in rows)
    return sorted({windows[len(windows) * i // ranges] for i in range(1, ranges)}) if windows else []


def phrase_counts(docs: DataFrame, least: int, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(lang, words, phrase, f): how often each phrase of up to four words occurs, if ``least`` times or more.

    One row per language with 0 words and an empty phrase holds the number of all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ends = _range_ends(texts, total, range_bytes) if total > range_bytes else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _language_texts(batches, range_bytes):
            for lang, some in held.items():
                found = SortedWindows(some)
                if not len(found):
                    continue
                low = bisect_right(ends, (lang, *found.window(0)))
                high = bisect_right(ends, (lang, *found.window(len(found) - 1)))
                cuts = [0, *(bisect_left(range(len(found)), ends[i][1:], key=found.window) for i in range(low, high)),
                        len(found)]
                for part, first, last in zip(range(low, high + 1), cuts, cuts[1:]):
                    if first < last:
                        text = found.joined(first, last)
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array([part], pa.int32()), "lang": [lang], "size": pa.array([len(text)], pa.int64()),
                            "windows": [pa.compress(text, _ZSTD, asbytes=True)],
                            "counts": [found.counts[first:last].astype("<u4").tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (_Numbers(), [], []))
        for batch in batches:
            for part, lang, size, windows, counts in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                numbers, words, weights = groups[part, lang]
                words.append(numbers.of(pa.decompress(windows, size, _ZSTD, asbytes=True).split()))
                weights.append(np.frombuffer(counts, "<u4"))
        while groups:
            (part, lang), (numbers, words, weights) = groups.popitem()
            yield _counted(lang, numbers, np.concatenate(words), np.concatenate(weights).astype(np.int64),
                           [e[1:] for e in ends[max(part - 1, 0):part + 1] if e[0] == lang], least)

    found = (texts.mapInArrow(cut, "part int, lang string, size long, windows binary, counts binary")
             .repartitionById(len(ends) + 1, "part").mapInArrow(count, "lang string, words int, phrase string, f long"))
    return found.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("words") == 0))


def _counted(lang: str, numbers: _Numbers, words: np.ndarray, weights: np.ndarray, ends: list[tuple],
             least: int) -> pa.RecordBatch:
    """Counts within one range: its frequent phrases, and those that may go on beyond ``ends``."""
    starts = np.append(0, np.flatnonzero(words == 0)[:-1] + 1)
    names = list(numbers)
    rows = {(): int(weights.sum())}
    for end in ends:
        inside = np.ones(len(starts), bool)
        for depth, word in enumerate(end[:LONGEST - 1]):
            if not word or word not in numbers:
                break
            inside[inside] = words[starts[inside] + depth] == numbers[word]
            rows[end[:depth + 1]] = int(weights[inside].sum())
    for start, size, count in frequent_runs(words, starts, weights, least):
        rows[tuple(names[w] for w in words[start:start + size])] = count
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(rows), pa.string()), "words": pa.array(map(len, rows), pa.int32()),
        "phrase": pa.array([b" ".join(p).decode() for p in rows], pa.string()), "f": pa.array(rows.values(), pa.int64())})


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, contained: int = 80, top: int = 2000,
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The ``top`` phrases of two to four words in each language.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); other columns don't matter, and repeated rows
    count each time.  ``a`` is the phrase's count and ``n`` the number of words in the language.  Every cut of a phrase
    gives a score, 2,000,000 a / (l + r) rounded down, from the counts ``l`` and ``r`` of its two parts; the lowest one
    stands, of equal ones that of the shortest first part.  A phrase goes if a longer one that holds it has at least
    ``contained`` per cent of its count.  Equal scores rank by ``a``, then by phrase.  No text gives no rows.
    """
    counts = staged(spark, phrase_counts(docs, least, range_bytes), "phrase_counts")
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("f").alias("a"))

    def part(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")

    parts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("cut"), part(1, k).alias("first"), part(k + 1, F.col("words") - k).alias("rest")))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)").alias("score")
    scored = (phrases.select("lang", "phrase", "a", F.inline(parts)).join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("low"))
              .select("lang", "phrase", "a", "low.*"))
    within = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: part(at, size))))
    longer = (phrases.where("words > 2").select("lang", "a", F.explode(within).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
