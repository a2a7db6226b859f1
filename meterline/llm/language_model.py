"""A hierarchical Pitman-Yor bigram model of all training documents, and each document's score under it.

Every word seen before another is the context of a restaurant whose customers are the words that follow it.
Contexts with the same last two letters share a parent restaurant, whose base is the smoothed frequency of
single words.  Customers sit by the Chinese-restaurant process: a new table sends one customer to the parent.
Gibbs sweeps seat the customers again given all other tables, and the predictive probabilities of the last
sweeps are averaged.

Spark moves words and pairs of words packed into arrays, so that each costs a few bytes:

1. Runs of documents become chunks: distinct words with training counts, and the tokens as places in that list.
2. Words go to buckets by hash, which add up the counts and send every chunk its words' totals.
3. Each chunk's distinct pairs go to slices by the ending of the first word and the hash of the second.  A slice
   adds up the pairs' counts over all chunks, so that each pair is counted in one place, and seats the customers.
4. Slices exchange how many tables each restaurant has in all of them, seat their customers again beside those
   tables, and send every chunk its pairs' probabilities.

The numbers of buckets and slices grow with the corpus.  A restaurant may lie in several slices, each holding
some of its dishes, but has one count of customers and one of tables, whatever the size of a slice.
"""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.staging import staged
from meterline.llm.words import WordHashes, mixed

CHUNK_TOKENS = 2_000_000
BUCKET_TOKENS = 8_000_000
SLICE_TOKENS = 1_000_000
ENDINGS = 1024                                             # classes of last two letters
FIRST_SWEEPS, SWEEPS, KEPT_SWEEPS = 3, 5, 3
STRENGTH = 1.0
END = np.uint64(ENDINGS)                                   # the end of a document, also the first word's context
HELD_OUT_OF, SMOOTHING = 10, 0.1
NO_ID = -2 ** 63                                           # stands for a null id inside a chunk
#: Added to an ending to name the tables and the customers of its restaurant; no word has so small a hash.
TABLES_OF, CUSTOMERS_OF = np.uint64(0), np.uint64(2 * ENDINGS)


class _EndingHashes(WordHashes):
    """Word -> hash whose low ten bits stand for the word's last two letters."""

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word)
        from xxhash import xxh64_intdigest
        ending = word.decode("utf-8", "replace")[-2:].strip(".,;:!?").encode()
        value = self[word] = value - value % ENDINGS + xxh64_intdigest(ending) % ENDINGS
        return value


_hashes = _EndingHashes()


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, first all lowest bytes, then the next."""
    import zstandard
    return zstandard.ZstdCompressor(level=1).compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b"")


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    import zstandard
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
                                .reshape(size, -1).T).view(dtype).reshape(-1)


def _ascending(values: np.ndarray) -> bytes:
    """Compressed bytes of an ascending array of places: its steps are small and pack well."""
    return _packed(np.diff(values, prepend=0).astype(np.int32))


def _from_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.int32), dtype=np.int64)


def _by_use(counts: np.ndarray) -> np.ndarray:
    """Places of a chunk's words, the most used first; tokens are stored in this order, as smaller numbers."""
    return np.argsort(-counts, kind="stable")


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct words of a chunk, and the place of each token among them."""
    return _unpacked(row["words"], np.uint64), _by_use(_unpacked(row["counts"], np.int64))[_unpacked(row["places"], np.int32)]


def _chunks(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        chunk, names, tokens, held = TaskContext.get().partitionId() << 32, [], [], 0

        def done() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in tokens], np.int32)
            ids = np.array([NO_ID if i is None else i for i in names], np.int64)
            trained = np.array([i is None or crc32(str(i).encode()) % HELD_OUT_OF != 0 for i in names])
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            counts = np.bincount(places, np.repeat(trained, lengths), len(words)).astype(np.int64)
            rank = np.empty(len(words), np.int32)
            rank[_by_use(counts)] = np.arange(len(words), dtype=np.int32)
            before = np.concatenate(([END], np.concatenate(tokens)[:-1]))
            endings = np.bincount((before % np.uint64(ENDINGS)).astype(np.int64), minlength=ENDINGS)
            return pa.RecordBatch.from_pydict({
                "chunk": [chunk], "n_tokens": [int(lengths.sum())], "endings": [endings], "ids": [_packed(ids)],
                "lengths": [_packed(lengths)], "trained": [_packed(trained)], "places": [_packed(rank[places])],
                "words": [_packed(words)], "counts": [_packed(counts)]})

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = (text.as_py() or b"").lower().split()
                tokens.append(np.append(_hashes.of(words), END))
                names.append(name)
                held += len(tokens[-1])
                if held >= CHUNK_TOKENS:
                    yield done()
                    chunk, names, tokens, held = chunk + 1, [], [], 0
        if names:
            yield done()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "chunk long, n_tokens long, endings array<long>, ids binary, lengths binary, trained binary,"
             " places binary, words binary, counts binary")


def _totals(parts: DataFrame, buckets: int) -> DataFrame:
    """(sender, bucket, totals, distinct, summed): every sender's sorted ``keys`` with their sums over all senders.

    ``parts`` has the columns sender, keys and counts.  ``distinct`` and ``summed`` belong to the bucket and are
    non-zero in one of its rows only.
    """
    edges = [(i << 64) // buckets for i in range(1, buckets)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys, counts = _unpacked(keys, np.uint64), _unpacked(counts, np.int64)
                cuts = np.searchsorted(keys, np.array(edges, np.uint64))
                found = [(i, k, c) for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts), strict=True))
                         if len(k)]
                yield pa.RecordBatch.from_pydict({
                    "bucket": [i for i, _, _ in found], "sender": [sender] * len(found),
                    "keys": [_packed(k) for _, k, _ in found], "counts": [_packed(c) for _, _, c in found]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_key(batches, "bucket"):
            keys = [_unpacked(k, np.uint64) for k in rows["keys"]]
            distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(places, np.concatenate([_unpacked(c, np.int64) for c in rows["counts"]]), len(distinct))
            each = np.split(totals[places].astype(np.int64), np.cumsum([len(k) for k in keys])[:-1])
            rest = [0] * (len(keys) - 1)
            yield pa.RecordBatch.from_pydict({
                "sender": rows["sender"], "bucket": [bucket] * len(keys), "totals": [_packed(t) for t in each],
                "distinct": [int((totals > 0).sum()), *rest], "summed": [int(totals.sum()), *rest]})

    dealt = parts.select("sender", "keys", "counts").mapInArrow(split, "bucket long, sender long, keys binary, counts binary")
    return (dealt.repartition("bucket").sortWithinPartitions("bucket", "sender")
            .mapInArrow(add, "sender long, bucket long, totals binary, distinct long, summed long"))


def _with_totals(senders: DataFrame, key: str, totals: DataFrame) -> DataFrame:
    by_bucket = totals.groupBy(F.col("sender").alias(key)).agg(F.collect_list(F.struct("bucket", "totals")).alias("by_bucket"))
    return senders.join(by_bucket, key)


def _joined(by_bucket: list[dict]) -> np.ndarray:
    """The totals of a sender's keys, in the order of the keys."""
    return np.concatenate([_unpacked(t["totals"], np.int64) for t in sorted(by_bucket, key=lambda t: t["bucket"])])


def _by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, dict[str, list]]]:
    """Runs of rows with an equal key from sorted batches, as lists by column."""
    now, rows = None, {}
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        for i, value in enumerate(columns[key]):
            if value != now or not rows:
                if rows:
                    yield now, rows
                now, rows = value, {name: [] for name in columns}
            for name, column in columns.items():
                rows[name].append(column[i])
    if rows:
        yield now, rows


def tables_opened(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Sample how many tables ``customers`` of one dish take; ``opening`` weighs a new table against the seated.

    The first 32 customers sit down one by one; later ones in rounds that double, as Poisson numbers of tables.
    """
    tables = (customers > 0).astype(np.float64)
    seated, step = 1, 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        new = np.minimum(customers[active] - seated, step)
        weight = opening[active]
        chance = weight / (weight + np.maximum(seated - discount * tables[active], 1e-9))
        tables[active] += random.random(len(active)) < chance if step == 1 else np.minimum(
            random.poisson(chance * new), new)
        seated += step
        step = 1 if seated < 32 else seated
        active = active[customers[active] > seated]
    return tables


def _rare(customers: np.ndarray) -> list[int]:
    """How many dishes have one customer, and how many have two."""
    return [int((customers == n).sum()) for n in (1, 2)]


def _discount(once: int, twice: int) -> float:
    return min(max(once / (once + 2 * twice + 1e-9), 0.1), 0.95)


@dataclass
class Seating:
    """The customers of one slice: distinct pairs of a context and a word, and the tables they sit at."""
    context: np.ndarray                 # of each pair: place of its context in ``contexts``
    dish: np.ndarray                    # of each pair: place of (ending, word) among the parents' dishes
    count: np.ndarray                   # of each pair: customers, zero where only held-out documents have it
    tables: np.ndarray                  # of each pair
    contexts: np.ndarray                # hashes, ascending
    customers: np.ndarray               # of each context, those of other slices included
    ending: np.ndarray                  # of each parents' dish: place of its restaurant in ``endings``
    base: np.ndarray                    # of each parents' dish: probability of its word without context
    tables_above: np.ndarray            # of each parents' dish
    endings: np.ndarray

    def sent(self) -> np.ndarray:
        """Customers of the parents' dishes: one for each table below."""
        return np.bincount(self.dish, self.tables, len(self.base))

    def totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables of each context, and tables and customers of each parent, in this slice."""
        return (np.bincount(self.context, self.tables, len(self.contexts)),
                np.bincount(self.ending, self.tables_above, len(self.endings)),
                np.bincount(self.ending, self.sent(), len(self.endings)))

    def rare(self) -> list[int]:
        """What the discounts of contexts and of parents are estimated from."""
        return _rare(self.count) + _rare(self.sent())

    def sweep(self, elsewhere: tuple[np.ndarray, np.ndarray, np.ndarray], rare: list[int],
              random: np.random.Generator) -> np.ndarray:
        """Seat all customers again beside the tables of other slices; returns each pair's probability."""
        sent, above = self.sent(), self.ending
        d, d_above = _discount(*rare[:2]), _discount(*rare[2:])
        room = STRENGTH + d_above * (elsewhere[1] + self.totals()[1])
        self.tables_above = tables_opened(sent, room[above] * self.base, d_above, random)
        _, tables_above, customers_above = self.totals()
        room = STRENGTH + d_above * (elsewhere[1] + tables_above)
        parent = ((np.maximum(sent - d_above * self.tables_above, 0) + room[above] * self.base)
                  / (STRENGTH + elsewhere[2] + customers_above)[above])[self.dish]
        room = STRENGTH + d * (elsewhere[0] + self.totals()[0])
        self.tables = tables_opened(self.count, room[self.context] * parent, d, random)
        room = STRENGTH + d * (elsewhere[0] + self.totals()[0])
        return ((np.maximum(self.count - d * self.tables, 0) + room[self.context] * parent)
                / (STRENGTH + self.customers)[self.context])

    def restaurants(self) -> tuple[np.ndarray, np.ndarray]:
        """Names under which slices add up ``totals``, ascending, and the order that sorts them."""
        names = np.concatenate((self.contexts, self.endings + TABLES_OF, self.endings + CUSTOMERS_OF))
        order = np.argsort(names)
        return names[order], order


def _slices(endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ending its first slice and the number of slices that its pairs are dealt to."""
    parts = np.maximum(-(-endings // SLICE_TOKENS), 1)
    first, at, held = np.zeros(ENDINGS, np.int64), 0, 0
    for i in np.argsort(endings, kind="stable"):                           # small endings share a slice
        if parts[i] > 1 or held + endings[i] > SLICE_TOKENS:
            at, held = at + 1, 0
        first[i], held = at, held + endings[i]
        if parts[i] > 1:
            at, held = at + int(parts[i]) - 1, SLICE_TOKENS
    return first, parts


def _pairs(words: np.ndarray, places: np.ndarray, slices: tuple) -> tuple[np.ndarray, ...]:
    """A chunk's distinct pairs by slice (slice, context, word; places in ``words``), and the pair of each token."""
    first, parts = slices
    context = np.concatenate(([np.searchsorted(words, END)], places[:-1]))
    distinct, pair = np.unique(context * len(words) + places, return_inverse=True)
    context, word = np.divmod(distinct, len(words))
    ending = (words[context] % np.uint64(ENDINGS)).astype(np.int64)
    at = first[ending] + (mixed(words[word]) % parts[ending].astype(np.uint64)).astype(np.int64)
    order = np.argsort(at, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return at[order], context[order], word[order], place[pair]


def _dealt_pairs(known: DataFrame, slices: tuple) -> DataFrame:
    """Each chunk's distinct pairs of words, by slice."""
    schema = ("slice long, chunk long, contexts binary, customers binary, context binary, words binary, totals binary,"
              " word binary, count binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            (words, places), totals = _tokens(row), _joined(row["by_bucket"])
            at, context, word, pair = _pairs(words, places, slices)
            trained = np.repeat(_unpacked(row["trained"], np.bool_), _unpacked(row["lengths"], np.int32))
            count = np.bincount(pair, trained, len(at)).astype(np.int32)
            for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at)) + 1):
                seen, before = np.unique(context[some], return_inverse=True)
                used, after = np.unique(word[some], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "slice": [int(at[some[0]])], "chunk": [row["chunk"]], "contexts": [_packed(words[seen])],
                    "customers": [_packed(totals[seen])], "context": [_ascending(before)],
                    "words": [_packed(words[used])], "totals": [_packed(totals[used])],
                    "word": [_packed(after.astype(np.int32))], "count": [_packed(count[some])]})

    return known.select("chunk", "words", "counts", "places", "trained", "lengths", "by_bucket").mapInArrow(run, schema)


#: How the arrays of a ``Seating`` are stored between its two rounds.
_STORED = {"context": np.int32, "dish": np.int32, "count": np.int32, "tables": np.int32, "contexts": np.uint64,
           "customers": np.int64, "ending": np.int32, "base": np.float32, "tables_above": np.int32, "endings": np.uint64}


def _first_seating(pairs: DataFrame, slices: tuple, room: float) -> DataFrame:
    """One row a slice: its customers seated as if other slices looked alike, and its share of each restaurant."""
    parts = slices[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, rows in _by_key(batches, "slice"):
            places = {"contexts": [_from_ascending(p) for p in rows["context"]],
                      "words": [_unpacked(p, np.int32) for p in rows["word"]]}

            def merged(values: str, facts: str, rows: dict = rows, places: dict = places) -> tuple:
                """The chunks' distinct values, a fact about each, and the place of each pair's value."""
                lists = [_unpacked(v, np.uint64) for v in rows[values]]
                distinct, one, at = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
                own = np.split(at, np.cumsum([len(v) for v in lists])[:-1])
                return (distinct, np.concatenate([_unpacked(f, np.int64) for f in rows[facts]])[one],
                        np.concatenate([o[p] for o, p in zip(own, places[values], strict=True)]))

            contexts, customers, context = merged("contexts", "customers")
            words, totals, word = merged("words", "totals")
            distinct, pair = np.unique(context * len(words) + word, return_inverse=True)
            count = np.bincount(pair, np.concatenate([_unpacked(c, np.int32) for c in rows["count"]]), len(distinct))
            below, word = np.divmod(distinct, len(words))
            endings, ending = np.unique(contexts % np.uint64(ENDINGS), return_inverse=True)
            dishes, dish = np.unique(ending[below] * len(words) + word, return_inverse=True)
            own = Seating(below, dish, count, (count > 0).astype(float), contexts, customers, dishes // len(words),
                          (totals[dishes % len(words)] + SMOOTHING) / room, np.zeros(len(dishes)), endings)
            own.tables_above = (own.sent() > 0).astype(float)
            here = np.bincount(below, count, len(contexts))
            others = np.where(here > 0, own.customers / np.maximum(here, 1) - 1, 0)
            alike = parts[endings.astype(np.int64)] - 1
            random = np.random.default_rng([0, at])
            for _ in range(FIRST_SWEEPS):
                here = own.totals()
                own.sweep((here[0] * others, here[1] * alike, here[2] * alike), own.rare(), random)
            names, order = own.restaurants()
            by_chunk = np.split(pair, np.cumsum([len(p) for p in places["words"]])[:-1])
            yield pa.RecordBatch.from_pydict({
                "slice": [at], "keys": [_packed(names)], "counts": [_packed(np.concatenate(own.totals())[order].astype(np.int64))],
                "rare": [own.rare()], "chunks": [rows["chunk"]], "pairs": [[_ascending(p) for p in by_chunk]],
                **{name: [_packed(getattr(own, name).astype(dtype))] for name, dtype in _STORED.items()}})

    stored = ", ".join(f"{name} binary" for name in _STORED)
    return (pairs.repartition("slice").sortWithinPartitions("slice", "chunk")
            .mapInArrow(run, f"slice long, keys binary, counts binary, rare array<long>, chunks array<long>, pairs array<binary>, {stored}"))


def _pair_scores(seated: DataFrame, rare: list[int]) -> DataFrame:
    """Seat each slice's customers beside the tables of all others; log10 probabilities of each chunk's pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            own = Seating(**{name: _unpacked(row[name], dtype) for name, dtype in _STORED.items()})
            own.base = own.base.astype(float)
            here, (_, order) = own.totals(), own.restaurants()
            everywhere = np.empty(len(order))
            everywhere[order] = _joined(row["by_bucket"])
            elsewhere = tuple(np.maximum(total - part, 0) for total, part in zip(
                np.split(everywhere, np.cumsum([len(h) for h in here])[:-1]), here, strict=True))
            random, mean = np.random.default_rng([1, row["slice"]]), np.zeros(len(own.count))
            for sweep in range(SWEEPS):
                p = own.sweep(elsewhere, rare, random)
                if sweep >= SWEEPS - KEPT_SWEEPS:
                    mean += p / KEPT_SWEEPS
            log = np.log10(mean).astype(np.float32)
            for chunk, pairs in zip(row["chunks"], row["pairs"], strict=True):
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "slice": [row["slice"]],
                                                  "log": [_packed(log[_from_ascending(pairs)])]})

    return seated.drop("keys", "counts", "rare").mapInArrow(run, "chunk long, slice long, log binary")


def _document_scores(scored: DataFrame, slices: tuple, room: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            (words, places), totals = _tokens(row), _joined(row["by_bucket"])
            lengths = _unpacked(row["lengths"], np.int32)
            log = np.concatenate([_unpacked(s["log"], np.float32) for s in sorted(row["by_slice"], key=lambda s: s["slice"])])
            pair = _pairs(words, places, slices)[3]
            doc = np.repeat(np.arange(len(lengths)), lengths)
            yield pa.RecordBatch.from_pydict({
                "doc_id": _unpacked(row["ids"], np.int64), "held_out": ~_unpacked(row["trained"], np.bool_),
                "n_tokens": lengths.astype(np.int64),
                "n_known": np.bincount(doc, totals[places] > 0, len(lengths)).astype(np.int64),
                "base_score": np.bincount(doc, np.log10((totals + SMOOTHING) / room)[places], len(lengths)),
                "score": np.bincount(doc, log[pair], len(lengths))})

    return scored.select("words", "counts", "places", "by_bucket", "lengths", "ids", "trained", "by_slice").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the model, beside that of its single words.

    Learns from the documents whose id, as text, has a CRC-32 that ten does not divide; the others are
    ``held_out``.  Words are parted by white space and lower-cased in A-Z; each document has one end token more.
    ``n_known`` counts tokens seen in training and ``train_tokens`` all training tokens.  A null text counts as
    empty.  Rows with equal ids are scored each for itself, and rows without an id count as training documents;
    an empty table gives an empty result.
    """
    chunks = staged(spark, _chunks(docs), "token_chunks")
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    endings = np.zeros(ENDINGS, np.int64)
    for at, n in chunks.select(F.posexplode("endings")).groupBy("pos").agg(F.sum("col")).collect():
        endings[at] = n
    buckets, slices = max(-(-tokens // BUCKET_TOKENS), 1), _slices(endings)

    totals = staged(spark, _totals(chunks.select(F.col("chunk").alias("sender"), F.col("words").alias("keys"), "counts"),
                                   buckets), "word_totals")
    distinct, trained = (n or 0 for n in totals.agg(F.sum("distinct"), F.sum("summed")).first())
    room = trained + SMOOTHING * (distinct + 1)
    known = _with_totals(chunks, "chunk", totals)

    seated = staged(spark, _first_seating(_dealt_pairs(known, slices), slices, room), "seated_slices")
    tables = _totals(seated.select(F.col("slice").alias("sender"), "keys", "counts"), buckets)
    rare = [n or 0 for n in seated.agg(*(F.sum(F.col("rare")[i]) for i in range(4))).first()]
    by_slice = _pair_scores(_with_totals(seated, "slice", tables), rare).groupBy("chunk").agg(F.collect_list(F.struct("slice", "log")).alias("by_slice"))
    scores = _document_scores(known.join(by_slice, "chunk"), slices, room)
    return scores.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "held_out", "n_tokens", "n_known",
                         F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")
