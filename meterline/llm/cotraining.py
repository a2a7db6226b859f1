"""Document quality by co-training: what a text says, and what its page looks like.

Two logistic classifiers see different sides of a document.  The content view has its words and signs; the
metadata view has language, source, length and layout.  Both learn from labelled documents.  Then, for a
few rounds, each scores all unlabelled documents and hands some of those it is sure of to the other, as training
rows of less weight.  Their scores are calibrated on labelled documents kept out of the training and combined;
a round that does not clearly better the combination on those documents is taken back, and ends the exchange.

The numbers of labelled rows and of rows handed over are parameters.  Every document is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.staging import staged
from meterline.llm.words import word_hashes

#: Features are hashed into this many places.
PLACES = 1 << 20
#: Letters of the word beginnings that the content view sees beside whole words.
STEMS = (4, 6)
#: Documents whose features a task holds at the same time.
ROWS_AT_ONCE = 200
_TOKEN = re.compile(r"\w+|[^\w\s]+")


@dataclass(frozen=True)
class Settings:
    labelled: int = 16_000          # labelled documents to learn from, at most
    handed_over: int = 2_000        # documents that a view labels for the other in a round, at most
    handed_weight: float = 0.5      # weight of all these documents beside all labelled ones
    rounds: int = 2
    sure: float = 0.97              # calibrated probability from which a view labels a document
    least_documents: int = 4        # a feature must occur in this many training documents
    features: int = 20_000          # of those, the ones that tell the classes apart best
    keep_from: float = 0.5          # combined probability from which a document is kept


def content_and_metadata(text: str | None, lang: str | None, source: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The feature places of a document in the content view and in the metadata view."""
    text = text or ""
    tokens = _TOKEN.findall(text)
    n = max(len(tokens), 1)
    seen = {t.lower() for t in tokens}
    stems = {f"{t[:n]}-" for n in STEMS for t in seen if len(t) > n}
    content = np.unique(word_hashes.of([*seen, *stems]) & np.uint64(PLACES - 1)).astype(np.int32)
    words = sum(map(str.isalnum, tokens))
    size = int(np.log2(len(text) + 1))
    distinct = round(10 * len(seen) / n)
    facts = (f"lang {lang}", f"source {source}", f"size {size}", f"distinct {distinct} at {size // 2}",
             f"signs {round(20 * (n - words) / n)}", f"capitals {round(10 * sum(map(str.isupper, tokens)) / n)}",
             f"letters in a word {round(len(text) / n)}", f"line {int(np.log2(len(text) / (text.count(chr(10)) + 1) + 1))}")
    return content, np.unique(word_hashes.of(list(facts)) & np.uint64(PLACES - 1)).astype(np.int32)


def _document_features(batch: pa.RecordBatch, columns: list[int]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Runs of rows with their features; a run at a time, since features take more room than the texts."""
    for first in range(0, batch.num_rows, ROWS_AT_ONCE):
        rows = batch.slice(first, ROWS_AT_ONCE)
        yield rows, [content_and_metadata(*row) for row in zip(*(rows.column(i).to_pylist() for i in columns), strict=True)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _logistic(rows: list[np.ndarray], y: np.ndarray, weight: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights for every place, and the intercept last, of a ridge logistic regression on present features.

    ``weight`` says how much each row counts.
    """
    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, row numbers) of some documents at a time, so that all features never stand side by side."""
        for first in range(0, len(rows), ROWS_AT_ONCE):
            some = rows[first:first + ROWS_AT_ONCE]
            yield np.concatenate(some), np.repeat(np.arange(first, first + len(some)), [len(r) for r in some])

    seen, good = np.zeros(PLACES), np.zeros(PLACES)
    for places, row in blocks():
        np.add.at(seen, places, weight[row])
        np.add.at(good, places, (y * weight)[row])
    rate = np.average(y, weights=weight)
    contrast = np.abs(good - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    contrast[seen < settings.least_documents] = 0
    chosen = np.argsort(-contrast)[:settings.features]
    chosen = chosen[contrast[chosen] > 3]
    column = np.full(PLACES, -1)
    column[chosen] = np.arange(len(chosen))
    known = [(column[places[kept]], row[kept]) for places, row in blocks() for kept in [column[places] >= 0]]
    at, row = (np.concatenate([part[i] for part in known]) for i in (0, 1))
    w, m, v = (np.zeros(len(chosen) + 1) for _ in range(3))
    w[-1] = np.log(rate / (1 - rate))
    for step in range(1, 121):
        error = (_sigmoid(np.bincount(row, w[at], len(rows)) + w[-1]) - y) * weight
        slope = np.append(np.bincount(at, error[row], len(chosen)) + 0.3 * w[:-1], error.sum()) / weight.sum()
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(PLACES + 1, np.float32)
    weights[chosen], weights[-1] = w[:-1], w[-1]
    return weights


def _scores(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[r].sum() for r in rows]) + weights[-1]


def _calibration(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slopes and intercept that turn scores (one column a view) into a log-odds, by Newton's method."""
    x = np.column_stack([np.clip(x, -30, 30), np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return w


@dataclass
class QualityModel:
    """Weights of both views and of their combination; without labels of both classes it keeps everything."""
    views: list[np.ndarray] = field(default_factory=list)
    combination: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 50.0]))
    alone: list[np.ndarray] = field(default_factory=list)          # calibration of each view by itself

    def probabilities(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not self.views:
            return np.ones(len(documents))
        each = [_scores([d[i] for d in documents], w) for i, w in enumerate(self.views)]
        return _sigmoid(np.clip(np.column_stack(each), -30, 30) @ self.combination[:-1] + self.combination[-1])

    def by_view(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The probabilities that each view gives by itself."""
        return [_sigmoid(slope * np.clip(_scores([d[v] for d in documents], w), -30, 30) + shift)
                for v, (w, (slope, shift)) in enumerate(zip(self.views, self.alone, strict=True))]


def _fitted(labelled: list[tuple], y: np.ndarray, held: np.ndarray, handed: list[tuple[list, np.ndarray]],
            settings: Settings) -> tuple[QualityModel, np.ndarray]:
    """Both views fitted on labelled and handed-over rows, and the loss on each of the ``held`` labelled documents."""
    train, test = np.flatnonzero(~held), np.flatnonzero(held)
    views = [_logistic([labelled[i][v] for i in train] + rows, np.concatenate([y[train], given]),
                       np.repeat([1.0, settings.handed_weight * len(train) / max(len(rows), 1)], [len(train), len(rows)]), settings)
             for v, (rows, given) in enumerate(handed)]
    each = [_scores([labelled[i][v] for i in test], w)[:, None] for v, w in enumerate(views)]
    model = QualityModel(views, _calibration(np.hstack(each), y[test]), [_calibration(x, y[test]) for x in each])
    p = np.clip(model.probabilities([labelled[i] for i in test]), 1e-6, 1 - 1e-6)
    return model, -np.log(np.where(y[test] == 1, p, 1 - p))


def _texts(docs: DataFrame) -> list:
    return [F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")]


def _gathered(docs: DataFrame, chosen: DataFrame) -> tuple[list[tuple], pa.Table]:
    """Features of the documents in ``chosen`` (id, and facts about it), a set of bounded size, and the facts."""
    facts = [c for c in chosen.columns if c != "id"]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in (run for batch in batches for run in _document_features(batch, [0, 1, 2])):
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[3:], *(pa.array([f[v].tobytes() for f in found], pa.binary()) for v in (0, 1))],
                names=["id", *facts, "content", "metadata"])

    types = dict(chosen.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in ["id", *facts])
    rows = (docs.select(F.col("doc_id").cast("long").alias("id"), *_texts(docs)).join(F.broadcast(chosen), "id")
            .select("text", "lang", "source", "id", *facts)
            .mapInArrow(features, f"{schema}, content binary, metadata binary").toArrow()
            .sort_by([(c, "ascending") for c in ["id", *facts]]))
    return [tuple(np.frombuffer(x.as_buffer(), np.int32) for x in pair)       # views of the table, not copies
            for pair in zip(rows.column("content"), rows.column("metadata"), strict=True)], rows.select(["id", *facts])


def _sample(ids: DataFrame, rows: int) -> DataFrame:
    """The rows whose hashed ids are smallest, so that the choice does not depend on partitions."""
    return ids.orderBy(F.xxhash64("id"), "id").limit(rows)


def _handed_over(spark: SparkSession, docs: DataFrame, known: DataFrame, model: QualityModel, rate: float,
                 settings: Settings) -> list[tuple[list, np.ndarray]]:
    """For each view the features and labels of unlabelled documents that the other view is sure of.

    Good and bad ones come in the proportion ``rate`` that they have among labelled documents.
    """
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in (run for batch in batches for run in _document_features(batch, [1, 2, 3])):
            sure = [np.where(p >= settings.sure, 1, np.where(p <= 1 - settings.sure, 0, -1)) for p in sent.value.by_view(found)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, sure)], names=["id", "content", "metadata"])

    each = (docs.select(F.col("doc_id").cast("long").alias("id"), *_texts(docs)).where("id is not null")
            .mapInArrow(run, "id long, content long, metadata long").where("content >= 0 or metadata >= 0"))
    sure = staged(spark, each.join(known, "id", "left_anti"), "sure_documents")
    sent.destroy()
    chosen = reduce(DataFrame.union, [
        _sample(sure.where(F.col(by) == label).select("id").distinct(), max(round(settings.handed_over * share), 1))
        .select("id", F.lit(view).alias("view"), F.lit(label).alias("label"))
        for view, by in ((1, "content"), (0, "metadata")) for label, share in ((1, rate), (0, 1 - rate))])
    features, facts = _gathered(docs, chosen)
    view, label = facts.column("view").to_numpy(), facts.column("label").to_numpy().astype(float)
    return [([features[i][v] for i in np.flatnonzero(view == v)], label[view == v]) for v in (0, 1)]


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> QualityModel:
    """Learn which documents are good: labelled quality 1 and not toxic.

    Every fifth labelled document is kept for calibration.  Rows without an id are not learned from; repeated
    rows count each.  Without labels of both classes, or documents, the model keeps everything.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min(good).alias("good"))
    ids = docs.select(F.col("doc_id").cast("long").alias("id"))
    labelled, facts = _gathered(docs, _sample(known.join(ids, "id", "left_semi"), settings.labelled))
    y = facts.column("good").to_numpy()
    held = np.arange(len(y)) % 5 == 0
    if min(y[held].sum(), (1 - y[held]).sum(), y[~held].sum(), (1 - y[~held]).sum()) < 1:
        return QualityModel()
    best, least = _fitted(labelled, y, held, [([], np.empty(0))] * 2, settings)
    for _ in range(settings.rounds):
        handed = _handed_over(spark, docs, known, best, y[~held].mean(), settings)
        model, loss = _fitted(labelled, y, held, handed, settings)
        gain = least - loss
        if gain.mean() <= 2 * gain.std() / np.sqrt(len(gain)):            # within two standard errors of none
            break
        best, least = model, loss
    return best


def score(docs: DataFrame, model: QualityModel, settings: Settings = Settings()) -> DataFrame:
    """(doc_id, quality_score, keep) for every row of ``docs``; null texts and fields count as such."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in (run for batch in batches for run in _document_features(batch, [1, 2, 3])):
            p = sent.value.probabilities(found)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(p), pa.array(p >= settings.keep_from)],
                                             names=["doc_id", "quality_score", "keep"])

    return docs.select(F.col("doc_id").cast("long"), *_texts(docs)).mapInArrow(
        run, "doc_id long, quality_score double, keep boolean")


def good_documents(docs: DataFrame, model: QualityModel, settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs`` that the model keeps, with all their columns, in one pass without a shuffle."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = [docs.columns.index(c) for c in ("text", "lang", "source")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in (run for batch in batches for run in _document_features(batch, at)):
            yield rows.filter(pa.array(sent.value.probabilities(found) >= settings.keep_from))

    return docs.mapInArrow(run, docs.schema)
