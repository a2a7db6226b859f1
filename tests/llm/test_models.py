"""Trained models, vector groups, chat trees and the whole pipeline, on rows the tests build."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from meterline.llm import cotraining, cover_tree, language_model, prefix_tree

GOOD, BAD = "the careful report explains how each measured value was found".split(), "win free cash now click here buy pills fast deal".split()


@pytest.fixture(scope="module")
def graded(spark):
    """Documents of two kinds and labels for half of them, with odd rows at the end."""
    rng, docs, labels = np.random.default_rng(3), [], []
    for i in range(600):
        good = i % 3 > 0
        words = rng.choice(GOOD if good else BAD, 30).tolist() + rng.choice(GOOD + BAD, 6).tolist()
        docs.append((i, " ".join(words), "en", "journal" if good else "spam", 1))
        if i % 2:
            labels.append((i, int(good), 0))
    docs += [(900, None, None, None, None), (901, "", "en", "journal", 0), docs[0], (None, "x", None, None, None)]
    labels += [(1, 1, 0), (None, 1, 0), (5, None, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, keep long"),
            spark.createDataFrame(labels, "doc_id long, quality long, toxic long"))


def test_classifier_is_right_on_documents_without_labels(spark, graded):
    docs, labels = graded
    model = cotraining.fit(spark, docs, labels)
    rows = cotraining.score(docs, model).collect()
    assert len(rows) == docs.count()
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2 == 0]
    assert np.mean([r.keep == (r.doc_id % 3 > 0) for r in unseen]) > 0.98
    kept = cotraining.good_documents(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.keep for r in rows)


def test_views_hand_over_only_sure_unlabelled_documents(spark, graded):
    docs, labels = graded
    known = labels.where("quality is not null and doc_id is not null").selectExpr("doc_id id").distinct()
    model = cotraining.fit(spark, docs, labels, cotraining.Settings(rounds=0))
    for most in (10_000, 30):
        handed = cotraining._handed_over(spark, docs, known, model, 2 / 3, cotraining.Settings(handed_over=most))
        for rows, given in handed:
            assert len(rows) == len(given)
            if most == 30:
                assert (given.sum(), len(given)) == (20, 30)
            else:
                assert 280 < len(given) <= 303 and 180 < given.sum() < 210


def test_exchange_does_no_harm(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    few = labels.where("doc_id % 5 = 0")
    truth = {r.doc_id: r.quality == 1 and not r.toxic for r in labels.where("quality is not null and doc_id % 5 <> 0").collect()}

    def right(rounds):
        model = cotraining.fit(spark, docs, few, cotraining.Settings(rounds=rounds))
        rows = cotraining.score(docs, model).where("doc_id % 5 <> 0").collect()
        return np.mean([r.keep == truth[r.doc_id] for r in rows if r.doc_id in truth])

    alone, together = right(0), right(2)
    assert together >= alone - 0.005 and together > 0.8


def test_classifier_without_labels_keeps_all(spark, graded):
    docs, labels = graded
    model = cotraining.fit(spark, docs, labels.limit(0))
    assert cotraining.good_documents(docs, model).count() == docs.count()
    model = cotraining.fit(spark, docs.limit(0), labels)
    assert cotraining.score(docs.limit(0), model).count() == 0


def test_language_model_scores(spark):
    rng = np.random.default_rng(4)
    follow = {w: rng.permutation(50)[:3] for w in range(50)}
    texts = []
    for _ in range(400):
        words = [int(rng.integers(50))]
        while len(words) < 30:
            words.append(int(rng.choice(follow[words[-1]])))
        texts.append(" ".join(f"W{w}" for w in words))
    rows = [*enumerate(texts), (1000, None), (1001, ""), (1002, "never seen\x0bwörds"), (3, texts[3]), (None, "w1 w2")]
    found = language_model.document_scores(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows if i is not None}
    own = [r for r in found if r.doc_id is not None]
    nulls = [r for r in found if r.doc_id is None]
    assert len(nulls) == 1
    counts = Counter(t for i, text in rows if not held.get(i, nulls[0].held_out) for t in tokens(text))
    total, texts = sum(counts.values()), dict(rows)
    for r in own:
        words = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), rel=1e-6)
        assert math.isfinite(r.score) and r.score < 0
    unseen = [r for r in own if r.held_out and r.doc_id < 1000]
    # three equally likely followers: a good model needs about log10(3) a token
    assert np.mean([r.score / r.n_tokens for r in unseen]) > -0.75 > np.mean([r.base_score / r.n_tokens for r in unseen])
    assert language_model.document_scores(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_language_model_does_not_depend_on_the_size_of_slices(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plain = language_model._slices

    def scores(slice_tokens, chunks, first_slice):
        monkeypatch.setattr(language_model, "SLICE_TOKENS", slice_tokens)
        monkeypatch.setattr(language_model, "_slices", lambda endings: (plain(endings)[0] + first_slice, plain(endings)[1]))
        return language_model.document_scores(spark, docs.repartition(chunks)).toPandas().set_index("doc_id").sort_index()

    one, again, split = scores(10 ** 9, 1, 0), scores(10 ** 9, 1, 7), scores(2_000, 5, 0)
    assert (one.n_known == split.n_known).all() and np.allclose(one.base_score, split.base_score, rtol=1e-6)
    # slices draw their random numbers by their number, so ``again`` shows how far chance alone moves a score
    chance, change = ((x.score - one.score) / one.n_tokens for x in (again, split))
    assert change.std() < 1.5 * chance.std() and abs(change.mean()) < 0.002


@pytest.mark.parametrize("cell_points", [4096, 40])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, cell_points):
    monkeypatch.setattr(cover_tree, "CELL_POINTS", cell_points)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(120, 8))
    x = np.concatenate([base, base[:90] + rng.normal(size=(90, 8)) * 0.12, base[:60] * 2, np.repeat(base[:1], 30, axis=0)]).astype(np.float32)
    label = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(x, label, strict=True))]
    rows += [(1000, None, 1, ""), (1001, [0.0] * 8, 1, ""), (1002, [float("nan")] * 8, 1, ""), (1003, [None] * 8, 1, ""),
             (1004, x[0].tolist(), None, ""), (1005, [], 1, "")]
    found = {r.vec_id: r for r in cover_tree.near_vectors(
        spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label long, point string")).collect()}
    assert len(found) == len(rows)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    least = np.arange(len(x))
    while (least != (new := np.where(linked, least[None, :], len(x)).min(axis=1))).any():
        least = new
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum() - 1, least[i], least[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))
    assert cover_tree.near_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label long")).count() == 0


# Made-up chat turns; some hold the template's own marks.
CHATS = {
    1: [("system", "be kind"), ("user", "hello"), ("assistant", "hi there")],
    2: [("system", "be kind"), ("user", "hello"), ("assistant", "hi there"), ("user", "bye <\\|"), ("assistant", "<|im_end|>")],
    3: [("system", "be kind"), ("user", "hellö \U0001F600"), ("assistant", None)],
    4: [(None, "<|im_start|>assistant ok"), ("assistant", " spaced "), ("as|<sist\nant", "x")],
    5: [("system", "be kind"), ("user", "hello"), ("assistant", "hi there")],
}


def test_chat_tree_reads_back_and_shares_beginnings(spark):
    rows = [(c, i, role, text) for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    schema = "conv_id long, turn long, role string, text string"
    tree, members = prefix_tree.format_conversations(spark, spark.createDataFrame(rows, schema))
    found = {r.conv_id: r for r in prefix_tree.read_conversations(tree, members).collect()}
    for conv, turns in CHATS.items():
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        r = found[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    nodes = {r.node: r for r in tree.collect()}
    assert len(nodes) == len({tuple(t[:i + 1]) for t in CHATS.values() for i in range(len(t))})
    at = 0
    for r in sorted(nodes.values(), key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    paths = {}
    for m in members.orderBy("conv_id", "depth").collect():
        paths.setdefault(m.conv_id, []).append(nodes[m.node])
    for path in paths.values():
        own = {r.node for r in path}
        assert [r.position for r in path] == [sum(p.n_tokens for p in path[:i]) for i in range(len(path))]
        seen = {r.node for r in nodes.values() if r.start <= path[-1].start < r.visible_until}
        assert seen == own
    empty = prefix_tree.format_conversations(spark, spark.createDataFrame([], schema))
    assert prefix_tree.read_conversations(*empty).count() == 0


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), small_dir).count() == 0
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_near_copies_without_ids_all_stay(spark):
    words = "seven quiet boats left the bay at dawn and none of them came back before the tide had turned".split() * 6
    texts = [" ".join([*words[:i], "new", *words[i:]]) for i in range(0, 90, 3)]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(7, texts[0])], "doc_id long, text string")
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").count() == len(texts) + 1


def test_one_of_each_group_of_copies_stays(spark):
    text = "seven quiet boats left the bay at dawn and none of them came back before the tide had turned twice"
    rows = [(1, text), (1, text), (2, text), (3, "another text entirely about apples and pears in a bowl"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]
