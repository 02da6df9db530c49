"""The class-based language model against plain counting, and on text with known classes."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextcart.llm import class_model
from nextcart.llm.text_arrays import split_words

ROWS = "doc_id long, text string, word string"


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]


def _unit(word, model):
    """Which unit a word belongs to, one word at a time."""
    words = split_words(pa.array([word]))
    at, known = class_model.find_words(words.hashes(), model.words)
    return int(at[0]) if known[0] else len(model.words) + int(class_model.endings(words)[0])


def _plain(text, counts, documents, model):
    """Base score and score of one text, token by token."""
    total, vocabulary = sum(counts.values()) + documents, len(counts) + (documents > 0)
    last, base, score = int(model.classes[-1]), 0.0, 0.0
    own = last
    for word in _words(text):
        before, own = own, int(model.classes[_unit(word, model)])
        base += math.log10((counts[word] + 1) / (total + vocabulary + 1))
        score += model.transitions[before, own] + math.log10(counts[word] + 1) - model.class_sizes[own]
    base += math.log10((documents + 1) / (total + vocabulary + 1))
    return base, score + model.transitions[own, last]


@pytest.fixture(scope="module")
def made_up():
    """Sentences of three kinds of words in a fixed order; the words are made up."""
    rng = random.Random(2)
    kinds = [[f"{rng.choice('bdgk')}{i}{end}" for i in range(40)] for end in ("ono", "ira", "ulu")]
    texts = [" ".join(rng.choice(kinds[k % 3]) for k in range(3 * rng.randint(1, 12))) for _ in range(400)]
    return kinds, texts


def test_scores_equal_plain_counting(spark, made_up, monkeypatch):
    monkeypatch.setattr(class_model, "SHARE", 120)  # so that some words are rare
    _, texts = made_up
    train = [*texts[:300], None, "", "Once  ONCE\tonce"]
    model = class_model.fit_class_model(spark.createDataFrame([(i, t, "x") for i, t in enumerate(train)], ROWS), classes=6)
    assert 0 < len(model.words) <= 120
    counts = Counter(w for t in train for w in _words(t))
    asked = [(None, texts[300], "x"), (1, None, "x"), (2, " ", "x"), (3, "never seen words", "x"), (3, "never seen words", "x"), (4, "once " * 5000, "x")]
    asked += [(10 + i, t, "x") for i, t in enumerate(texts[300:])]
    found = class_model.score_documents(spark.createDataFrame(asked, ROWS), model).collect()
    def order(r):
        return r[0] is None, r[0] or 0

    for row, (doc_id, text, _) in zip(sorted(found, key=order), sorted(asked, key=order), strict=True):
        words = _words(text)
        assert (row["doc_id"], row["n_tokens"]) == (doc_id, len(words) + 1)
        assert row["n_known"] == 1 + sum(w in counts for w in words)
        assert (row["base_score"], row["score"]) == pytest.approx(_plain(text, counts, len(train), model), rel=1e-9)


def test_probabilities_add_up_to_one(spark, made_up):
    _, texts = made_up
    model = class_model.fit_class_model(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], ROWS), classes=5)
    counts = Counter(w for t in texts for w in _words(t))
    assert np.allclose((10**model.transitions).sum(axis=1), 1)
    inside = np.zeros(5)
    for word, n in counts.items():
        inside[model.classes[_unit(word, model)]] += n + 1
    assert np.allclose((inside + 1)[:-1], (10**model.class_sizes)[:-1])  # one more for unseen words


def test_exchange_finds_the_kinds_of_words(spark, made_up):
    kinds, texts = made_up
    model = class_model.fit_class_model(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], ROWS), classes=4)
    found = [{int(model.classes[_unit(w, model)]) for w in kind} for kind in kinds]
    assert [len(f) for f in found] == [1, 1, 1] and len(set.union(*found)) == 3


def test_a_move_is_the_best_one():
    """The gain of every move against the likelihood of the recounted text."""
    rng = np.random.default_rng(4)
    units = rng.integers(0, 12, 600)
    classes = rng.integers(0, 4, 13)
    classes[12] = 4

    def matrix_of(classes):
        own = classes[np.concatenate([[12], units, [12]])]
        return np.bincount(own[:-1] * 5 + own[1:], minlength=25).reshape(5, 5).astype(float)

    text = np.concatenate([[12], units, [12]])
    for unit in range(12):
        here, itself = text == unit, (text[:-1] == unit) & (text[1:] == unit)
        after = np.bincount(classes[text[1:][here[:-1] & ~itself]], minlength=5).astype(float)
        before = np.bincount(classes[text[:-1][here[1:] & ~itself]], minlength=5).astype(float)
        options = []
        for to in range(4):
            moved = classes.copy()
            moved[unit] = to
            options.append(class_model.likelihood(matrix_of(moved)))
        matrix = matrix_of(classes)
        chosen = class_model.best_class(matrix, int(classes[unit]), after, before, float(itself.sum()))
        assert options[chosen] == pytest.approx(max(options))
        classes[unit] = chosen
        assert (matrix == matrix_of(classes)).all()


def test_scoring_holds_a_megabyte_of_text_at_a_time(spark, monkeypatch):
    steps, docs = [], spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    model = class_model.fit_class_model(docs)
    plain = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, step, schema: steps.append(step) or plain(df, step, schema))
    class_model.score_documents(docs, model)
    texts = ["one three " * 25_000] * 12  # made up for this test: 3 MB
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": texts, "_row": list(range(12))})
    assert [part["times"].to_pylist().count(0) for part in steps[0](iter([batch]))] == [4, 4, 4]


def test_without_documents(spark):
    empty = spark.createDataFrame([], ROWS)
    model = class_model.fit_class_model(empty)
    assert class_model.score_documents(empty, model).count() == 0
    row = class_model.score_documents(spark.createDataFrame([(1, "a b", "x")], ROWS), model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0) and row["score"] < 0


def test_job_on_the_stored_documents(spark, sf001):
    docs = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    held = {d["doc_id"]: zlib.crc32(str(d["doc_id"]).encode()) % 7 == 2 for d in docs}
    counts = Counter(w for d in docs if not held[d["doc_id"]] for w in _words(d["text"]))
    train = sum(not h for h in held.values())
    total, vocabulary = sum(counts.values()) + train, len(counts) + 1
    found = {r["doc_id"]: r for r in class_model.document_scores(spark, sf001).collect()}
    assert len(found) == len(docs)
    better = []
    for doc in docs:
        row, words = found[doc["doc_id"]], _words(doc["text"])
        base = sum(math.log10((n + 1) / (total + vocabulary + 1)) for n in [train, *(counts[w] for w in words)])
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[doc["doc_id"]], len(words) + 1, total)
        assert row["n_known"] == 1 + sum(w in counts for w in words)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        if row["held_out"]:
            better.append(row["score"] > row["base_score"])
    assert sum(better) > 0.9 * len(better)
