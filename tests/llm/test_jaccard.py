"""Near-duplicate components against all pairs compared.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from nextcart.llm import jaccard
from nextcart.llm.components import components
from nextcart.llm.text_arrays import SLICE_ROWS


def _plain(rows, n, a, b):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and b * len(sets[x] & sets[y]) >= a * len(sets[x] | sets[y]):
                low, high = sorted((find(x), find(y)))
                root[high] = low
    return {i: (i, len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize(("n", "a"), [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, n, a):
    rng = random.Random(n)
    line = " ".join(f"common{k}" for k in range(14))
    rows = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "a b c"), (5, "A b  c"), (6, "a b")]
    for group in range(45):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 7, 9, 15, 25, 40, 60, 120, 300]))]
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            if rng.random() < 0.3:
                copy += line.split()
            rows.append((len(rows) + 10, " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r) for r in jaccard.similar_components(docs, n, (a, 100)).collect()}
    want = _plain(rows, n, a, 100)
    assert got == want
    assert len({w[2] for w in want.values()}) < len(rows) - 20
    kept = {r["doc_id"] for r in jaccard.without_near_duplicates(docs, n, (a, 100)).collect()}
    assert kept == {w[2] for w in want.values()}


@pytest.mark.parametrize("at_once", [0, 32])
def test_copies_on_both_sides_of_the_limit(spark, monkeypatch, at_once):
    """Copies of one text with few to many edits, some in chains, so that links run past the reference."""
    monkeypatch.setattr(jaccard, "PAIRED_AT_ONCE", at_once)
    rng = random.Random(8)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for _ in range(160):
        copy = list(rng.choice(rows)[1].split()) if rows and rng.random() < 0.4 else list(base)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 2)] = [f"x{rng.randrange(60)}"]
        rows.append((len(rows), " ".join(copy)))
    rows += [(500 + i, text) for i, text in rows[:20]] + [(3, rows[3][1])]
    got = {r[0]: tuple(r) for r in jaccard.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, (85, 100)).collect()}
    want = _plain(rows, 4, 85, 100)
    assert got == want
    assert 5 < len({w[2] for w in want.values()}) < 150


def test_reference_pairs_are_complete_without_components(spark):
    """All links between copies are found from their differences alone, and far fewer pairs than there are."""
    rng = random.Random(4)
    rows = []
    for i in range(150):
        copy = [f"w{k}" for k in range(150)]
        for _ in range(rng.randint(1, 9)):
            copy[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    alone = docs.select("doc_id", jaccard.F.col("doc_id").alias("component"))
    pairs = jaccard.pairs_by_reference(docs.select("doc_id", jaccard.F.lit(0).cast("long").alias("reference")), docs, alone, 4, (85, 100)).distinct()
    found = components(jaccard.verified(pairs, docs, 4, (85, 100))).collect()
    want = {i: w[2] for i, w in _plain(rows, 4, 85, 100).items()}
    assert {i: i for i in want} | {r["node"]: r["component"] for r in found} == want
    assert pairs.count() < 150 * 149 / 2 / 5


def test_every_similar_pair_shares_a_subset():
    """The index alone, on sets made to differ as much as the similarity allows."""
    rng = random.Random(3)
    for _ in range(400):
        size = rng.choice([1, 5, 6, 7, 9, 13, 26, 40, 41, 70, 200])
        one = [f"a{rng.randrange(10**9)}" for _ in range(size)]
        other = list(one)
        swaps = 0
        while 100 * (size - swaps - 1) >= 85 * (size + swaps + 1):
            other[swaps] = f"b{rng.randrange(10**9)}"
            swaps += 1
        signatures, owner = jaccard.document_signatures(*jaccard.ngram_sets(jaccard.pa.array([" ".join(one), " ".join(other)]), 1), (85, 100))
        assert set(signatures[owner == 0]) & set(signatures[owner == 1]), size


def test_texts_around_a_standard_passage_are_not_paired(spark):
    """Sixty unlinked texts share most of their n-grams; only the two that are similar are compared."""
    core = " ".join(f"core{k}" for k in range(60))
    rows = [(i, f"{core} " + " ".join(f"own{i}x{k}" for k in range(8))) for i in range(60)]
    rows.append((60, rows[5][1] + " more"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    alone = docs.select("doc_id", jaccard.F.col("doc_id").alias("component"))
    assert [tuple(r) for r in jaccard.pairs_by_rare_elements(docs, alone, 4, (85, 100)).collect()] == [(60, 5)]


def test_sets_of_a_full_slice():
    _, offsets = jaccard.ngram_sets(jaccard.pa.array(["one two three"] * SLICE_ROWS), 2)
    assert offsets.tolist() == list(range(0, 2 * SLICE_ROWS + 1, 2))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 120)}}


def test_rows_without_id_or_words_are_kept_alone(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (None, None), (1, "a b c d e"), (2, " "), (3, ""), (4, "a b c d e")]
    got = jaccard.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, (85, 100)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 2, None)] * 2 + [(None, 0, None), (1, 2, 1), (2, 0, 2), (3, 0, 3), (4, 2, 1)], key=str)


def test_empty_table(spark):
    assert jaccard.similar_components(spark.createDataFrame([], "doc_id long, text string"), 4, (85, 100)).count() == 0
