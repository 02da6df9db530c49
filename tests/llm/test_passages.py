"""Repeated passages against a brute-force count of all windows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from nextcart.llm.passages import remove_repeated_passages


def _plain(rows, window=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)
    base = [" ".join(rng.choices(["a", "bé", "c", "dd", "eee", "F", "g,"], k=rng.randint(12, 60))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "x " * 40), (5, "x " * 41)]
    for i in range(6, 160):
        parts = []
        for _ in range(rng.randint(1, 4)):
            text = rng.choice(base).split()
            start = rng.randrange(len(text))
            parts += text[start : start + rng.randint(5, 40)] + [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 9))]
        rows.append((i, rng.choice([" ", "\n", "  \t"]).join(parts)))
    rows += [(200, rows[9][1]), (201, rows[9][1])]
    got = {r[0]: tuple(r) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _plain(rows)
    assert any(r[2] for r in got.values())


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 20, 1), (5, "a " * 20, 2), (5, "a " * 20, 3), (7, "a " * 20, 4)], "doc_id long, text string, anchor int")
    got = sorted(((r[0], r[2]) for r in remove_repeated_passages(docs).collect()), key=str)
    assert got == [(5, 0), (5, 0), (7, 20), (None, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
