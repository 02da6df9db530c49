"""Repeated strings against a brute-force count of all windows.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from nextcart.llm import substrings


def _plain(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(1 for k in range(len(text)) if gone[k] and (k == 0 or not gone[k - 1]))
        out.append((i, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    monkeypatch.setattr(substrings, "BLOCK_ROWS", 50)
    rng = random.Random(13)

    def letters(n):
        return "".join(rng.choices("abcé \n", k=n))

    pool = [letters(rng.randint(50, 500)) for _ in range(8)] + ["ab" * 90, "z" * 130]
    rows = [(1, None), (2, ""), (3, "short"), (4, "y" * 64), (5, "x" * 65), (6, "x" * 300)]
    for i in range(10, 90):
        rows.append((i, "".join(rng.choice(pool)[rng.randrange(40) :] + letters(rng.randint(0, 60)) for _ in range(rng.randint(1, 3)))))
    rows += [(200, rows[9][1]), (201, rows[9][1]), (201, rows[9][1]), (None, rows[12][1]), (5, rows[14][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r)[:4] + (bytes(r["kept"]),) for r in substrings.remove_repeated_strings(docs, 64).collect()), key=str)
    assert got == _plain(rows, 64)


def test_empty_table(spark):
    assert substrings.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
