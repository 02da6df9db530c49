"""Replayed baskets, against ranking all earlier products of every basket anew."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from nextcart.operators.backtest import replayed


@pytest.mark.parametrize("segment_baskets", [1, 4, 1000])
def test_replay_equals_ranking_anew(spark, segment_baskets):
    rng = random.Random(3)
    histories = {
        user: [{int(rng.paretovariate(0.7)) % 30 for _ in range(rng.randint(1, 8))} for _ in range(length)]
        for user, length in enumerate([1, 2, 3, 17, 40])
    }
    rows = [(user, place, p) for user, baskets in histories.items() for place, b in enumerate(baskets, 1) for p in b]
    rng.shuffle(rows)
    expected = []
    for baskets in histories.values():
        for n in range(1, len(baskets)):
            counts = Counter(p for b in baskets[:n] for p in b)
            best = sorted(counts, key=lambda p: (-counts[p], p))[:3]
            ranks = [i for i, p in enumerate(best, 1) if p in baskets[n]]
            precision = sum(sum(r <= rank for r in ranks) / rank for rank in ranks)
            expected.append((n, len(baskets[n]), len(ranks), precision, sum(1 / math.log2(r + 1) for r in ranks)))
    found = replayed(spark.createDataFrame(rows, "user_id long, place int, product_id long"), 3, segment_baskets).collect()
    assert len(found) == len(expected)
    for got, want in zip(sorted(map(tuple, found)), sorted(expected)):
        assert got == pytest.approx(want)


def test_no_lines(spark):
    assert replayed(spark.createDataFrame([], "user_id long, place int, product_id long")).count() == 0
