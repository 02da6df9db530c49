"""Hard negatives against a plain search over all pairs of small built vectors."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from nextcart.llm import negatives

ROWS = "id long, label int, vector array<long>, extra string"


def _plain(rows, anchor_ids, positives=5, count=5, band=(80, 100)):
    """All pairs, one by one."""
    width = max((len(v) for _, _, v in rows), default=0)
    rows = [(i, label, list(v) + [0] * (width - len(v))) for i, label, v in rows]
    out = set()
    for a, label, vector in rows:
        if a not in anchor_ids:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(s, i) for s, i, other in scored if other != label and -score * band[0] <= -s * band[1] <= -score * band[1]]
            out |= {(a, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(hard[:count], 1)}
    return out


@pytest.mark.parametrize("dims,size", [(11, 40), (8, 3), (1, 1 << 33), (64, 300)])
def test_scores_from_bit_planes_are_exact(dims, size):
    rng = np.random.default_rng(dims)
    anchors, candidates = rng.integers(-size, size, (5, dims)), rng.integers(-size, size + 1, (200, dims))
    planes = int(size).bit_length() + 1
    found = negatives.scores(negatives.subset_sums(anchors), negatives.bit_planes(candidates, planes))
    assert (found == candidates @ anchors.T).all()


def test_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 3)), [int(x) for x in rng.integers(-5, 9, 10)]) for i in range(300)]
    rows += [(300 + i, i % 2, [4] * 10) for i in range(60)]  # ties
    rows += [(400, 1, [7, 7]), (401, 2, [])]
    odd = [(None, 1, [1]), (500, None, [9] * 10), (501, 1, None), (502, 1, [None, 3])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], ROWS)
    found = negatives.hard_negatives(table, table.where("id % 7 = 0"))
    found = [tuple(r) for r in found.collect()]
    expected = _plain(rows, {i for i, _, _ in rows if i % 7 == 0})
    assert len(expected) > 500
    assert len(found) == len(expected) and set(found) == expected


def test_no_rows_or_no_anchors(spark):
    empty = spark.createDataFrame([], ROWS)
    one = spark.createDataFrame([(1, 1, [2, 3], "x")], ROWS)
    assert negatives.hard_negatives(empty, empty).count() == 0
    assert negatives.hard_negatives(one, empty).count() == 0
    assert negatives.hard_negatives(one, one).count() == 0


def test_job_on_the_stored_embeddings(spark, sf001):
    stored = pq.read_table(os.path.join(sf001, "embeddings.parquet")).to_pylist()
    rows = [
        (r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], [int(np.floor(256 * float(x))) for x in r["embedding"]])
        for r in stored
    ]
    found = {tuple(r) for r in negatives.mined_negatives(spark, sf001).collect()}
    assert found == _plain(rows, {i for i, _, _ in rows if i % 100 == 0})
