"""Whitened vectors and the components behind them, against dense linear algebra."""

from __future__ import annotations

import os
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from nextcart.llm import whitening

ROWS = "id long, vector array<long>, n string"


def _turned(values):
    """A symmetric matrix with these eigenvalues."""
    axes = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values), len(values))))[0]
    return axes @ np.diag(values) @ axes.T


@pytest.mark.parametrize(
    "values,count",
    [
        (np.linspace(50, 70, 40), 32),
        (np.array([5.0] * 20 + [1.0] * 10), 12),  # equal values across the last wanted one
        (10.0 ** -np.arange(20), 10),  # the others are too small
        (np.array([3.0] + [0.0] * 9), 1),
        (np.zeros(4), 0),
        (np.array([2.0]), 1),
    ],
)
def test_leading_components(values, count):
    matrix = _turned(values)
    found, axes = whitening.leading_components(matrix, 32 if count != 12 else 12)
    assert len(found) == count
    assert np.allclose(found, np.sort(values)[::-1][:count], atol=1e-13 * max(values.max(), 1))
    assert np.allclose(axes.T @ axes, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * max(values.max(), 1))


def test_counts_of_eigenvalues():
    spectrum = whitening.Spectrum(_turned(np.arange(-3.0, 9.0)))
    assert spectrum.above(np.array([-3.5, -0.5, 4.5, 8.5])).tolist() == [12, 9, 4, 0]
    assert spectrum.eigenvalue(2) == pytest.approx(7.0, abs=1e-12)


def test_whitened_rows_equal_a_dense_computation(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(-9, 9, (400, 6)) * np.array([9, 7, 5, 3, 2, 1]) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(7, x[7].tolist(), "again")]
    x = np.vstack([x, x[7]])
    odd = [(None, [1] * 6, ""), (900, None, ""), (901, [1, None, 1, 1, 1, 1], "")]
    white = whitening.whiten(spark.createDataFrame(rows + odd, ROWS), 4).orderBy("id").collect()
    assert len(white) == 401 and {r["n"] for r in white} == {401}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    expected = (x - x.mean(axis=0)) @ axes[:, order] / np.sqrt(values[order])
    expected = expected[[*range(8), 400, *range(8, 400)]]
    found = np.array([r["whitened"] for r in white])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-9)
    assert np.allclose(white[0]["explained"], values[order] / values.sum())
    assert white[0]["identity_error"] < 1e-9
    sums = x.sum(axis=0)
    assert white[0]["deviation"] == sum((401 * int(a) - int(s)) ** 2 for a, s in zip(x[0], sums))


def test_tables_without_spread(spark):
    assert whitening.whiten(spark.createDataFrame([], ROWS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [3, 4], ""), (2, [3, 4], "")], ROWS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [], "")], ROWS)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [3], ""), (2, [3, 4], "")], ROWS))


def test_job_on_the_stored_embeddings(spark, sf001):
    stored = pq.read_table(os.path.join(sf001, "embeddings.parquet")).to_pylist()
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in r["embedding"]] for r in stored])
    found = whitening.whitened_embeddings(spark, sf001).toPandas()
    assert len(found) == len(x) * 32 and found.groupby("vec_id").component.max().eq(32).all()
    values = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1][:32]
    share = found[found.vec_id == stored[0]["vec_id"]].sort_values("component")
    total = sum(Fraction(int(v)) for v in (x * len(x) - x.sum(axis=0)).astype(object).ravel() ** 2) / len(x) ** 3
    assert np.allclose(share.explained, values / float(total), rtol=1e-9)
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(table.T, bias=True), np.eye(32), atol=1e-9)
