"""Whiten embeddings with the leading components of their covariance.

Spark sums the dimensions and then the products of the centred values, so only
a vector's width, squared, reaches the driver, however many rows there are.

The components come from contour integration.  Around an interval of
eigenvalues runs a circle in the complex plane.  Solving with the covariance,
shifted to a few points of the circle, and adding up the solutions keeps of any
vectors just their part in the components of that interval.  Rayleigh-Ritz
extracts the components from this small space, and a few repeats make them
exact.  How many eigenvalues exceed any value is known beforehand, from the
signs of the pivots of a symmetric factorisation.  This places the intervals
and proves that none of their components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm.search import quantised, usable
from nextcart.llm.tables import read, stored

COMPONENTS = 32
PER_INTERVAL = 12  # eigenvalues that one contour aims to hold
CONTOUR_POINTS = 12  # on the upper half of each circle
MAX_REPEATS = 60
SECTIONS = 64  # values tried at once when an eigenvalue is located


class Spectrum:
    """Counts and locates the eigenvalues of a symmetric matrix without computing their vectors.

    Reflections turn the matrix into one with a single off-diagonal.  The
    signs of the pivots of that one, less a shift, tell how many eigenvalues
    exceed the shift.
    """

    def __init__(self, matrix: np.ndarray):
        rest = matrix.astype(float).copy()
        for k in range(len(rest) - 2):
            turned = rest[k + 1 :, k].copy()
            length = -np.copysign(np.linalg.norm(turned), turned[0])
            turned[0] -= length
            square = turned @ turned
            if square == 0:
                continue
            inner = rest[k + 1 :, k + 1 :]
            moved = inner @ turned * (2 / square)
            moved -= turned * (turned @ moved / square)
            inner -= np.outer(turned, moved) + np.outer(moved, turned)
            rest[k + 1, k] = length
        self._diagonal, self._squares = np.diag(rest).copy(), np.append(0.0, np.diag(rest, -1) ** 2)
        self.bound = float(np.abs(matrix).sum(axis=1).max(initial=0))

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """How many eigenvalues exceed each shift."""
        pivots, count = np.ones(len(shifts)), np.zeros(len(shifts), dtype=int)
        smallest = max(self.bound, 1e-290) * 1e-17
        for value, square in zip(self._diagonal, self._squares):
            pivots = value - shifts - square / pivots
            pivots[np.abs(pivots) < smallest] = -smallest
            count += pivots > 0
        return count

    def eigenvalue(self, number: int) -> float:
        """The ``number``-th largest eigenvalue, from 1."""
        low, high = -self.bound * 1.01, self.bound * 1.01
        for _ in range(10):
            tried = np.linspace(low, high, SECTIONS + 2)
            enough = self.above(tried[1:-1]) >= number
            at = int(enough.sum())  # the counts fall with the shift
            low, high = tried[at], tried[at + 1]
        return (low + high) / 2


def interval_components(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit vectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 + nodes))
    solutions = [(w * t, np.linalg.inv((centre + radius * t) * np.eye(size) - matrix)) for w, t in zip(weights, turns)]
    basis = np.linalg.qr(np.random.default_rng(size).normal(size=(size, min(size, 2 * count + 4))))[0]
    scale = np.linalg.norm(matrix)
    for _ in range(MAX_REPEATS):
        basis = np.linalg.qr(sum((factor * (solution @ basis)).real for factor, solution in solutions) * radius / 2)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        # Mixtures of outer components can have values inside; their errors stay large.
        inside = np.flatnonzero((values > low) & (values < high))
        inside = inside[np.argsort(errors[inside])][:count]
        if len(inside) == count and errors[inside].max(initial=0) <= 1e-13 * scale:
            return basis[:, inside]
    raise ArithmeticError(f"not all of {count} components between {low} and {high} were found")


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Values too small for rounding to tell from 0 have no component, so fewer may return.
    """
    spectrum = Spectrum(matrix)
    floor = spectrum.bound * 1e-10
    usable_count = int(spectrum.above(np.array([floor]))[0]) if spectrum.bound else 0
    wanted = min(wanted, usable_count)
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    vectors, found, high = [], 0, None
    while found < wanted:
        # An interval spans at most one order of magnitude, so that none of its values is lost at its edge.
        near = int(spectrum.above(np.array([spectrum.eigenvalue(found + 1) / 10]))[0])
        last = max(found + 1, min(wanted, found + PER_INTERVAL, near))
        # Intervals end in gaps: equal eigenvalues stay in one.
        below = floor
        while last < usable_count:
            below = spectrum.eigenvalue(last + 1)
            if (value := spectrum.eigenvalue(last)) - below > 1e-9 * value + 1e-14 * spectrum.bound:
                break
            last, below = last + 1, floor
        low = (spectrum.eigenvalue(last) + below) / 2
        if high is None:
            high = (top := spectrum.eigenvalue(1)) + 0.1 * (top - low)
        vectors.append(interval_components(matrix, low, high, last - found))
        found, high = last, low
    # One last extraction over all intervals makes them orthogonal across the borders, too.
    basis = np.linalg.qr(np.hstack(vectors))[0]
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], (basis @ turn)[:, order]


def _matrix(column: pa.Array, dims: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, dims)


def covariance(rows: DataFrame, vector: str, dims: int, mean: np.ndarray) -> np.ndarray:
    """The covariance of an array column about its ``mean``, divisor n.

    Each task adds up the products of its centred rows, and Spark the tasks'
    sums.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((dims, dims)), 0
        for batch in batches:
            centred = _matrix(batch.column(0), dims, float) - mean
            total += centred.T @ centred
            n += len(batch)
        yield pa.RecordBatch.from_pydict({"i": np.arange(dims), "n": np.full(dims, n), "row": list(total)})

    sums = rows.select(vector).mapInArrow(products, "i long, n long, row array<double>").groupBy("i")
    totals = sums.agg(F.sum("n").alias("n"), *[F.sum(F.col("row")[j]).alias(f"c{j}") for j in range(dims)]).collect()
    out = np.zeros((dims, dims))
    for row in totals:
        out[row["i"]] = np.array(row[2:]) / row["n"]
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every row's values along the leading components of the table, each with variance 1.

    ``vectors`` has an ``id`` and a ``vector``, an array of whole numbers.  All
    vectors must be equally long; those with a null id, vector or component
    take no part, and other columns are ignored.  Repeated rows count as often
    as they occur.  Components without variance are left out, so there may be
    fewer than asked for; an empty table, or one of equal rows, gives no rows.

    Returns one row per vector with ``id``, ``n``, ``deviation`` (the squared
    distance from the mean, times n squared, exact; null beyond 64 bits),
    ``whitened`` and ``explained`` (arrays by component, largest variance
    first; each one's share of the whole variance) and ``identity_error``
    (how far the covariance of the whitened values is from the identity).
    """
    whole = vectors.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    key = whole.schema["id"].dataType.simpleString()
    kept = stored(whole.select("id", F.col("vector").cast("array<long>").alias("vector")), "whole-vectors")
    width = kept.agg(F.max(F.size("vector")).alias("high"), F.min(F.size("vector")).alias("low"), F.count("*").alias("n")).first()
    if width["high"] != width["low"]:
        raise ValueError(f"vectors have between {width['low']} and {width['high']} components")
    dims, n = width["high"], width["n"]
    nothing = kept.sparkSession.createDataFrame([], f"id {key}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    if not dims:
        return nothing
    total = np.array(kept.agg(*[F.sum(F.col("vector")[i]) for i in range(dims)]).first(), dtype=np.int64)
    spread = covariance(kept, "vector", dims, total / n)
    values, axes = leading_components(spread, components)
    if not len(values):
        return nothing
    trace, weights = float(np.trace(spread)), axes / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Exact distances from the mean, in units of 1 / n.
            apart = _matrix(batch.column("vector"), dims, np.int64) * n - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((apart * apart).sum(axis=1), mask=~fits), pa.array(list((apart / n) @ weights))],
                ["id", "deviation", "whitened"],
            )

    white = stored(kept.mapInArrow(project, f"id {key}, deviation long, whitened array<double>"), "whitened-vectors")
    mean = np.array(white.agg(*[F.avg(F.col("whitened")[i]) for i in range(len(values))]).first())
    error = float(np.abs(covariance(white, "whitened", len(values), mean) - np.eye(len(values))).max())
    return white.select(
        "id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(v / trace)) for v in values]).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def by_component(white: DataFrame, id_column: Column) -> DataFrame:
    """One row per vector and component, numbered from 1."""
    pairs = F.arrays_zip(F.col("whitened"), F.col("explained"))
    return white.select(id_column, "n", "deviation", "identity_error", F.posexplode(pairs).alias("at", "pair")).select(
        id_column, (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "pair.whitened", "pair.explained", "identity_error"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings along the 32 leading components, in units of 1/64."""
    rows = read(spark, data_dir, "embeddings").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    shifted = F.transform(quantised(F.col("embedding"), 64), lambda x: x + 1_000_000)
    white = whiten(rows.select(F.col("vec_id").alias("id"), shifted.alias("vector")))
    return by_component(white.withColumnRenamed("id", "vec_id"), F.col("vec_id"))
