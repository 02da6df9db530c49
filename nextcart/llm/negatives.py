"""Hard negatives for contrastive training, scored exactly from bit planes.

Vectors hold whole numbers.  A candidate is stored as its bit planes: for each
power of two, one bit per dimension, eight dimensions to a byte.  For an anchor
the sums of all 256 subsets of each eight dimensions are computed once.  A
candidate's byte then looks up what these eight dimensions add at that power,
and doubling from plane to plane gives the exact inner product, without a
multiplication.

Candidates and anchors are dealt into blocks of bounded size, and every pair of
blocks is scored in its own group, so neither side passes through one task.
A first pass finds each anchor's positives, its best rows of the same label.
A second finds, for each positive, the best rows of other labels that score
almost as high as it does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.llm.search import quantised, usable
from nextcart.llm.tables import read, stored

GROUP = 8  # dimensions that share one table and one byte
CANDIDATE_BLOCK = 1 << 16
ANCHOR_BLOCK = 1 << 14
ANCHORS_AT_ONCE = 64
CANDIDATES_AT_ONCE = 4096


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Rows of packed bits, shape ``(vectors, planes, groups)``; the last plane holds the sign."""
    shifts = np.arange(planes, dtype=np.int64)
    bits = (vectors[:, None, :] >> shifts[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sums of every subset of each eight dimensions, shape ``(groups, 256, anchors)``."""
    width = -(-anchors.shape[1] // GROUP) * GROUP
    padded = np.zeros((width, len(anchors)), dtype=dtype)
    padded[: anchors.shape[1]] = anchors.T
    tables = np.zeros((width // GROUP, 1 << GROUP, len(anchors)), dtype=dtype)
    for bit in range(GROUP):
        half = 1 << bit
        tables[:, half : 2 * half] = tables[:, :half] + padded[bit::GROUP, None, :]
    return tables


def scores(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Inner products, shape ``(candidates, anchors)``, by table lookups, shifts and additions."""
    out = np.zeros((len(codes), tables.shape[2]), dtype=tables.dtype)
    for at in range(0, len(codes), CANDIDATES_AT_ONCE):
        part, total = codes[at : at + CANDIDATES_AT_ONCE], out[at : at + CANDIDATES_AT_ONCE]
        for plane in range(codes.shape[1] - 1, -1, -1):
            total <<= 1
            for group, table in enumerate(tables):
                # The highest plane is the sign and counts negative.
                (np.subtract if plane == codes.shape[1] - 1 else np.add)(total, table[part[:, plane, group]], out=total)
    return out


def best(values: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed values, ties by position."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[values[at] >= np.partition(values[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-values[at], kind="stable")][:k]


class _Block:
    """One group's anchors and candidates as arrays, candidates by ascending id."""

    def __init__(self, anchors: pa.Table, candidates: pa.Table, dims: int, planes: int):
        order = np.argsort(candidates["id"].to_numpy(), kind="stable")
        self.ids = candidates["id"].to_numpy()[order]
        self.labels = candidates["label"].to_numpy()[order]
        packed = np.frombuffer(b"".join(candidates["codes"].to_pylist()), dtype=np.uint8)
        self.codes = packed.reshape(len(order), planes, -1)[order]
        self.anchor_ids = anchors["anchor_id"].to_numpy()
        self.anchor_labels = anchors["anchor_label"].to_numpy()
        values = np.frombuffer(b"".join(anchors["vector"].to_pylist()), dtype="<i8")
        self.vectors = values.reshape(len(self.anchor_ids), dims)
        # 32 bits are enough if no partial sum of any score can exceed them.
        largest = np.abs(self.vectors.astype(float)).sum(axis=1).max(initial=0) * 2.0**planes
        self.dtype = np.int32 if largest < 2**31 else np.int64

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every anchor's number with its scores."""
        for at in range(0, len(self.vectors), ANCHORS_AT_ONCE):
            found = scores(subset_sums(self.vectors[at : at + ANCHORS_AT_ONCE], self.dtype), self.codes)
            for i, column in enumerate(np.ascontiguousarray(found.T)):
                yield at + i, column.astype(np.int64)


def _positives_of(block: _Block, k: int) -> Iterator[tuple]:
    for i, found in block:
        own = (block.labels == block.anchor_labels[i]) & (block.ids != block.anchor_ids[i])
        for j in best(found, own, k):
            yield int(block.anchor_ids[i]), int(block.ids[j]), int(found[j])


def _negatives_of(block: _Block, positive_scores: list[list[int]], k: int, band: tuple[int, int]) -> Iterator[tuple]:
    for i, found in block:
        other = block.labels != block.anchor_labels[i]
        for score in positive_scores[i]:
            low, high = -(-score * band[0] // band[1]), score
            for j in best(found, other & (found >= low) & (found <= high), k):
                yield int(block.anchor_ids[i]), score, int(block.ids[j]), int(found[j])


def _table(rows: Iterator[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def _packed(vectors: DataFrame, dims: int, planes: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((len(batch), dims), dtype=np.int64)
            for row, vector in enumerate(batch.column("vector").to_pylist()):
                values[row, : len(vector)] = vector
            codes = bit_planes(values, planes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("label"),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array([v.astype("<i8").tobytes() for v in values], pa.binary()),
                ],
                ["id", "label", "codes", "vector"],
            )

    return vectors.mapInArrow(pack, "id long, label long, codes binary, vector binary")


def _dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, key: str) -> DataFrame:
    """Each row in its own block, once for every block of the other side."""
    return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
    )


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100)) -> DataFrame:
    """The hardest negatives of each anchor and positive, with exact scores.

    ``vectors`` has a unique ``id``, a ``label`` and a ``vector`` of whole
    numbers; a missing last component counts as 0.  ``anchors`` has an ``id``
    column naming the rows to mine for.  An anchor's positives are its
    ``positives`` best other rows of the same label.  Their negatives are the
    ``negatives`` best rows of other labels whose score is at most the
    positive's and at least ``band[0] / band[1]`` of it.  Ties go to the
    smaller id.  Rows with a null id, label, vector or component take no part, a positive
    without negatives has no row, and empty inputs give an empty result.
    Scores must fit into 64 bits.  Other columns are ignored.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    whole = F.forall("vector", lambda x: x.isNotNull())  # null for a null vector
    known = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
    known = known.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector")
    shape = known.agg(
        F.count("*").alias("n"),
        F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("dims"),
        F.coalesce(F.max(F.array_max("vector")), F.lit(0)).alias("high"),
        F.coalesce(F.min(F.array_min("vector")), F.lit(0)).alias("low"),
    ).first()
    dims = max(1, shape["dims"])
    planes = min(64, 1 + max(int(shape["high"]).bit_length(), int(-shape["low"]).bit_length()))
    packed = stored(_packed(known, dims, planes), "bit-planes")
    asked = packed.join(anchors.select("id").distinct(), "id", "left_semi").select(
        F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), "vector"
    )
    # Candidate blocks spread the work over the cluster, and none is larger than the bound.
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shape["n"] // CANDIDATE_BLOCK))
    anchor_blocks = max(1, -(-asked.count() // ANCHOR_BLOCK))
    keys = ("_block", "_anchors")
    candidates = _dealt(packed.select("id", "label", "codes"), "_block", blocks, "_anchors", anchor_blocks, "id").groupBy(*keys)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = _positives_of(_Block(left, right, dims, planes), positives) if len(left) and len(right) else iter(())
        return _table(rows, ["anchor_id", "positive_id", "positive_score"])

    near = (
        _dealt(asked, "_anchors", anchor_blocks, "_block", blocks, "anchor_id")
        .groupBy(*keys)
        .cogroup(candidates)
        .applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    )
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = stored(near.withColumn("_rank", first).where(F.col("_rank") <= positives).drop("_rank"), "positives")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: Iterator[tuple] = iter(())
        if len(left) and len(right):
            rows = _negatives_of(_Block(left, right, dims, planes), left["positive_scores"].to_pylist(), negatives, band)
        return _table(rows, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    wanted = asked.join(chosen.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positive_scores")), "anchor_id")
    hard = (
        _dealt(wanted, "_anchors", anchor_blocks, "_block", blocks, "anchor_id")
        .groupBy(*keys)
        .cogroup(candidates)
        .applyInArrow(find_negatives, "anchor_id long, positive_score long, negative_id long, negative_score long")
    )
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hardest = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return chosen.join(hardest, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding among all others.

    Every seventh embedding stands in for a mislabelled row: its label is the
    next of the ten.
    """
    rows = read(spark, data_dir, "embeddings").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    label = F.col("label").cast("long")
    vectors = rows.select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        quantised(F.col("embedding")).alias("vector"),
    )
    return hard_negatives(vectors, vectors.where(F.col("id") % 100 == 0))
