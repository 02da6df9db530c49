"""Pack documents into training sequences of fixed length by patterns of lengths.

A document longer than a sequence is cut into full pieces, with the shorter
piece first; all others stay whole.  What matters for packing is only how
many pieces have each length, a histogram of at most ``capacity`` numbers.

Patterns of two to four lengths that fill a sequence exactly are enumerated,
and non-negative least squares finds how often to repeat each, so that
together they use up the histogram.  The repeats are rounded down to what is
really there, and the residual pieces are packed by best fit, longest first,
again by counts.  The plan is a small table: which ranks of each length go to
which sequences.  Pieces are ranked within their length across the cluster
and joined with it, so the corpus itself never passes through one task.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm.tables import ranked_within, read, stored
from nextcart.llm.text_arrays import slices
from nextcart.llm.tokens import shared_encoder

CAPACITY = 1024
END_OF_TEXT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
NNLS_STEPS = 400
ENCODED_BYTES = 1 << 20  # text encoded at once, which bounds a task's memory


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's token ids in pieces of at most ``capacity``.

    ``ids`` holds unsigned 32-bit little-endian numbers.  Every document ends
    with ``END_OF_TEXT``, so an empty or null text is one piece of one token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for part in slices(batch, text, ENCODED_BYTES):
                ids, offsets = encoder.encode(part.column(text))
                sizes = np.diff(offsets) + 1
                ids = np.insert(ids, offsets[1:], END_OF_TEXT).astype("<u4")
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # Later pieces are full; the first takes what is left over.
                end = sizes[row] - (pieces[row] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                bounds = np.append(offsets[row] + start, offsets[-1]).astype(np.int64) * 4
                values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(doc_id).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start), values.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(doc_id, text).mapInArrow(cut, schema)


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of up to four lengths, descending and padded with 0, that add up to the capacity.

    ``counts[n]`` is the number of pieces of length ``n``.  For each longest
    length there is its complement, and a few splits of the complement in two
    and three.
    """
    capacity = len(counts) - 1
    found = {(capacity, 0, 0, 0)}
    for longest in range(capacity - 1, capacity // 4, -1):
        rest = capacity - longest
        options = [(rest,)] + [(b, rest - b) for b in {rest // 2, rest * 5 // 8, rest * 3 // 4, rest * 7 // 8}]
        third = rest // 3
        options.append((rest - 2 * third, third, third))
        for option in options:
            lengths = sorted((longest, *option), reverse=True)
            if lengths[0] == longest and all(n > 0 and counts[n] for n in lengths):
                found.add(tuple(lengths + [0] * (4 - len(lengths))))
    return np.array(sorted(found, reverse=True), dtype=np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = NNLS_STEPS) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths match ``counts`` best in least squares.

    Multiplicative updates keep every value non-negative and lower the
    squared error in each step.
    """
    wanted = counts.astype(float).copy()
    wanted[0] = 0.0

    def lengths_of(repeats: np.ndarray) -> np.ndarray:
        made = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), minlength=len(counts))
        made[0] = 0.0
        return made

    pull = wanted[patterns].sum(axis=1)
    repeats = np.full(len(patterns), counts[1:].sum() / max(1, 2 * len(patterns)))
    for _ in range(steps):
        repeats *= pull / np.maximum(lengths_of(repeats)[patterns].sum(axis=1), 1e-12)
    return repeats


def plan_packing(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """``(lengths, repeats)`` of sequences that together hold exactly the counted pieces."""
    left = counts.astype(np.int64).copy()
    capacity = len(counts) - 1
    plan: list[tuple[list[int], int]] = []
    patterns = exact_patterns(left)
    for pattern, repeats in zip(patterns.tolist(), fit_repeats(patterns, left)):
        lengths = [n for n in pattern if n]
        uses = {n: lengths.count(n) for n in lengths}
        times = min(int(repeats + 1e-9), *(int(left[n]) // used for n, used in uses.items()))
        if times > 0:
            plan.append((lengths, times))
            for n, used in uses.items():
                left[n] -= used * times
    # Best fit, longest first, for what rounding left: equal sequences are filled together.
    spaces: list[int] = []
    by_space: dict[int, list[tuple[list[int], int]]] = {}

    def keep(lengths: list[int], times: int) -> None:
        space = capacity - sum(lengths)
        if space == 0:
            plan.append((lengths, times))
        else:
            if not by_space.get(space):
                insort(spaces, space)
                by_space[space] = []
            by_space[space].append((lengths, times))

    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                lengths, times = by_space[space].pop()
                if not by_space[space]:
                    spaces.pop(at)
                fits = min(space // length, todo)
                used = min(times, todo // fits)
                if used < times:
                    keep(lengths, times - used)
                keep(lengths + [length] * fits, used)
            else:
                fits = min(capacity // length, todo)
                used = todo // fits
                keep([length] * fits, used)
            todo -= fits * used
    return plan + [group for groups in by_space.values() for group in groups]


def placement_rows(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, end rank, first sequence, offset)`` of every place in the plan."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append((length, rank, rank + times, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return rows


def pack(pieces: DataFrame, order_by: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    The pieces of a sequence fill it from 0 without gaps.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    rows = placement_rows(plan_packing(counts)) if counts.any() else []
    places = pieces.sparkSession.createDataFrame(rows, "_length long, _from long, _to long, _sequence long, offset long")
    ranked = ranked_within(pieces, "length", order_by, "_rank")
    # The plan has a few places for each length, however many pieces there are.
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(places), here)
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each piece of each document with its token ids, their checksum and its place among the packed sequences.

    The ``ids`` of a ``sequence_id``, joined by ascending ``offset``, are that
    training sequence.  ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(pieces, "token-pieces")
    # Places are found without the ids, which move only once, to their place.
    placed = pack(pieces.drop("ids"), ["doc_id", "piece"])
    return placed.join(pieces.select("_row", "ids"), "_row").drop("_row")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all stored documents lie in packed sequences of 1024 tokens."""
    return packed_documents(read(spark, data_dir, "documents")).drop("ids")
