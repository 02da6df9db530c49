"""Remove long strings that occur more than once, by induced suffix sorting around sampled anchors.

A string of ``LENGTH`` bytes that occurs twice holds the same sampled anchor in
both places: the ``ANCHOR`` bytes with the smallest hash inside it.  Only the
suffixes at anchors are sorted outright, by Spark's external sort, which
keeps what exceeds memory on disk.  Each sorted suffix carries the length of
the prefix that it has in common with its neighbour.  The suffixes that start
1, 2, 3 ... bytes before an anchor are not sorted anew: their classes are
induced from the step before, by splitting on the byte to the left and
merging where the common prefixes have become long enough.  Two suffixes in
one class at distance d share ``LENGTH`` bytes from d before the anchor on.

Anchors without a second occurrence are dropped before any text moves, and
equal documents count as one text.  An anchor with more than ``CROWD``
different surroundings is not gathered in one task: its strings are counted by
hash instead, as rows, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.llm.tables import read, stored
from nextcart.llm.text_arrays import RangeHash, slices, text_bytes

LENGTH = 400
ANCHOR = 32
CROWD = 20_000
BLOCK_ROWS = 20_000

_PLACE_BITS = np.uint64(30)  # a text may have up to a gigabyte

SURROUNDINGS = "anchor long, text_key binary, at long, low int, high int, left binary, right binary"
RANGES = "text_key binary, start long, end long"


def sampled_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For runs of strings with one anchor: its hash, text, place, and the least and most bytes before it.

    Every string of ``length`` bytes inside a text belongs to exactly one run.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty.astype(np.uint64), empty, empty, empty, empty
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = RangeHash(data)(places, places + ANCHOR)
    best = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[: len(best) - (width - reach)], best[width - reach :])
    starts = np.arange(len(best))
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + length <= offsets[text + 1]
    starts, text, anchor = starts[inside], text[inside], (best[inside] & np.uint64((1 << 30) - 1)).astype(np.int64)
    if not len(starts):
        return empty.astype(np.uint64), empty, empty, empty, empty
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(new[1:], len(anchor)) - 1
    at = anchor[new]
    return hashes[at], text[new], at - offsets[text[new]], at - starts[last], at - starts[new]


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """For each row of a byte matrix, how many leading bytes equal those of the row before."""
    out = np.zeros(len(rows), dtype=np.int64)
    differ = rows[1:] != rows[:-1]
    out[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def repeated_starts(anchors: np.ndarray, left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """``[row, d]`` is True if the string that starts ``d`` bytes before the row's anchor occurs in another row.

    Rows are sorted by anchor and ``right``, the bytes from the anchor on;
    ``left`` has the bytes before it, nearest first.  Strings start ``low`` to
    ``high`` bytes before.
    """
    new_anchor = np.diff(anchors, prepend=anchors[0]) != 0
    right_common = np.where(new_anchor, 0, common_prefixes(right))
    group = np.cumsum(new_anchor)
    keyed = np.concatenate([group.astype(">u4").view(np.uint8).reshape(-1, 4), left], axis=1)
    by_left = np.argsort(np.ascontiguousarray(keyed).view(f"V{keyed.shape[1]}").ravel(), kind="stable")
    left_common = common_prefixes(keyed[by_left]) - 4  # below 0 where the anchor changes
    found = np.zeros((len(anchors), left.shape[1] + 1), dtype=bool)
    left_class = np.empty(len(anchors), dtype=np.int64)
    for before in range(int(low.min()), int(high.max()) + 1):
        active = np.flatnonzero((low <= before) & (before <= high))
        left_class[by_left] = np.cumsum(left_common < before)
        both = left_class[active] * (len(anchors) + 1) + np.cumsum(right_common < length - before)[active]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        found[active[order[1:][same]], before] = True
        found[active[order[:-1][same]], before] = True
    return found


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Binary values as rows of equal width, filled up with zeros."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"\0", dtype=np.uint8)
    at = offsets[:-1, None] + np.arange(width)
    return np.where(at < offsets[1:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def _spans(keys: pa.Array, row: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Runs of neighbouring starts, as removed ranges of their texts."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(start) != 1)
    last = np.append(np.flatnonzero(new)[1:], len(row)) - 1 if len(row) else np.zeros(0, dtype=np.int64)
    columns = [keys.take(pa.array(row[new])), pa.array(start[new].astype(np.int64)), pa.array(start[last].astype(np.int64) + length)]
    return pa.RecordBatch.from_arrays(columns, ["text_key", "start", "end"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in blocks that never cut an anchor's rows apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _runs(part: pa.RecordBatch) -> tuple[np.ndarray, list[pa.Array]]:
    """The row and the fields of every run in the column ``runs``."""
    lists = part.column("runs")
    row = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy())
    return row, lists.flatten().flatten()


def _gathered(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, step: int) -> pa.Array:
    """Binary values of ``sizes`` bytes of ``data``, from ``first`` on forwards (1) or backwards (-1)."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(first, sizes) + step * (np.arange(total[-1]) - np.repeat(total[:-1], sizes))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(total), pa.py_buffer(data[at])]).cast(pa.binary())


def _induced_ranges(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Repeated ranges, by induced sorting of what surrounds each anchor."""

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                data, offsets = text_bytes(part.column("text"))
                row, (anchor, at, low, high) = _runs(part)
                place = offsets[row] + at.to_numpy()
                left = _gathered(data, place - 1, high.to_numpy().astype(np.int64), -1)
                right = _gathered(data, place, length - low.to_numpy().astype(np.int64), 1)
                columns = [anchor, part.column("text_key").take(pa.array(row)), at, low, high, left, right]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "text_key", "at", "low", "high", "left", "right"])

    def induced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            column = {name: table.column(name).combine_chunks() for name in table.column_names}
            low, high, at = (column[name].to_numpy().astype(np.int64) for name in ("low", "high", "at"))
            left, right = _matrix(column["left"], length - ANCHOR), _matrix(column["right"], length)
            found = repeated_starts(column["anchor"].to_numpy(), left, right, low, high, length)
            row, before = np.nonzero(found[:, ::-1])
            yield _spans(column["text_key"], row, at[row] - (found.shape[1] - 1 - before), length)

    rows = texts.join(runs, ["row_id", "text_key"]).select("text", "text_key", "runs").mapInArrow(surroundings, SURROUNDINGS)
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "anchor").sortWithinPartitions("anchor", "right").mapInArrow(induced, RANGES)


def _counted_ranges(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Repeated ranges, by counting the strings around each anchor by hash."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                row, (_, at, low, high) = _runs(part)
                sizes = (high.to_numpy() - low.to_numpy() + 1).astype(np.int64)
                first = at.to_numpy() - high.to_numpy()
                start = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                row = np.repeat(row, sizes)
                hashes = RangeHash(data)(offsets[row] + start, offsets[row] + start + length)
                columns = [pa.array(hashes.view(np.int64)), part.column("text_key").take(pa.array(row)), pa.array(start)]
                yield pa.RecordBatch.from_arrays(columns, ["string", "text_key", "start"])

    found = texts.join(runs, ["row_id", "text_key"]).select("text", "text_key", "runs").mapInArrow(strings, "string long, text_key binary, start long")
    repeated = found.withColumn("n", F.count("*").over(Window.partitionBy("string"))).where("n > 1")
    return repeated.select("text_key", "start", (F.col("start") + length).alias("end"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    Removed is every UTF-8 byte covered by a string of ``length`` bytes that
    also starts elsewhere, in the same or another document, judged on the
    input; strings never run from one document into the next.  ``kept`` has
    the other bytes.  A null text is empty.  Equal rows are two documents.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    row_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    texts = docs.select("doc_id", row_id.alias("row_id"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("text_key"))

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                anchor, row, at, low, high = sampled_anchors(*text_bytes(part.column("text")), length)
                own = [part.column(name).take(pa.array(row)) for name in ("row_id", "text_key")]
                columns = [pa.array(anchor.view(np.int64)), *own, pa.array(at), pa.array(low, pa.int32()), pa.array(high, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "row_id", "text_key", "at", "low", "high"])

    def without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                lists = part.column("ranges")
                row = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
                start, end = (field.to_numpy() for field in lists.flatten().flatten())
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, offsets[row] + start, 1)
                np.add.at(change, np.minimum(offsets[row] + end, offsets[row + 1]), -1)
                covered = np.cumsum(change[:-1]) > 0
                begins = covered.copy()
                begins[1:] &= ~covered[:-1]
                edges = offsets[:-1][np.diff(offsets) > 0]
                begins[edges] = covered[edges]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) for flags in (covered, begins))
                kept_offsets = np.concatenate([[0], np.cumsum(~covered)])[offsets]
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[~covered])])
                columns = [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), kept.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    anchors = texts.mapInArrow(anchor_rows, "anchor long, row_id string, text_key binary, at long, low int, high int")
    once = anchors.groupBy("anchor", "text_key", "at", "low", "high").agg(F.min("row_id").alias("row_id"))
    shared = stored(once.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1"), "shared-anchors")

    def runs(rows: DataFrame) -> DataFrame:
        return rows.groupBy("row_id", "text_key").agg(F.collect_list(F.struct("anchor", "at", "low", "high")).alias("runs"))

    ranges = _induced_ranges(texts, runs(shared.where(F.col("n") <= CROWD)), length)
    crowded = shared.where(F.col("n") > CROWD)
    if crowded.head(1):
        ranges = ranges.unionAll(_counted_ranges(texts, runs(crowded), length))
    # All of a text that several documents have is repeated, if it is long enough.
    sizes = texts.groupBy("text_key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("end"))
    copies = sizes.where((F.col("n") > 1) & (F.col("end") >= length)).select("text_key", F.lit(0).cast("long").alias("start"), "end")
    marks = ranges.unionAll(copies).groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    marked = texts.select("row_id", "text_key").distinct().join(marks, "text_key")
    whole = texts.join(marked, ["row_id", "text_key"], "left").select("doc_id", "text", "ranges")
    return whole.mapInArrow(without_ranges, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stored document loses to strings of 400 bytes that occur elsewhere, with a digest of what stays."""
    cleaned = remove_repeated_strings(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
