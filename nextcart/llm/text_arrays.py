"""Words and hashes of a whole Arrow text column at once.

The text operators tokenise and hash every document.  These helpers do it on
the column's byte buffer with NumPy, so the cost per word is a few array
operations and not a Python object.  Text is handled in slices of a few
megabytes, which bounds a task's memory; only a single document longer than
a slice takes more.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
LEAN_SLICE_BYTES = 1 << 20  # for steps that hold many numbers for each byte of text

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)

# Words are separated by space and the control characters 9 to 13.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}

SLICE_ROWS = 4096


def return_free_memory() -> None:
    """Give the system back what this process has freed; Spark reuses Python workers for later stages."""
    for base in _powers:
        _powers[base] = np.ones(1, dtype=np.uint64)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of at most ``SLICE_ROWS`` rows and about ``limit`` bytes of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < len(batch):
        before = total[start - 1] if start else 0
        end = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(total, before + limit, side="right"))))
        yield batch.slice(start, end - start)
        start = end
    return_free_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the ``n + 1`` offsets of its rows; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


class RangeHash:
    """64-bit hashes of arbitrary ranges of one buffer, of bytes or of word hashes, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _power_table(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class Words:
    """The words of several texts: byte ranges, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return RangeHash(self.data)(self.starts, self.ends)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of a text column; ``lower`` folds A-Z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]  # words never run from one text into the next
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes; text borders are the caller's."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    factor = 1
    for j in range(n):
        out += words[j : j + size] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(out)


def run_starts(words: Words, n: int) -> np.ndarray:
    """Positions at which a run of ``n`` words fits into its own text."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return np.flatnonzero(room >= n)


def join_words(words: Words, keep: np.ndarray) -> pa.LargeStringArray:
    """Each text's kept words, joined by one space."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep] + 1
    total = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.append(words.data, np.uint8(0x20))[np.arange(total[-1]) + np.repeat(starts - total[:-1], lengths)]
    joined[total[1:] - 1] = 0x20
    kept_before = np.concatenate([[0], np.cumsum(keep)])[words.first]
    offsets = total[kept_before]
    filled = np.diff(offsets) > 0
    joined = np.delete(joined, offsets[1:][filled] - 1)  # no space after a text's last word
    offsets = offsets - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined))


def listed(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """True for each value that the list of its owner (a row number) contains; a null list is empty."""
    lists = lists.cast(pa.large_list(pa.int64()))
    items = lists.flatten().to_numpy().view(np.uint64)
    row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    spread = np.uint64(_BASE)
    return np.isin(values + owner.astype(np.uint64) * spread, items + row.astype(np.uint64) * spread)
