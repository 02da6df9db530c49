"""Find documents that contain benchmark passages, also in another order.

Greedy string tiling covers a benchmark item with pieces of a document: the
longest common run of words that is still free in both texts is marked, again
and again, down to runs of ``MIN_RUN`` words.  The share of the item's words
so covered tells how much of it the document contains; since tiles may lie in
any order, moving sentences around does not hide a copy.

Runs are found from seeds, rolling hashes of ``MIN_RUN`` words.  Benchmarks
are small beside a corpus: their seeds go to the documents in blocks of
``BLOCK_BYTES`` text, one pass over the corpus a block, so nothing is
shuffled and memory is bounded for a benchmark of any size.  Case of A-Z is
ignored.  An item of fewer than ``MIN_RUN`` words is found only where all its
words stand together in order; even a single word counts as such an item.
Null texts and empty ones match nothing.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm.tables import read, stored
from nextcart.llm.text_arrays import LEAN_SLICE_BYTES, RangeHash, Words, ngram_hashes, run_starts, slices, split_words

MIN_RUN = 5
MIN_COVERAGE = 0.6
BLOCK_BYTES = 8 << 20


def free_runs(free: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` free words begin."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[size:] == taken[: len(taken) - size])


def greedy_tiles(text: np.ndarray, item: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """``(text position, item position, length)`` of the tiles, longest first, then by position.

    The inputs are the word hashes of the two texts.  The longest length that
    free words of both still share is found by bisection, each try with one
    rolling hash; all tiles of that length are marked before the next one.
    Memory grows with the texts, however often their words repeat.
    """
    text_hash, item_hash = RangeHash(text), RangeHash(item)
    text_free, item_free = np.ones(len(text), dtype=bool), np.ones(len(item), dtype=bool)

    def shared(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Free runs of the text that the item has too, and all free runs of the item, with their hashes."""
        at, known = free_runs(text_free, size), free_runs(item_free, size)
        hashes, known_hashes = text_hash(at, at + size), item_hash(known, known + size)
        found = np.isin(hashes, known_hashes)
        return at[found], hashes[found], known, known_hashes

    tiles: list[tuple[int, int, int]] = []
    longest = min(len(text), len(item))
    while True:
        shortest = run - 1
        while shortest < longest:
            middle = (shortest + longest + 1) // 2
            if len(shared(middle)[0]):
                shortest = middle
            else:
                longest = middle - 1
        size = longest
        if size < run:
            return tiles
        at, hashes, known, known_hashes = shared(size)
        places: dict[int, deque[int]] = {}
        for j, value in zip(known.tolist(), known_hashes.tolist()):
            places.setdefault(value, deque()).append(j)
        end = 0
        for i, value in zip(at, hashes):
            if not places:
                break
            if i < end or value not in places:
                continue
            options = places[value]
            while options and not item_free[options[0] : options[0] + size].all():
                options.popleft()
            if options:
                j, end = options.popleft(), int(i) + size
                text_free[i:end] = item_free[j : j + size] = False
                tiles.append((int(i), j, size))
            if not options:
                del places[value]
        longest = size - 1


def equal_seeds(known: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal values, as positions in ``seeds`` and in the sorted ``known``."""
    low = np.searchsorted(known, seeds)
    found = np.searchsorted(known, seeds, side="right") - low
    return np.repeat(np.arange(len(seeds)), found), np.arange(found.sum()) - np.repeat(np.cumsum(found) - found - low, found)


class BenchmarkBlock:
    """The seeds of some benchmark items, sorted for lookup; shorter items have one seed of all their words."""

    def __init__(self, item_ids: list[int], texts: list[str | None], run: int = MIN_RUN):
        words = split_words(pa.array(texts, pa.string()), lower=True)
        hashes = words.hashes()
        at = run_starts(words, run)
        seeds = ngram_hashes(hashes, run)[at] if len(at) else np.zeros(0, dtype=np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.run, self.item_ids, self.sizes = run, item_ids, words.counts
        self.seeds, self.items = seeds[order], words.text_of[at][order]
        self.places = (at - words.first[words.text_of[at]])[order]
        self.words, self.first = hashes, words.first
        self.short = []
        for size in range(1, run):
            items = np.flatnonzero(words.counts == size)
            if len(items):
                seeds = ngram_hashes(hashes, size)[words.first[items]]
                order = np.argsort(seeds, kind="stable")
                self.short.append((size, seeds[order], items[order]))

    def short_matches(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """Like ``matches``, for the items shorter than a seed."""
        for size, known, items in self.short:
            at = run_starts(words, size)
            if not len(at):
                continue
            seeds = ngram_hashes(hashes, size)[at]
            hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, seeds), len(known) - 1)] == seeds)
            text, seeds = words.text_of[at[hit]], seeds[hit]
            order = np.lexsort((seeds, text))  # a text that repeats an item matches it once
            text, seeds = text[order], seeds[order]
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (seeds[1:] != seeds[:-1])
            place, entry = equal_seeds(known, seeds[new])
            for row, number in zip(text[new][place].tolist(), items[entry].tolist()):
                yield row, self.item_ids[number], 1.0, 1

    def matches(self, texts: pa.Array, min_coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """``(row, item id, coverage, tiles)`` of every text and item with enough in common."""
        words = split_words(texts, lower=True)
        hashes = words.hashes()
        yield from self.short_matches(words, hashes)
        at = run_starts(words, self.run)
        if not len(at) or not len(self.seeds):
            return
        seeds = ngram_hashes(hashes, self.run)[at]
        hit = self.seeds[np.minimum(np.searchsorted(self.seeds, seeds), len(self.seeds) - 1)] == seeds
        text, seeds = words.text_of[at[hit]], seeds[hit]
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        for row, shared in zip(text[starts].tolist(), np.split(seeds, starts[1:])):
            # Each seed counts once, so a text meets at most all seeds of the block.
            _, entry = equal_seeds(self.seeds, np.unique(shared))
            entry = entry[np.lexsort((self.places[entry], self.items[entry]))]
            for part in np.split(entry, np.flatnonzero(np.diff(self.items[entry])) + 1):
                number = int(self.items[part[0]])
                needed = min_coverage * self.sizes[number]
                # Tiles consist of shared seeds, so the words under seeds bound their coverage.
                if np.diff(self.places[part], append=1 << 40).clip(max=self.run).sum() < needed:
                    continue
                item = self.words[self.first[number] : self.first[number + 1]]
                tiles = greedy_tiles(hashes[words.first[row] : words.first[row + 1]], item, self.run)
                covered = sum(size for _, _, size in tiles)
                if covered >= needed:
                    yield row, self.item_ids[number], covered / self.sizes[number], len(tiles)


def benchmark_blocks(benchmark: DataFrame, run: int = MIN_RUN, block_bytes: int = BLOCK_BYTES) -> Iterator[BenchmarkBlock]:
    """The benchmark's items in blocks of bounded text, one at a time on the driver."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"].encode())
        if size >= block_bytes:
            yield BenchmarkBlock(ids, texts, run)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkBlock(ids, texts, run)


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, run: int = MIN_RUN) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` of every document that holds enough of a benchmark item."""
    spark, schema = docs.sparkSession, "doc_id long, item_id long, coverage double, tiles int"
    found = spark.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark, run):
        shared = spark.sparkContext.broadcast(block)

        def tiled(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, limit=LEAN_SLICE_BYTES):
                    rows = list(shared.value.matches(part.column("text"), min_coverage))
                    if rows:
                        row, items, coverage, tiles = zip(*rows)
                        columns = [part.column("doc_id").take(pa.array(row)), pa.array(items, pa.int64()), pa.array(coverage), pa.array(tiles, pa.int32())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "tiles"])

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(tiled, schema))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay.

    Each row is judged by its own text, also rows without ``doc_id`` or with
    the same one: they are told apart by a hash of id and text.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), benchmark, min_coverage)
    found = stored(found.select(F.col("doc_id").alias("contaminated_key")).distinct(), "contaminated")
    return docs.join(found, key == found["contaminated_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents that contain an item of the stored benchmark, with the share they contain."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
