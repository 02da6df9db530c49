"""Remove passages that an earlier document already has, with difference-cover anchors.

A passage repeats if a window of ``WINDOW`` words also starts in a document
with a smaller id.  Hashing every window of a corpus would shuffle one row per
word.  Instead, shorter anchors are hashed, and only at word positions whose
remainder modulo ``PERIOD`` is in ``COVER``.  The cover's differences give every
remainder, so however two equal windows are aligned, some shared anchor inside
them starts at a cover position in both documents.  A document's windows are
looked at in full only around anchors that another document has too.

Both steps aggregate by hash: the work grows with the number of words, not
with the pairs of documents that share a passage, and a passage found in
a third of all documents is a row per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.llm.tables import read
from nextcart.llm.text_arrays import Words, join_words, listed, ngram_hashes, run_starts, slices, split_words

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
NO_ID = -(1 << 63)  # stands for a missing doc_id inside the job, so that both joins share one shuffle of the texts


def _distinct(hashes: np.ndarray, rows: np.ndarray, part: pa.RecordBatch, name: str) -> pa.RecordBatch:
    """One row for each different hash of a document."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), part.column("doc_id").take(pa.array(rows[new]))], [name, "doc_id"])


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors at cover positions."""
    size = window - PERIOD + 1
    at = run_starts(words, size)
    at = at[np.isin((at - words.first[words.text_of[at]]) % PERIOD, COVER)]
    return at, ngram_hashes(words.hashes(), size)[at] if len(at) else np.zeros(0, dtype=np.uint64)


def _hash_lists(shared: DataFrame, name: str) -> DataFrame:
    return shared.groupBy("doc_id").agg(F.collect_set(name).alias(name))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document.

    Removed are the words covered by a window that starts in a document with
    a smaller ``doc_id`` too, judged on the input.  ``kept_text`` has the other
    words joined by one space.  A null text has no words; a document without
    id, or with fewer words than a window, stays whole.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                at, hashes = _anchors(words, window)
                yield _distinct(hashes, words.text_of[at], part, "anchor")

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                at, hashes = _anchors(words, window)
                near = np.zeros(len(words.starts) + PERIOD, dtype=bool)
                shared = at[listed(hashes, words.text_of[at], part.column("anchor"))]
                for back in range(PERIOD):
                    near[shared - back] = True  # before the text's start it marks the text before, where it does no harm
                starts = run_starts(words, window)
                starts = starts[near[starts]]
                found = ngram_hashes(words.hashes(), window)[starts] if len(starts) else np.zeros(0, dtype=np.uint64)
                yield _distinct(found, words.text_of[starts], part, "passage")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                starts = run_starts(words, window)
                change = np.zeros(len(words.starts) + window + 1, dtype=np.int64)
                if len(starts) and part.column("passage").null_count < len(part):
                    hashes = ngram_hashes(words.hashes(), window)[starts]
                    repeated = starts[listed(hashes, words.text_of[starts], part.column("passage"))]
                    change[repeated] += 1
                    change[repeated + window] -= 1
                keep = np.cumsum(change)[: len(words.starts)] == 0
                kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
                columns = [part.column("doc_id"), pa.array(words.counts), pa.array(words.counts - kept), join_words(words, keep).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    known = docs.where(F.col("doc_id") != NO_ID)
    by_anchor, by_passage = Window.partitionBy("anchor"), Window.partitionBy("passage")
    anchors = known.mapInArrow(anchor_rows, "anchor long, doc_id long")
    shared = anchors.withColumn("_low", F.min("doc_id").over(by_anchor)).withColumn("_high", F.max("doc_id").over(by_anchor)).where("_low < _high")
    around = docs.join(_hash_lists(shared, "anchor"), "doc_id").select("doc_id", "text", "anchor")
    passages = around.mapInArrow(window_rows, "passage long, doc_id long")
    repeated = passages.withColumn("_low", F.min("doc_id").over(by_passage)).where("_low < doc_id")
    marked = docs.join(_hash_lists(repeated, "passage"), "doc_id", "left").select("doc_id", "text", "passage")
    cleaned = marked.mapInArrow(removed, "doc_id long, n_words long, n_removed long, kept_text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stored document loses to earlier documents, with a digest of the text that stays."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
