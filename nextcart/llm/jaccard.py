"""Exact join of documents whose word n-grams overlap, by partitioning the universe of n-grams.

Two sets of similar size with Jaccard similarity ``s`` or more differ in at
most ``H`` elements.  If a hash deals all possible elements into more than
``H`` segments, then at least one segment has the same subset in both sets, by
the pigeonhole principle.  So each document is indexed by hashes of its
segments' subsets, and only documents with a common one are compared.

* Sizes are cut into bands, each with its own ``H`` and segments; a document is
  indexed in its own band and, where smaller partners can lie there, in the
  band below.
* Small sets would have segments of a few elements, which also match by
  chance.  Bands up to ``DELETION_SIZE`` therefore use half as many, larger
  segments that may differ in one element: their subsets are indexed with
  each one-element deletion too.
* Each band has ``spare`` segments beyond the pigeonhole, so every document may
  leave out as many.  They are allocated by cost: left out are the subsets of
  the fewest elements, which unrelated documents share most.  A document leaves
  out all its subsets up to some size or none of that size, and never more than
  the spare segments, so no link is ever lost.

Large groups are linked without comparing all pairs.  First each document is
compared with one partner, the smallest id that it meets most often; verified
links give first components.  Only subsets that different components share are
still open.  Thousands of documents can have such a subset in common without any
link, such as short texts around one standard passage.  So two open documents are
compared only if they also share one of their rarest n-grams: similar sets that
agreed in none of those would have too many elements to differ in.  Around a text
with thousands of copies, some too far from each other to be linked, even these
are many.  They are described by what they differ in from one reference, and
compared only if they share a rare difference.  Every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.llm.components import components
from nextcart.llm.tables import read, stored
from nextcart.llm.text_arrays import LEAN_SLICE_BYTES, SLICE_ROWS, mix, ngram_hashes, run_starts, slices, split_words

DELETION_SIZE = 40
BAND_GROWTH = 1.5
LEFT_OUT_SIZE = 2  # elements of the largest subsets that may be left out
PAIRED_AT_ONCE = 32  # open documents with a rare n-gram in common; more are compared by a reference

_HASH_BITS = np.uint64(52)
_HASH_MASK = (1 << 52) - 1


@dataclass(frozen=True)
class Band:
    """One range of set sizes with its segments."""

    low: int
    high: int
    segments: int
    spare: int
    deletions: bool


@lru_cache
def size_bands(similarity: tuple[int, int], largest: int) -> list[Band]:
    """Bands that cover all sizes up to ``largest``."""
    a, b = similarity
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_GROWTH))
        if low == 1:
            high = max(1, a // (b - a)) if a < b else largest  # up to here similar sets are equal
        # The smaller set has at most `high` elements, the larger at most high * b / a.
        differ = high * (b - a) // a
        deletions = 0 < differ and high <= DELETION_SIZE
        needed = differ // 2 + 1 if deletions else differ + 1
        spare = 0 if differ == 0 else 1 + needed // 12
        bands.append(Band(low, high, needed + spare, spare, deletions))
        low = high + 1
    return bands


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text in a row, and the texts' ``len + 1`` offsets in them.

    A text of fewer than ``n`` words has one element, its whole sequence of
    words; one without words has none.  Case of A-Z is ignored.
    """
    words = split_words(texts, lower=True)
    hashes, text = words.hashes(), words.text_of
    at = run_starts(words, n)
    elements = [ngram_hashes(hashes, n)[at] if len(at) else np.zeros(0, dtype=np.uint64)]
    rows = [text[at]]
    for size in range(1, n):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            elements.append(ngram_hashes(hashes, size)[words.first[short]] + np.uint64(size))
            rows.append(short)
    keys = np.unique((np.concatenate(rows).astype(np.uint64) << _HASH_BITS) | (np.concatenate(elements) >> np.uint64(12)))
    starts = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << _HASH_BITS)
    return keys & np.uint64(_HASH_MASK), np.append(starts, len(keys))


def _band_signatures(elements: np.ndarray, sizes: np.ndarray, rows: np.ndarray, band: Band, number: int):
    """``(signature, row)`` of the sets ``rows`` in one band; ``elements`` are those rows' elements one after another."""
    owner = np.repeat(np.arange(len(rows)), sizes)
    seed = np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    cell = owner * band.segments + (mix(elements ^ seed) % np.uint64(band.segments)).astype(np.int64)
    value = mix(elements + seed)
    total = np.zeros(len(rows) * band.segments, dtype=np.uint64)
    np.add.at(total, cell, value)
    count = np.bincount(cell, minlength=len(total))
    name = mix(np.arange(len(total), dtype=np.uint64) % np.uint64(band.segments) + seed)
    signature, at = mix(total ^ name), np.arange(len(total))
    if band.deletions:
        signature = np.concatenate([signature, mix((total[cell] - value) ^ name[cell])])
        at = np.concatenate([at, cell])
    # The smallest subsets are left out, as long as a row's are no more than the spare segments.
    # With deletions the partner's equal subset may have one element more or less.
    margin = int(band.deletions)
    sizes_of_row = count.reshape(len(rows), band.segments)
    limit = np.full(len(rows), -1)
    for size in range(LEFT_OUT_SIZE + 1 - margin):
        limit[(sizes_of_row <= size + margin).sum(axis=1) <= band.spare] = size
    left_out = count <= np.repeat(limit, band.segments)
    keep = ~left_out[at]
    return signature[keep], rows[at[keep] // band.segments]


def document_signatures(elements: np.ndarray, offsets: np.ndarray, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The ``(signature, row)`` pairs of all sets, given as by ``ngram_sets``."""
    sizes = np.diff(offsets)
    a, b = similarity
    bands = size_bands(similarity, 1 << max(8, int(sizes.max(initial=1)).bit_length()))
    signatures, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for number, band in enumerate(bands):
        # In the band itself, or above it with room for a smaller partner inside.
        rows = np.flatnonzero((sizes >= band.low) & (a * sizes <= b * band.high))
        if len(rows):
            inside = np.arange(sizes[rows].sum()) + np.repeat(offsets[rows] - np.cumsum(sizes[rows]) + sizes[rows], sizes[rows])
            found, owner = _band_signatures(elements[inside], sizes[rows], rows, band, number)
            signatures.append(found)
            owners.append(owner)
    return np.concatenate(signatures), np.concatenate(owners)


def indexed(docs: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """``doc_id, signature, size`` of every subset by which a document is found, and of its whole set.

    Only the row of the whole set has a ``size``.  Every document has that row,
    also one without id or words, whose signature then means nothing.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=LEAN_SLICE_BYTES):
                elements, offsets = ngram_sets(part.column("text"), n)
                sizes, ids = np.diff(offsets), part.column("doc_id")
                signatures, owner = document_signatures(elements, offsets, similarity)
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                signatures, owner = signatures[named[owner]], owner[named[owner]]
                # Sets without partners are spread by their place and id, not gathered under one signature.
                alone = mix(ids.fill_null(0).to_numpy().astype(np.uint64) * np.uint64(SLICE_ROWS) + np.arange(len(ids), dtype=np.uint64))
                whole = np.where((sizes > 0) & named, _set_names(elements, offsets), alone.view(np.int64))
                size = np.concatenate([np.zeros(len(owner), dtype=np.int64), sizes])
                columns = [ids.take(pa.array(np.concatenate([owner, np.arange(len(ids))]))), pa.array(np.concatenate([signatures.view(np.int64), whole]))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(size, mask=np.arange(len(size)) < len(owner))], ["doc_id", "signature", "size"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, signature long, size long")


def _set_names(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(elements), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def set_elements(texts: DataFrame, n: int) -> DataFrame:
    """``doc_id, version, size, element`` of every n-gram of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=LEAN_SLICE_BYTES):
                elements, offsets = ngram_sets(part.column("text"), n)
                sizes = np.diff(offsets)
                row = np.repeat(np.arange(len(sizes)), sizes)
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(_set_names(elements, offsets)[row]), pa.array(sizes[row])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(elements.view(np.int64))], ["doc_id", "version", "size", "element"])

    return texts.select("doc_id", "text").mapInArrow(rows, "doc_id long, version long, size long, element long")


def pairs_by_rare_elements(texts: DataFrame, component_of: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """``u, v``: documents of different components that may be similar, by their rarest n-grams.

    ``component_of`` has ``doc_id, component`` for the documents to pair.  With
    ``s = a / b``, sets of sizes ``x >= y`` share at least ``s * x`` and
    ``2 * s / (1 + s) * y`` elements if they are similar.  Whatever the order of
    elements, they then have a common one among the first ``x - s * x + 1`` of the
    larger and the first ``y - 2 * s / (1 + s) * y + 1`` of the smaller set.
    Documents that meet at an element with few others are paired at once, the
    rest by what they differ in from a reference.
    """
    a, b = similarity
    elements = set_elements(texts, n)
    frequent = elements.groupBy("element").agg(F.count("*").alias("frequency")).where("frequency > 1")
    # Elements that occur once are the rarest, so places are counted from the other end.
    commonest = Window.partitionBy("doc_id", "version").orderBy(F.desc("frequency"), F.desc("element"))
    size = F.col("size")
    first = (
        elements.join(frequent, "element")
        .withColumn("place", size - F.dense_rank().over(commonest) + 1)
        .where(F.col("place") <= size - F.ceil(size * a / b - 1e-6) + 1)
        .withColumn("early", F.col("place") <= size - F.ceil(size * (2 * a) / (a + b) - 1e-6) + 1)
        .join(component_of, "doc_id")
        .select("doc_id", "element", "size", "early", "component")
    )
    first = stored(first, "rarest-elements")
    groups = first.groupBy("element").agg(
        F.count("*").alias("members"), F.min("component").alias("_low"), F.max("component").alias("_high"), F.min("doc_id").alias("reference")
    )
    groups = stored(groups.where("_low < _high").select("element", "members", "reference"), "shared-rare-elements")
    few = first.join(groups.where(F.col("members") <= PAIRED_AT_ONCE), "element", "left_semi")
    may_be_similar = ((F.col("x.size") >= F.col("y.size")) & F.col("y.early") & (F.col("x.size") * a <= F.col("y.size") * b)) | (
        (F.col("y.size") >= F.col("x.size")) & F.col("x.early") & (F.col("y.size") * a <= F.col("x.size") * b)
    )
    apart = (F.col("x.doc_id") > F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component"))
    met = few.alias("x").join(few.alias("y"), (F.col("x.element") == F.col("y.element")) & apart & may_be_similar)
    many = first.join(groups.where(F.col("members") > PAIRED_AT_ONCE), "element").select("doc_id", "reference").distinct()
    by_reference = pairs_by_reference(stored(many, "references"), texts, component_of, n, similarity)
    return met.select(F.col("x.doc_id").alias("u"), F.col("y.doc_id").alias("v")).unionAll(by_reference).distinct()


def pairs_by_reference(references: DataFrame, texts: DataFrame, component_of: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """``u, v``: documents with a common reference document that may be similar, without comparing all of them.

    ``references`` has ``doc_id, reference``.  Each set is described by its
    difference, the elements that only it or only the reference has.  Two sets
    differ in as many elements as their differences do, which similar sets of
    sizes ``x`` and ``y`` do in at most ``t * (x + y)``, with ``t = (b - a) / (a + b)``.

    * If two differences together have no more elements than that, both sets are
      similar to the reference, and their links to it join them.
    * Otherwise they have at least half the excess in common.  So they share one
      of their rarest elements, and at least one set is not similar to the
      reference.  What many copies of a text have in common is in no difference.
    """
    a, b = similarity
    t = (b - a) / (a + b)
    rows = stored(differences(references, texts, n, similarity), "reference-differences")
    near = rows.where("element is null and doc_id <> reference")
    to_reference = near.select(F.greatest("doc_id", "reference").alias("u"), F.least("doc_id", "reference").alias("v"))

    frequent = rows.where("element is not null").groupBy("base", "element").agg(F.count("*").alias("frequency")).where("frequency > 1")
    commonest = Window.partitionBy("base", "doc_id", "version").orderBy(F.desc("frequency"), F.desc("element"))
    placed = (
        rows.join(frequent, ["base", "element"])
        .withColumn("place", F.col("differ") - F.dense_rank().over(commonest) + 1)
        # Similar sets differ in at most (b - a) / a of either one's size.
        .where(F.col("place") <= F.col("size") * (b - a) / a + 1 + 1e-6)
        # The bound for partners that are not similar to the reference.
        .withColumn("early", F.col("place") <= (F.col("differ") + t * (F.col("size") - F.col("base_size"))) / 2 + 1 + 1e-6)
        .where("early or not near")
        .join(component_of, "doc_id")
        .select("base", "element", "doc_id", "component", "size", "differ", "place", "near", "early")
    )
    placed = stored(placed, "rare-differences")
    x, y = placed.where("not near").alias("x"), placed.where("early").alias("y")
    common = F.greatest(F.lit(1), F.ceil((F.col("x.differ") + F.col("y.differ") - t * (F.col("x.size") + F.col("y.size"))) / 2 - 1e-6))
    met = x.join(
        y,
        (F.col("x.base") == F.col("y.base"))
        & (F.col("x.element") == F.col("y.element"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.col("y.near") | (F.col("x.early") & (F.col("x.doc_id") > F.col("y.doc_id"))))
        & (F.col("x.place") + common <= F.col("x.differ") + 1)
        & (F.col("y.place") + common <= F.col("y.differ") + 1),
    )
    return met.select(F.greatest("x.doc_id", "y.doc_id").alias("u"), F.least("x.doc_id", "y.doc_id").alias("v")).unionAll(to_reference)


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left = texts.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u"))
    right = texts.select(F.col("doc_id").alias("v"), F.col("text").alias("text_v"))
    return pairs.join(left, "u").join(right, "v").select("u", "v", "text_u", "text_v")


def _pair_sets(batches: Iterator[pa.RecordBatch], n: int):
    """Slices of text pairs, with the n-gram sets of both sides and their elements marked with the row."""
    for batch in batches:
        for half in slices(batch, "text_u", LEAN_SLICE_BYTES):
            for part in slices(half, "text_v", LEAN_SLICE_BYTES):
                sets = [ngram_sets(part.column(c), n) for c in ("text_u", "text_v")]
                keys = [e | (np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(o)) << _HASH_BITS) for e, o in sets]
                yield part, sets, keys


def differences(references: DataFrame, texts: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """The elements that only a document or only its reference has, one a row.

    ``version`` and ``base`` name the document's and the reference's set,
    ``size`` and ``base_size`` are their sizes, ``differ`` counts the
    difference, and ``near`` says whether the two are similar.  Similar ones
    have one more row, without element.
    """
    a, b = similarity

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, keys in _pair_sets(batches, n):
            only = np.setxor1d(*keys, assume_unique=True)
            row = (only >> _HASH_BITS).astype(np.int64)
            differ = np.bincount(row, minlength=len(part))
            size, base_size = (np.diff(offsets) for _, offsets in sets)
            near = (a + b) * differ <= (b - a) * (size + base_size)
            similar = np.flatnonzero(near)
            element = np.concatenate([(only & np.uint64(_HASH_MASK)).view(np.int64), np.zeros(len(similar), dtype=np.int64)])
            missing = np.arange(len(element)) >= len(only)
            row = np.concatenate([row, similar])
            names = [_set_names(*one) for one in sets]
            columns = [part.column("u").take(pa.array(row)), part.column("v").take(pa.array(row)), pa.array(element, mask=missing)]
            columns += [pa.array(values[row]) for values in (*names, size, base_size, differ, near)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "reference", "element", "version", "base", "size", "base_size", "differ", "near"])

    pairs = references.select(F.col("doc_id").alias("u"), F.col("reference").alias("v"))
    schema = "doc_id long, reference long, element long, version long, base long, size long, base_size long, differ long, near boolean"
    return _with_texts(pairs, texts).mapInArrow(rows, schema)


def verified(pairs: DataFrame, texts: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """The ``u, v`` of ``pairs`` whose texts are similar enough."""
    a, b = similarity

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, keys in _pair_sets(batches, n):
            common = np.intersect1d(*keys, assume_unique=True) >> _HASH_BITS
            both = np.bincount(common.astype(np.int64), minlength=len(part))
            union = np.diff(sets[0][1]) + np.diff(sets[1][1]) - both
            yield part.select(["u", "v"]).filter(pa.array((b * both >= a * union) & (both > 0)))

    return _with_texts(pairs.select("u", "v"), texts).mapInArrow(check, "u long, v long")


def similar_components(docs: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked if their sets of ``n``-grams have at least the given
    similarity, a fraction (part, whole).  ``component_id`` is the smallest id
    that links lead to, the document's own if it has none.  Documents without
    words or without id are linked with nothing; rows that repeat an id count
    as one document, so their texts' links are joined.
    """
    together = Window.partitionBy("signature")
    rows = indexed(docs, n, similarity).withColumn("first", F.min("doc_id").over(together)).withColumn("_last", F.max("doc_id").over(together))
    met = (F.col("first") < F.col("_last")) & F.coalesce(F.col("size") > 0, F.lit(True)) & F.col("doc_id").isNotNull()
    index = stored(rows.withColumn("shared", F.coalesce(met, F.lit(False))).where("shared or size is not null").drop("_last"), "shared-subsets")
    sizes = index.where("size is not null").select("doc_id", "size", F.col("signature").alias("version"))
    shared = index.where("shared").select("doc_id", "signature", "first")
    texts = stored(docs.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "compared-texts")

    met = shared.where("first < doc_id").groupBy("doc_id", "first").count()
    partner = met.groupBy("doc_id").agg(F.max(F.struct("count", -F.col("first"))).alias("m"))
    pairs = partner.select(F.col("doc_id").alias("u"), (-F.col("m.col2")).alias("v"))
    links = stored(verified(pairs, texts, n, similarity), "first-links")
    grouped = components(links)

    placed = shared.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    crossed = placed.groupBy("signature").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    still_open = placed.join(crossed, "signature", "left_semi").select("doc_id", "component").distinct()
    # Of equal sets in one component, one stands for all.
    alike = still_open.join(sizes, "doc_id").groupBy("component", "version").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored(alike.select("doc_id", "component").distinct(), "open-documents")
    rest = stored(pairs_by_rare_elements(texts.join(chosen, "doc_id", "left_semi"), chosen, n, similarity), "remaining-pairs")
    more = stored(verified(rest, texts, n, similarity), "further-links")
    final = components(links.unionAll(more)).withColumnRenamed("node", "doc_id") if more.head(1) else grouped.withColumnRenamed("node", "doc_id")
    return sizes.join(final, "doc_id", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, n: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """The document with the smallest id of every component; all columns stay."""
    groups = similar_components(docs, n, similarity).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the stored documents whose runs of four words are 85 per cent alike."""
    return similar_components(read(spark, data_dir, "documents"), 4, (85, 100))
