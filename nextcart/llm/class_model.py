"""Score texts with a class-based bigram language model.

Every word belongs to a class.  A text's probability is that of each class
after the one before it, times that of each word within its class.  Exchange
clustering finds the classes: word by word, it moves each to the class in which
the training text becomes most likely.

All words of the training documents are counted, however rare.  A word that
makes up at least one in ``SHARE`` of them is clustered on its own, so there are
never more than ``SHARE`` of those, and they fit into every task.  Rarer words
follow their ending: words that end in the same letters are clustered together,
which also gives words never seen before a class.  How likely a rare word is
within its class still depends on its own count, joined from the table of all
words.

Words are runs of characters other than space and the control characters 9 to
13, with A-Z in lower case, and are told apart by 64-bit hashes.  Each document
ends with one more token, which forms its own class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm.tables import read, stored
from nextcart.llm.text_arrays import LEAN_SLICE_BYTES, Words, mix, slices, split_words

SHARE = 1 << 16
ENDINGS = 1 << 12
ENDING_BYTES = 3
CLASSES = 64  # the last is that of the document's end
ROUNDS = 12
SETTLED = 0.001  # stop once a round gains less than this share of the log probability


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: all words' counts as a table, and what every task needs as arrays."""

    counts: DataFrame  # word, ending, n
    words: np.ndarray  # hashes of the frequent words, ascending
    word_counts: np.ndarray
    classes: np.ndarray  # of the frequent words, then of the endings, then of the end
    transitions: np.ndarray  # log10 probability of each class (column) after each (row)
    class_sizes: np.ndarray  # log10 of what the counts in each class, plus one each, add up to
    tokens: int
    vocabulary: int
    documents: int


def endings(words: Words) -> np.ndarray:
    """A number below ``ENDINGS`` for the last letters of every word."""
    value = np.zeros(len(words.ends), dtype=np.uint64)
    for back in range(1, ENDING_BYTES + 1):
        there = words.ends - words.starts >= back
        value = value * np.uint64(256) + np.where(there, words.data[np.maximum(words.ends - back, 0)], 0)
    return (mix(value) % np.uint64(ENDINGS)).astype(np.int64)


def find_words(hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place among the frequent ones, and whether it is one of them."""
    if not len(frequent):
        return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return at, frequent[at] == hashes


def _chains(words: Words, units: np.ndarray, end: int) -> np.ndarray:
    """All texts' units in a row, one ``end`` before the first text and after each."""
    return np.concatenate([[end], np.insert(units, words.first[1:], end)])


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word, ending, n`` of every word in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(text), lower=True)
                hashes, first, n = np.unique(words.hashes(), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(endings(words)[first]), pa.array(n)], ["word", "ending", "n"]
                )

    found = docs.select(text).mapInArrow(count, "word long, ending long, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, text: str, frequent: np.ndarray) -> DataFrame:
    """``before, after, n``: how often one unit follows another; a unit is a frequent word, an ending or the end."""
    end = len(frequent) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(text), lower=True)
                at, known = find_words(words.hashes(), frequent)
                chain = _chains(words, np.where(known, at, len(frequent) + endings(words)), end)
                pairs, n = np.unique(chain[:-1] * (end + 1) + chain[1:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    found = docs.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return found.select(F.expr(f"pair div {end + 1}").alias("before"), (F.col("pair") % (end + 1)).alias("after"), "n")


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1.0))


def likelihood(matrix: np.ndarray) -> float:
    """The part of the training text's log probability that depends on the classes."""
    return float(_x_log_x(matrix).sum() - _x_log_x(matrix.sum(axis=0)).sum() - _x_log_x(matrix.sum(axis=1)).sum())


def best_class(matrix: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, repeats: float) -> int:
    """The class in which a unit makes the text most likely; moves the unit there in ``matrix``.

    ``matrix`` counts class pairs, ``after`` and ``before`` the classes next
    to the unit, and ``repeats`` how often it follows itself.  The last class
    is never a choice.
    """

    def shift(to: int, sign: int) -> None:
        matrix[to] += sign * after
        matrix[:, to] += sign * before
        matrix[to, to] += sign * repeats

    shift(own, -1)
    nexts, lasts = np.flatnonzero(after), np.flatnonzero(before)
    rows, columns, corner = matrix[:, nexts], matrix[lasts].T, np.diag(matrix)
    gain = (_x_log_x(rows + after[nexts]) - _x_log_x(rows)).sum(axis=1) + (_x_log_x(columns + before[lasts]) - _x_log_x(columns)).sum(axis=1)
    # The unit's pairs with its own class fall into one cell.
    gain += _x_log_x(corner + after + before + repeats) + _x_log_x(corner) - _x_log_x(corner + after) - _x_log_x(corner + before)
    # Whatever the choice, the neighbours' classes get their pairs with the unit back.
    left, right = matrix.sum(axis=1) + before, matrix.sum(axis=0) + after
    gain -= _x_log_x(left + after.sum() + repeats) - _x_log_x(left) + _x_log_x(right + before.sum() + repeats) - _x_log_x(right)
    chosen = int(gain[:-1].argmax())
    chosen = chosen if gain[chosen] > gain[own] else own
    shift(chosen, 1)
    return chosen


def _class_matrix(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    size = int(classes.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            before, after, n = (c.to_numpy() for c in batch.columns)
            total += np.bincount(classes[before] * size + classes[after], n, size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(np.int64))], ["cell", "n"])

    matrix = np.zeros(size * size)
    for row in pairs.select("before", "after", "n").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        matrix[row["cell"]] = row["n"]
    return matrix.reshape(size, size)


def _mover(classes: np.ndarray, matrix: np.ndarray):
    """A task's part of a round: move its units one after the other."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(matrix)
        for batch in batches:
            units, chosen = batch.column("unit").to_numpy(), []
            lists = [batch.column(c) for c in ("other", "side", "n")]
            for row, unit in enumerate(units):
                other, side, n = (c[row].values.to_numpy() for c in lists)
                itself = other == unit
                near = np.bincount(classes[other] + size * side, np.where(itself, 0, n), 2 * size)
                chosen.append(best_class(matrix, int(classes[unit]), near[:size], near[size:], float(n[itself & (side == 0)].sum())))
                classes[unit] = chosen[-1]
            yield pa.RecordBatch.from_arrays([pa.array(units), pa.array(chosen, pa.int64())], ["unit", "class"])

    return move


def exchange(pairs: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Classes of all units, improved from ``start`` by moving one unit at a time.

    In each round every task moves its share of one half of the units, knowing
    its own moves but not those of other tasks.  The next round starts from
    exact counts, and the most likely classes of all rounds are returned.  The
    last unit and the last class belong to the document's end and stay.
    """
    # A unit has at most two neighbours per unit, which bounds its row.
    sides = pairs.select(F.col("before").alias("unit"), F.struct(F.col("after").alias("other"), F.lit(0).alias("side"), "n").alias("link")).unionAll(
        pairs.select(F.col("after").alias("unit"), F.struct(F.col("before").alias("other"), F.lit(1).alias("side"), "n").alias("link"))
    )
    dealt = sides.where(F.col("unit") < len(start) - 1).repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "unit")
    links = dealt.groupBy("unit").agg(F.collect_list("link").alias("links"))
    links = stored(links.select("unit", "links.other", "links.side", "links.n"), "unit-neighbours")
    classes = best = start
    matrix = _class_matrix(pairs, start)
    highest = likelihood(matrix)
    for turn in range(rounds):
        half = links.where((F.col("unit") + turn) % 2 == 0)
        moved = half.mapInArrow(_mover(classes, matrix), "unit long, class long").collect()
        classes = classes.copy()
        classes[[row["unit"] for row in moved]] = [row["class"] for row in moved]
        matrix = _class_matrix(pairs, classes)
        gained = likelihood(matrix) - highest
        if gained > 0:
            best, highest = classes, highest + gained
        if gained <= SETTLED * abs(highest):
            break
    return best


def fit_class_model(docs: DataFrame, text: str = "text", classes: int = CLASSES) -> ClassModel:
    """Learn word classes and their probabilities from all of ``docs``."""
    counts = stored(count_words(docs, text), "word-counts")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most SHARE words can each make up one in SHARE of all.
    often = F.col("n") * SHARE >= total
    found = sorted((int(r["word"]) % (1 << 64), r["n"]) for r in counts.where(often).select("word", "n").collect())
    words = np.array([w for w, _ in found], dtype=np.uint64)
    word_counts = np.array([n for _, n in found], dtype=np.int64)
    by_ending = np.zeros(ENDINGS, dtype=np.int64)
    for row in counts.where(~often).groupBy("ending").count().collect():
        by_ending[row["ending"]] = row["count"]
    pairs = stored(count_pairs(docs, text, words), "unit-pairs")
    # To start, units of similar frequency are spread over all classes.
    start = np.empty(len(words) + ENDINGS + 1, dtype=np.int64)
    start[np.concatenate([np.argsort(-word_counts, kind="stable"), np.arange(len(words), len(start) - 1)])] = np.arange(len(start) - 1) % (classes - 1)
    start[-1] = classes - 1
    assigned = exchange(pairs, start)
    matrix = _class_matrix(pairs, assigned)
    seen = np.bincount(assigned[:-1], np.concatenate([np.ones(len(words)), by_ending]), classes)
    tokens = matrix.sum(axis=0)
    # A class without a count gets its share by the number of classes that ever follow.
    kinds = np.maximum((matrix > 0).sum(axis=1), 1)[:, None]
    overall = (tokens + 1) / (tokens.sum() + classes)
    transitions = np.log10((matrix + kinds * overall) / (matrix.sum(axis=1)[:, None] + kinds))
    documents = int(tokens[-1])
    return ClassModel(
        counts, words, word_counts, assigned, transitions, np.log10(tokens + seen + 1), total + documents, vocabulary + (documents > 0), documents
    )


def score_documents(docs: DataFrame, model: ClassModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The log10 probability of every document under the model, and under word counts alone.

    ``doc_id`` is a whole number and may be null or repeat: each row is scored
    on its own.  A null or empty text is just the end token.  Every class keeps
    the weight of one count for all unseen words, and so do the plain counts.

    Returns ``doc_id, n_tokens, n_known`` (tokens that the training documents
    have), ``base_score`` and ``score``.  Other columns are ignored.
    """
    end = len(model.words) + ENDINGS
    known_end = int(model.documents > 0)
    log_counts = np.log10(model.word_counts + 1.0)
    words_seen, classes, transitions, class_sizes = model.words, model.classes, model.transitions, model.class_sizes

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, LEAN_SLICE_BYTES):
                words = split_words(part.column(text), lower=True)
                hashes, owner = words.hashes(), words.text_of
                at, known = find_words(hashes, words_seen)
                own = classes[_chains(words, np.where(known, at, len(words_seen) + endings(words)), end)]
                steps = transitions[own[:-1], own[1:]]
                steps[own[1:] != classes[-1]] -= class_sizes[own[1:][own[1:] != classes[-1]]]
                borders = words.first + np.arange(len(words.first))
                total = np.concatenate([[0.0], np.cumsum(steps)])
                rows = part.column("_row").to_numpy()
                n = len(rows)
                counted = np.bincount(owner[known], log_counts[at[known]], n)
                # Rare words need the table of counts: one row for each in a document.
                rare = np.flatnonzero(~known)
                order = rare[np.lexsort((hashes[rare], owner[rare]))]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(order)))
                order = order[first]
                blank = pa.nulls(len(order), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([rows, rows[owner[order]]])),
                        # A document's own row matches no word; its number spreads these rows over all tasks.
                        pa.array(np.concatenate([mix(rows.view(np.uint64)), hashes[order]]).view(np.int64)),
                        pa.array(np.concatenate([np.zeros(n, dtype=np.int64), times])),
                        pa.concat_arrays([part.column(doc_id).cast(pa.int64()), blank]),
                        pa.concat_arrays([pa.array(words.counts + 1), blank]),
                        pa.concat_arrays([pa.array(np.bincount(owner[known], minlength=n) + known_end), blank]),
                        pa.array(np.concatenate([counted, np.zeros(len(order))])),
                        pa.array(np.concatenate([np.diff(total[borders]), np.zeros(len(order))])),
                    ],
                    ["row", "word", "times", "doc_id", "n_tokens", "n_known", "counted", "steps"],
                )

    schema = "row long, word long, times long, doc_id long, n_tokens long, n_known long, counted double, steps double"
    parts = docs.select(doc_id, text, F.monotonically_increasing_id().alias("_row")).mapInArrow(measure, schema)
    joined = parts.join(model.counts.select("word", F.col("n").alias("_n")), "word", "left")
    seen = F.coalesce(F.col("_n"), F.lit(0))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.sum(F.col("counted") + F.col("times") * F.log10(seen + F.lit(1.0))).alias("_counted"),
        F.sum("steps").alias("_steps"),
    )
    whole = float(np.log10(model.tokens + model.vocabulary + 1))
    return sums.select(
        F.col("doc_id").alias(doc_id),
        "n_tokens",
        "n_known",
        (F.col("_counted") + float(np.log10(model.documents + 1)) - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("_counted") + F.col("_steps")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents by a model of six in seven of them, chosen by a checksum of the id."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = fit_class_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
