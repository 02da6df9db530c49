"""Grade documents by ordinal regression on hashed text.

Raters' labels give a grade: 0 harmful, 1 poor, 2 good.  One weight per
hashed text feature gives a document a single score, and ordered thresholds
cut the score into grades (a cumulative-link model): the chance of a grade of
at most j is ``sigmoid(threshold_j - score)``.  From it follow the expected
grade and the tail probability of the best grade, by which documents are
selected.

Features are words, word endings with their punctuation and repeats of the
word before.  Each counts by its share of the document's words, so a long text
is not rejected for a few chance hits.  The model is fitted on at most
``sample_per_grade`` labelled documents of each grade, chosen by a hash of
the id; every document is then scored on its whole text.  A null or empty text
has no feature and is graded by the thresholds alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm.tables import read
from nextcart.llm.text_arrays import LEAN_SLICE_BYTES, mix, slices, split_words

FEATURE_BITS = 44  # wide enough that distinct features hardly ever share a hash
SAMPLE_PER_GRADE = 5_000
GRADES = 3
STEPS = 150
LEARNING_RATE = 0.05
PENALTY = 1e-4
LEAST_ODDS = 100  # a feature gets a weight only if chance explains it less than once in so many cases,
CHANCE_FEATURES = 7  # and if about so many at most of those as common get one by chance
KEEP_ABOVE = 0.5
LAST_THRESHOLD = -1.0  # at most; a text with nothing against it scores 0, so it is good with a chance of 0.73 or more

SHORT_WORDS = 25  # a shorter text counts as one of so many words, or a single word could make up all of it
REPEATS = 1  # features from here on: the share of words that repeat the one before, in quarters


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed features of each text in a row, the texts' ``n + 1`` offsets in them, and their shares.

    A share is the percentage of the text's words that have the feature; a
    quarter of repeats describes all words.
    """
    words = split_words(texts)
    lowered = split_words(texts, lower=True)
    text = words.text_of
    hashes = lowered.hashes()
    last = words.data[words.ends - 1].astype(np.uint64)
    previous = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    endings = mix((last << np.uint64(8)) + previous + np.uint64(1 << 20))
    again = text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
    quarter = 4 * np.bincount(again, minlength=len(texts)) // np.maximum(words.counts, 1)
    dull = np.flatnonzero(quarter)
    bits = np.uint64(64 - FEATURE_BITS)
    columns = np.concatenate([hashes >> bits, endings >> bits, REPEATS + quarter[dull].astype(np.uint64)]).astype(np.int64)
    keys, found = np.unique((np.concatenate([text, text, dull]) << FEATURE_BITS) + columns, return_counts=True)
    features, size = keys & ((1 << FEATURE_BITS) - 1), words.counts[keys >> FEATURE_BITS]
    found = np.where((features > REPEATS) & (features <= REPEATS + 4), size, found)
    shares = (100 * found / np.maximum(size, SHORT_WORDS)).astype(np.float32)
    return features, np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS), shares


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of some features, in ascending order of the features, and ascending thresholds between the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: np.ndarray, offsets: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The sum of weight times share over each text's features; a feature without weight counts nothing."""
        if not len(self.features):
            return np.zeros(len(offsets) - 1)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        total = np.concatenate([[0.0], np.cumsum(np.where(self.features[at] == features, self.weights[at] * shares, 0.0))])
        return total[offsets[1:]] - total[offsets[:-1]]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > j)`` for each score (rows) and threshold j (columns)."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def telling_features(columns: np.ndarray, row: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """True for each feature that is more common in harmful or in poor documents than chance explains.

    A feature found in ``n`` documents, a share ``p`` of them in the grade, is
    so one-sided by chance with a probability of at most ``exp(-n * KL(p, q))``,
    where ``q`` is the share expected.  This bound holds for few documents too,
    and the more features are as common, the smaller it has to be.  Features
    without such evidence would only add noise.
    """
    found = np.bincount(columns)
    telling = np.zeros(len(found), dtype=bool)
    if not len(found):
        return telling
    as_common = np.cumsum(np.bincount(found)[::-1])[::-1][found]
    for grade in range(GRADES - 1):
        inside = grades[row] == grade
        expected = max(inside.mean(), np.mean(grades == grade))  # long documents hold more features
        if 0 < expected < 1:
            share = np.bincount(columns[inside], minlength=len(found)) / found
            with np.errstate(divide="ignore", invalid="ignore"):
                here = np.where(share > 0, share * np.log(share / expected), 0.0)
                elsewhere = np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - expected)), 0.0)
            telling |= (share > expected) & (found * (here + elsewhere) > np.log(LEAST_ODDS + as_common / CHANCE_FEATURES))
    return telling


def fit_ordinal(features: np.ndarray, offsets: np.ndarray, shares: np.ndarray, grades: np.ndarray, steps: int = STEPS) -> OrdinalModel:
    """Fit weights and thresholds by maximum likelihood with Adam over all rows at once.

    Grades with more rows do not outweigh the others.  Thresholds are kept in
    order by fitting the last and the logarithm of the gap to the one before.
    Weights are at most 0: a feature can only count against a document, so a
    short text is not graded down for what it does not contain.  The last
    threshold is at most ``LAST_THRESHOLD``: bad documents in which nothing
    telling was found do not make the model reject every text like them.
    """
    n = len(grades)
    row = np.repeat(np.arange(n), np.diff(offsets))
    names, columns = np.unique(features, return_inverse=True)
    telling = telling_features(columns, row, grades)
    kept = telling[columns]
    names, columns, row, shares = names[telling], (np.cumsum(telling) - 1)[columns[kept]], row[kept], shares[kept]
    rows = np.bincount(grades, minlength=GRADES)
    balance = 1 / (np.count_nonzero(rows) * np.maximum(rows, 1))[grades]
    values = np.zeros(len(names) + 2)  # the weights, the last threshold, the logarithm of the gap
    values[-2] = LAST_THRESHOLD
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        edges = np.array([-np.inf, values[-2] - np.exp(values[-1]), values[-2], np.inf])
        scores = np.bincount(row, values[columns] * shares, minlength=n)
        upper, lower = _sigmoid(edges[grades + 1] - scores), _sigmoid(edges[grades] - scores)
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = balance * upper * (1 - upper) / chance, balance * lower * (1 - lower) / chance
        by_edge = np.bincount(grades, d_lower, minlength=GRADES)[1:] - np.bincount(grades, d_upper, minlength=GRADES)[:-1]
        by_weight = np.bincount(columns, (d_upper - d_lower)[row] * shares, minlength=len(names)) + PENALTY * values[:-2]
        gradient = np.concatenate([by_weight, [by_edge.sum(), -by_edge[0] * np.exp(values[-1])]])
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        values -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        values[:-2] = np.minimum(values[:-2], 0.0)
        values[-2] = min(values[-2], LAST_THRESHOLD)
    return OrdinalModel(names, values[:-2], np.array([values[-2] - np.exp(values[-1]), values[-2]]))


def grade_of(quality, toxic):
    """0 for harmful, 1 for poor and 2 for good documents, from the raters' two flags."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).otherwise(2)


def graded_sample(docs: DataFrame, labels: DataFrame, sample_per_grade: int = SAMPLE_PER_GRADE) -> DataFrame:
    """``doc_id, text, grade`` of at most ``sample_per_grade`` labelled documents of each grade."""
    rated = labels.where("doc_id is not null and quality is not null and toxic is not null")
    rated = rated.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade")).dropDuplicates(["doc_id"])
    chosen = None
    for grade in range(GRADES):
        some = rated.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_grade)
        chosen = some if chosen is None else chosen.unionAll(some)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel:
    """Fit the model on the bounded sample; only its hashed features reach the driver."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=LEAN_SLICE_BYTES):
                features, offsets, shares = text_features(part.column("text"))
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)) for values in (features, shares)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("grade"), *lists], ["doc_id", "grade", "features", "shares"])

    sample = graded_sample(docs, labels, sample_per_grade)
    table = sample.mapInArrow(hashed, "doc_id long, grade int, features array<long>, shares array<float>").toArrow().sort_by("doc_id")
    if not len(table):
        return OrdinalModel(np.zeros(0, dtype=np.int64), np.zeros(0), np.array([LAST_THRESHOLD - 1.0, LAST_THRESHOLD]))
    lists = table.column("features").combine_chunks()
    return fit_ordinal(
        lists.flatten().to_numpy().astype(np.int64),
        np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))]),
        table.column("shares").combine_chunks().flatten().to_numpy(),
        table.column("grade").to_numpy().astype(np.int64),
    )


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Set ``expected_grade`` and ``good_probability`` of every document; all other columns stay."""
    names = ["expected_grade", "good_probability"]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{n} double" for n in names)])

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=LEAN_SLICE_BYTES):
                above = shared.value.above(shared.value.scores(*text_features(part.column("text"))))
                columns = [*part.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *names])

    return docs.mapInArrow(graded, schema)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and selection probability of every stored document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read(spark, data_dir, "labels"))
    graded = grade_documents(docs, model).drop("text")
    return graded.withColumn("selected", F.col("good_probability") >= KEEP_ABOVE)
