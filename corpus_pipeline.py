"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
with the documents that the step before kept, and returns those that it
keeps, with the columns of ``documents``; the last returns the token ids of each
piece of each document and their place in the packed sequences.  Every step's result is written
and read again, so a lost executor never repeats earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.llm import decontamination, jaccard, packing, pii, quality
from nextcart.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality.fit_quality_model(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    graded = quality.grade_documents(docs, model)
    return graded.where(F.col("good_probability") >= quality.KEEP_ABOVE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates: runs of five words, similarity 0.8 or more."""
    return jaccard.without_near_duplicates(docs, n=5, similarity=(80, 100))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_contaminated(docs, read(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text."""
    redacted = pii.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
