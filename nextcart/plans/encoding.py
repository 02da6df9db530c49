"""Encoding and splitting jobs.

:func:`prepare_dataset` is the shared preparation step of training and
evaluation: it writes the labelled samples, both vocabularies, the user split
and its settings, and the encoded samples partitioned by split side, all
under one folder.  Later jobs read those tables instead of rebuilding them,
and the saved split settings let evaluation reproduce the same split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.operators import encoding as E
from nextcart.operators import samples as S
from nextcart.operators import split as SP
from nextcart.plans.labelling import samples_frame
from nextcart.workspace import ensure_table, run_folder


@dataclass(frozen=True)
class Dataset:
    """Paths of the tables written by :func:`prepare_dataset`."""

    root: str
    samples: str
    user_vocabulary: str
    product_vocabulary: str
    split: str
    split_settings: str
    encoded: str


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    test_size: float = 0.2,
    seed: int = 42,
) -> Dataset:
    """Label, number, split and encode the samples; write every table under ``out``.

    Tables already committed under ``out`` by an earlier run are reused, so a
    stopped preparation resumes where it stopped.
    """
    root = (out or run_folder(spark, "dataset")).rstrip("/")
    samples_path = ensure_table(spark, f"{root}/samples", lambda: samples_frame(spark, data_dir))
    samples = spark.read.parquet(samples_path)
    uv_path = ensure_table(spark, f"{root}/user_vocabulary", lambda: E.vocabulary(samples, "user_id"))
    pv_path = ensure_table(spark, f"{root}/product_vocabulary", lambda: E.vocabulary(samples, "product_id"))
    split_path = ensure_table(spark, f"{root}/user_split", lambda: SP.user_split(samples, test_size, seed))
    split = spark.read.parquet(split_path)

    def settings() -> DataFrame:
        counts = split.agg(
            F.count("*").alias("users"), F.count_if(F.col("split") == SP.HELD_OUT).alias("held_out_users")
        )
        return counts.select(
            F.lit(seed).cast("int").alias("seed"),
            F.lit(test_size).cast("double").alias("test_size"),
            "users",
            "held_out_users",
        )

    settings_path = ensure_table(spark, f"{root}/split_settings", settings)

    def encoded() -> DataFrame:
        enc = E.encode(samples, spark.read.parquet(uv_path), spark.read.parquet(pv_path))
        return enc.join(split, "user_id").select(
            "user_id",
            "product_id",
            "user_idx",
            "product_idx",
            F.col("y").cast("float").alias("label"),
            "split",
        )

    encoded_path = ensure_table(spark, f"{root}/encoded", encoded, ["split"])
    return Dataset(root, samples_path, uv_path, pv_path, split_path, settings_path, encoded_path)


def encoded_side(spark: SparkSession, ds: Dataset, side: str | None = None) -> DataFrame:
    """Encoded samples of one split side (``fit`` / ``held_out``), or all with ``None``.

    The side is a partition column, so a side filter only reads that side.
    """
    df = spark.read.parquet(ds.encoded)
    if side is not None:
        df = df.where(F.col("split") == side)
    return df.select("user_id", "product_id", "user_idx", "product_idx", "label", "split")


def user_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample users numbered densely from 0 in ascending id order."""
    return E.vocabulary(samples_frame(spark, data_dir), "user_id")


def product_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample products numbered densely from 0 in ascending id order."""
    return E.vocabulary(samples_frame(spark, data_dir), "product_id")


def user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample users split into ``fit`` and ``held_out`` (20 percent, seed 42)."""
    return SP.user_split(samples_frame(spark, data_dir), 0.2, 42)


def encode_and_split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled sample with its dense indices, float label and split side."""
    ds = prepare_dataset(spark, data_dir)
    return encoded_side(spark, ds)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded ``(user_idx, product_idx, label)`` triples of the fit side."""
    ds = prepare_dataset(spark, data_dir)
    return encoded_side(spark, ds, SP.FIT).select("user_idx", "product_idx", "label")


def sample_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and user totals per split side and label."""
    ds = prepare_dataset(spark, data_dir)
    return (
        encoded_side(spark, ds)
        .groupBy("split", F.col("label").cast("int").alias("y"))
        .agg(F.count("*").alias("samples"), F.count_distinct("user_id").alias("users"))
    )


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded samples decoded back to raw ids through the vocabularies."""
    ds = prepare_dataset(spark, data_dir)
    encoded = encoded_side(spark, ds).select("user_idx", "product_idx", "label")
    decoded = E.decode(encoded, spark.read.parquet(ds.user_vocabulary), spark.read.parquet(ds.product_vocabulary))
    return decoded.select("user_idx", "product_idx", "user_id", "product_id", "label")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled pair as a sparse one-hot vector: user block, then product block."""
    ds = prepare_dataset(spark, data_dir)
    n_users, n_products = (spark.read.parquet(p).count() for p in (ds.user_vocabulary, ds.product_vocabulary))
    return E.one_hot_features(encoded_side(spark, ds), n_users, n_products).select(
        "user_id", "product_id", "features_size", "features_indices", "label"
    )


_SAMPLES = "WITH " + S.PAIRS_SQL + ","
_VOCABULARIES = """
uv AS (SELECT id, (row_number() OVER (ORDER BY id) - 1)::INTEGER AS idx FROM (SELECT DISTINCT user_id AS id FROM s)),
pv AS (SELECT id, (row_number() OVER (ORDER BY id) - 1)::INTEGER AS idx FROM (SELECT DISTINCT product_id AS id FROM s))
"""
_SPLIT = SP.USER_SPLIT_TEMPLATE_SQL.format(samples="s", seed=42, test_size=0.2)
_ENCODED = (
    _SAMPLES
    + _VOCABULARIES
    + ","
    + _SPLIT
    + """,
enc AS (SELECT s.user_id, s.product_id, uv.idx AS user_idx, pv.idx AS product_idx, CAST(s.y AS FLOAT) AS label, sp.split
        FROM s JOIN uv ON uv.id = s.user_id JOIN pv ON pv.id = s.product_id JOIN sp ON sp.user_id = s.user_id)
"""
)

#: Reference SQL (DuckDB): sample users numbered from 0 in ascending id order.
USER_VOCABULARY_SQL = _SAMPLES + _VOCABULARIES + "SELECT id, idx FROM uv"

#: Reference SQL: sample products numbered from 0 in ascending id order.
PRODUCT_VOCABULARY_SQL = _SAMPLES + _VOCABULARIES + "SELECT id, idx FROM pv"

#: Reference SQL: the seeded 20 percent user split.
USER_SPLIT_SQL = _SAMPLES + _SPLIT + "SELECT user_id, split FROM sp"

#: Reference SQL: every sample with its indices, float label and split side.
ENCODE_AND_SPLIT_SQL = _ENCODED + "SELECT user_id, product_id, user_idx, product_idx, label, split FROM enc"

#: Reference SQL: encoded triples of the fit side.
TRAINING_EXAMPLES_SQL = _ENCODED + "SELECT user_idx, product_idx, label FROM enc WHERE split = 'fit'"

#: Reference SQL: encoded samples with their raw ids recovered.
DECODE_IDS_SQL = _ENCODED + "SELECT user_idx, product_idx, user_id, product_id, label FROM enc"

#: Reference SQL: samples and users per split side and label.
SAMPLE_SPLIT_COUNTS_SQL = (
    _ENCODED
    + """SELECT split, CAST(label AS INTEGER) AS y, count(*)::BIGINT AS samples, count(DISTINCT user_id)::BIGINT AS users
FROM enc GROUP BY split, CAST(label AS INTEGER)"""
)

#: Reference SQL: one-hot indices, user block first, then product block.
ONE_HOT_FEATURES_SQL = (
    _ENCODED
    + """, n AS (SELECT (SELECT count(*) FROM uv) AS nu, (SELECT count(*) FROM pv) AS np)
SELECT user_id, product_id, CAST(nu + np AS INTEGER) AS features_size,
       [user_idx, CAST(nu + product_idx AS INTEGER)] AS features_indices, label
FROM enc, n"""
)
