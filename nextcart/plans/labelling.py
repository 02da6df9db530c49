"""Labelling jobs: history and target sets, user baskets and labelled samples.

Each function takes ``(spark, data_dir)``, reads the raw tables from
``data_dir`` and returns a DataFrame.  The sample-building job also writes the
training table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextcart.operators import samples as S
from nextcart.sources.tables import ORDERS, PRIOR_LINES, PRODUCTS, TRAIN_LINES, read_tables
from nextcart.workspace import run_folder


def _pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES, TRAIN_LINES, PRODUCTS))
    history = S.history_pairs(t[ORDERS], t[PRIOR_LINES], t[PRODUCTS])
    target = S.target_pairs(t[ORDERS], t[TRAIN_LINES])
    return history, target


def samples_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples ``(user_id, product_id, y)`` computed lazily, not written."""
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES, TRAIN_LINES, PRODUCTS))
    return S.build_samples(t[ORDERS], t[PRIOR_LINES], t[TRAIN_LINES], t[PRODUCTS])


def build_labelled_samples(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the labelled samples and write them as the training table.

    Returns the written table read back, so later steps start from stored
    data rather than recomputing the joins.
    """
    path = out or run_folder(spark, "labelled_samples")
    samples_frame(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def history_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue product each user bought in history orders, ascending."""
    history, _ = _pairs(spark, data_dir)
    return S.sorted_sets(history, "all_products")


def target_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products of each user's target baskets, ascending."""
    _, target = _pairs(spark, data_dir)
    return S.sorted_sets(target, "train_products")


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """History set, target set and negatives of each user having both."""
    history, target = _pairs(spark, data_dir)
    return S.user_baskets(history, target)


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the labelled samples by label, users, products and repeat positives."""
    history, target = _pairs(spark, data_dir)
    return S.sample_counts(S.labelled_samples(history, target), history)
