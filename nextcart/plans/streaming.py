"""Streaming jobs over the raw tables of a data folder.

Each function streams the raw table files of ``data_dir`` through the
matching job of :mod:`nextcart.streaming.jobs` to the end of the available
input and returns the result table.  The job folder (sinks, checkpoints and
state) is fixed by the job and the data folder, so running a job again
resumes from its checkpoints: files already processed are skipped, and only
new files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextcart.sources.tables import ORDERS, PRIOR_LINES, PRODUCTS, TRAIN_LINES, read_tables, table_path
from nextcart.streaming import jobs as J
from nextcart.workspace import restartable_folder


def _folder(spark: SparkSession, job: str, data_dir: str) -> str:
    return restartable_folder(spark, job, f"{job}|{data_dir.rstrip('/')}")


def streaming_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed streamed into the clean orders table, one row per order."""
    out = _folder(spark, "stream_orders", data_dir)
    return J.order_ingest_job(spark, table_path(data_dir, ORDERS), out)


def streaming_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both line files streamed into one clean line table tagged by source."""
    out = _folder(spark, "stream_lines", data_dir)
    return J.line_ingest_job(spark, table_path(data_dir, PRIOR_LINES), table_path(data_dir, TRAIN_LINES), out)


def streaming_product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchases per product over the streamed history lines."""
    out = _folder(spark, "stream_product_buckets", data_dir)
    return J.product_frequency_job(spark, table_path(data_dir, PRIOR_LINES), out)


def streaming_user_history_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's catalogue products bought, maintained over the streamed history lines."""
    out = _folder(spark, "stream_user_buckets", data_dir)
    t = read_tables(spark, data_dir, (ORDERS, PRODUCTS))
    return J.user_history_sets_job(spark, table_path(data_dir, PRIOR_LINES), t[ORDERS], t[PRODUCTS], out)
