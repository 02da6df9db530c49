"""Shared steps of the corpus jobs: reading a table, storing a result, numbering rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.sources.tables import table_path
from nextcart.workspace import run_folder, shuffles_removed


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` with its stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the session's shared folder and read it back.

    Cuts the lineage: later steps survive the loss of executors without
    computing ``df`` again, and see the same rows in every attempt.  The
    shuffle files behind it have then done their work and are removed, so a
    long job needs the disk of its largest step and not of all.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ranked_within(df: DataFrame, group: str, order_by: list[str], out: str) -> DataFrame:
    """Add ``out``: the position from 0 of each row in its ``group``, by ``order_by``.

    A group may hold any share of the rows: rows are dealt into sorted ranges
    over (group, order), numbered inside each range, and shifted by the
    group's rows in earlier ranges.  Ties get an arbitrary but fixed order.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(
        df.repartitionByRange(ranges, group, *order_by)
        .sortWithinPartitions(group, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id()),
        "ranked-rows",
    )
    counts = dealt.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_start"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_range")) - F.col("_n")
    offsets = counts.select(F.col(group).alias("_group"), F.col("_range").alias("_r"), (before - F.col("_start")).alias("_shift"))
    return dealt.join(offsets, (dealt[group].eqNullSafe(offsets["_group"])) & (dealt["_range"] == offsets["_r"])).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(out)
    )
