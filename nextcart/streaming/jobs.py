"""Structured Streaming jobs over the arriving order and line feeds.

Every job reads its feed with ``readStream`` and the declared schema, keeps
its progress and state in a checkpoint folder, and writes through a sink
that survives restarts:

* **Clean feeds** (orders, lines) are appended by the Parquet file sink,
  which commits each micro-batch in its metadata log, so a restarted query
  neither loses nor doubles a batch.  Copies are dropped by
  ``dropDuplicates`` on the key with no watermark: a copy can arrive any
  time later, so every written key is remembered in the state store
  (partitioned by key across ``spark.sql.shuffle.partitions`` tasks).  That
  state grows with the feed, so unless the session already names a state
  store provider, the jobs choose the RocksDB provider, which keeps state on
  local disk with changelog checkpoints instead of in executor heap.
* **Keyed running results** (purchases per product, purchase sets per user)
  are streaming aggregations in update mode; each micro-batch's changed
  keys are upserted into a table in key buckets (:mod:`nextcart.streaming.tables`),
  idempotently, so a replayed batch changes nothing.

Each ``start_*`` function starts the queries and returns them; each
``*_job`` function runs them to the end of the available input (trigger
``availableNow``) and returns the result table.  Running a job again with
the same folders resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nextcart.operators.samples import catalogue_ids, order_keys
from nextcart.sources import ingest as G
from nextcart.sources.tables import LINES_SCHEMA, ORDERS_SCHEMA
from nextcart.streaming.tables import read_latest, upsert_batch
from nextcart.workspace import write_attempt

#: Default trigger: process everything available now, in bounded batches, then stop.
AVAILABLE_NOW = {"availableNow": True}

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider.

    De-duplication state holds every key ever written, so it must not live
    in executor heap.  A query restarted from a checkpoint keeps the provider
    it was started with.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; each new file is new input.

    ``path`` is a folder that receives files, or a single file (a table
    delivered as one file is then one micro-batch).  A single file is named
    by a one-name glob (``<folder>/{<name>}``), since the file source takes a
    plain path as the folder of its files.
    """
    prefer_disk_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def _append(df: DataFrame, path: str, checkpoint: str, name: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {err}")


# Orders ---------------------------------------------------------------------


def start_order_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Clean orders to ``<out>/orders``, refused rows to ``<out>/quarantine``.

    Cleaning is that of the batch ingest; an ``order_id`` once written is
    never written again, however late its copy arrives.
    """
    raw = read_stream(spark, source, ORDERS_SCHEMA, max_files_per_trigger)
    clean = G.normalise_orders(raw).where(G.valid_order()).dropDuplicates(["order_id"]).select(*G.ORDER_COLUMNS)
    return [
        _append(clean, f"{out}/orders", f"{out}/_checkpoints/orders", "clean_orders", trigger),
        _append(G.quarantined_orders(raw), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", "order_quarantine", trigger),
    ]


def order_ingest_job(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the order ingest over all available input and return the clean table."""
    run_to_end(start_order_ingest(spark, source, out, AVAILABLE_NOW, max_files_per_trigger))
    return spark.read.parquet(f"{out}/orders").select(*G.ORDER_COLUMNS)


# Order lines ----------------------------------------------------------------


def start_line_ingest(
    spark: SparkSession,
    prior_source: str,
    train_source: str,
    out: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Both line feeds, tagged by source, to ``<out>/lines``; product-less lines to quarantine.

    One row per ``(source, order_id, product_id)`` is ever written; orphan
    orders and uncatalogued products are kept.
    """
    tagged = G.tag_lines(
        read_stream(spark, prior_source, LINES_SCHEMA, max_files_per_trigger),
        read_stream(spark, train_source, LINES_SCHEMA, max_files_per_trigger),
    )
    clean = (
        tagged.where(F.col("product_id").isNotNull())
        .dropDuplicates(["source", "order_id", "product_id"])
        .select(*G.LINE_COLUMNS)
    )
    return [
        _append(clean, f"{out}/lines", f"{out}/_checkpoints/lines", "clean_lines", trigger),
        _append(G.quarantined_lines(tagged), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", "line_quarantine", trigger),
    ]


def line_ingest_job(
    spark: SparkSession, prior_source: str, train_source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the line ingest over all available input and return the clean table."""
    run_to_end(start_line_ingest(spark, prior_source, train_source, out, AVAILABLE_NOW, max_files_per_trigger))
    return spark.read.parquet(f"{out}/lines").select(*G.LINE_COLUMNS)


# Running purchases per product ----------------------------------------------

PRODUCT_FREQUENCY_SCHEMA = "product_id bigint, purchases bigint"


def start_product_frequency(
    spark: SparkSession,
    prior_source: str,
    out: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of distinct history lines per product, upserted into ``<out>/frequency``.

    A redelivered line is dropped by the key ``(order_id, product_id)``
    before counting, so a copy in a later batch is never counted again.
    """
    lines = read_stream(spark, prior_source, LINES_SCHEMA, max_files_per_trigger)
    counts = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .dropDuplicates(["order_id", "product_id"])
        .groupBy("product_id")
        .agg(F.count("*").alias("purchases"))
    )
    table, written = f"{out}/frequency", set()
    return (
        counts.writeStream.queryName("product_frequency")
        .outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/frequency")
        .foreachBatch(lambda batch, batch_id: upsert_batch(batch, batch_id, table, ["product_id"], written))
        .trigger(**trigger)
        .start()
    )


def product_frequency_job(
    spark: SparkSession, prior_source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the running product count over all available input and return the table."""
    run_to_end([start_product_frequency(spark, prior_source, out, AVAILABLE_NOW, max_files_per_trigger)])
    return read_latest(spark, f"{out}/frequency", PRODUCT_FREQUENCY_SCHEMA)


# Purchase sets per user -----------------------------------------------------

USER_SETS_SCHEMA = "user_id bigint, all_products array<bigint>"

#: Parts into which the lines of one product are dealt for the catalogue check.
CATALOGUE_SALTS = 16


def start_user_history_sets(
    spark: SparkSession,
    prior_source: str,
    orders: DataFrame,
    products: DataFrame,
    out: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each user's set of catalogue products bought, upserted per batch into ``<out>/sets``.

    ``orders`` and ``products`` are static while the query runs.  Each start
    writes their keys (order to user, and catalogue ids) anew under ``out``, so
    a resumed query knows the orders and products that came since, and a
    micro-batch joins against a stored table instead of re-deduplicating the
    raw feeds.  Orders must be there when a query that reads their lines
    starts.  A line counts when its product is present, its order is
    known and its product is catalogued; the set per user is the streaming
    aggregation's state, so repeated lines change nothing.  Each product is
    in the stored catalogue once per salt, so a product with a large share of
    all lines is checked by many tasks.
    """
    keys_path = write_attempt(order_keys(orders).select("order_id", "user_id"), f"{out}/static/order_users")
    salts = F.explode(F.sequence(F.lit(0), F.lit(CATALOGUE_SALTS - 1))).alias("_salt")
    catalogue_path = write_attempt(catalogue_ids(products).select("product_id", salts), f"{out}/static/catalogue")
    order_users = spark.read.parquet(keys_path)
    catalogue = spark.read.parquet(catalogue_path)
    lines = read_stream(spark, prior_source, LINES_SCHEMA, max_files_per_trigger)
    counted = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(order_users, "order_id")
        .withColumn("_salt", F.pmod(F.xxhash64("order_id"), F.lit(CATALOGUE_SALTS)).cast("int"))
        .join(catalogue, ["product_id", "_salt"], "left_semi")
    )
    sets = counted.groupBy("user_id").agg(F.collect_set("product_id").alias("_set"))
    table, written = f"{out}/sets", set()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(
            batch.select("user_id", F.array_sort("_set").alias("all_products")), batch_id, table, ["user_id"], written
        )

    return (
        sets.writeStream.queryName("user_history_sets")
        .outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/sets")
        .foreachBatch(upsert)
        .trigger(**trigger)
        .start()
    )


def user_history_sets_job(
    spark: SparkSession,
    prior_source: str,
    orders: DataFrame,
    products: DataFrame,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the user-set maintenance over all available input and return the table."""
    run_to_end(
        [start_user_history_sets(spark, prior_source, orders, products, out, AVAILABLE_NOW, max_files_per_trigger)]
    )
    return read_latest(spark, f"{out}/sets", USER_SETS_SCHEMA)

