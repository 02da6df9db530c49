"""Batch ingest of the raw feeds into clean tables, with quarantine.

* Orders: one row per ``order_id``; split tag trimmed and lower-cased; NaN
  gaps become NULL; rows with an unknown tag or a NULL id go to quarantine.
* Order lines: both line files in one table tagged by ``source``; one row
  per ``(source, order_id, product_id)``; lines without product go to
  quarantine.  Orphan orders and uncatalogued products are kept: checks
  against other tables belong to later jobs.
* Catalogue: every product with its aisle and department names.

The cleaning functions are plain DataFrame transforms, shared by the batch
jobs here, the upsert and the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcart.functions.columns import EVAL_SETS, nan_to_null, normalised_tag

ORDER_COLUMNS = [
    "order_id", "user_id", "eval_set", "order_number", "order_dow",
    "order_hour_of_day", "days_since_prior_order", "ingested_at",
]
LINE_COLUMNS = ["source", "order_id", "product_id", "add_to_cart_order", "reordered"]


def normalise_orders(orders: DataFrame) -> DataFrame:
    """Normalise tag and gap; every other column passes through unchanged."""
    return orders.select(
        "order_id", "user_id", normalised_tag("eval_set").alias("eval_set"), "order_number", "order_dow",
        "order_hour_of_day", nan_to_null("days_since_prior_order").alias("days_since_prior_order"), "ingested_at",
    )


def valid_order() -> Column:
    """True for rows with both ids and a known split tag (after normalisation)."""
    return (
        F.col("order_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.coalesce(F.col("eval_set").isin(*EVAL_SETS), F.lit(False))
    )


def quarantined_orders(orders: DataFrame) -> DataFrame:
    """Raw rows refused by the order cleaning, with the reason."""
    raw = orders.select(*ORDER_COLUMNS)
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("null order_id"))
        .when(F.col("user_id").isNull(), F.lit("null user_id"))
        .otherwise(F.lit("unknown eval_set"))
    )
    bad = ~(
        F.col("order_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.coalesce(normalised_tag("eval_set").isin(*EVAL_SETS), F.lit(False))
    )
    return raw.where(bad).withColumn("reason", reason)


def clean_orders(orders: DataFrame) -> DataFrame:
    """One clean row per valid ``order_id``.

    Redelivered copies are identical in every column, so a distinct over the
    cleaned rows keeps exactly one per id (a hash aggregate that collapses
    copies map-side before shuffling).
    """
    return normalise_orders(orders).where(valid_order()).distinct()


def latest_orders(orders: DataFrame) -> DataFrame:
    """One clean row per valid ``order_id``, the latest ``ingested_at`` winning; a missing one counts as earliest.

    Used for incoming batches, where a key may legitimately carry a newer
    version of an order.
    """
    n = normalise_orders(orders).where(valid_order())
    latest = n.groupBy("order_id").agg(F.max_by(F.struct(*ORDER_COLUMNS), F.struct("ingested_at")).alias("_row"))
    return latest.select("_row.*")


def merge_orders(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a raw batch into a clean orders table keyed by ``order_id``.

    New ids are inserted, existing ids are replaced by the cleaned incoming
    row, and a key repeated within the batch is applied once.  Merging the
    same batch again gives the same table.
    """
    incoming = latest_orders(batch)
    kept = existing.join(incoming.select("order_id"), "order_id", "left_anti")
    return kept.select(*ORDER_COLUMNS).unionByName(incoming.select(*ORDER_COLUMNS))


def tag_lines(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Both line files stacked with their ``source`` tag."""
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return prior_lines.select(F.lit("prior").alias("source"), *cols).unionByName(
        train_lines.select(F.lit("train").alias("source"), *cols)
    )


def clean_lines(tagged: DataFrame) -> DataFrame:
    """One row per ``(source, order_id, product_id)`` among lines with a product."""
    return tagged.where(F.col("product_id").isNotNull()).dropDuplicates(["source", "order_id", "product_id"])


def quarantined_lines(tagged: DataFrame) -> DataFrame:
    """Lines without a product."""
    return tagged.where(F.col("product_id").isNull()).withColumn("reason", F.lit("null product_id"))
