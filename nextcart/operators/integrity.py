"""Feed integrity reports: redelivered copies, orphan and uncatalogued lines.

Checks against other tables are done on pre-aggregated keys: distinct lines
are first counted per ``order_id`` and per ``product_id`` (map-side partial
counts), and only those counts are joined to the ids of the orders and the
catalogue, so hot products and large orders never skew a join.  Each table is
read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcart.functions.columns import normalised_tag


def line_integrity(source: str, lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row for a line file: raw and repeated rows, lines without product,
    lines of unknown orders, lines of uncatalogued products, and orders tagged
    ``source`` with no line in this file."""
    rows = lines.groupBy(*lines.columns).agg(F.count("*").alias("_copies"))
    ids = F.inline(
        F.array(
            F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id"), "_copies"),
            F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("id"), "_copies"),
        )
    )
    counted = rows.select(ids).groupBy("kind", "id").agg(F.count("*").alias("_rows"), F.sum("_copies").alias("_copies"))
    tagged = F.coalesce(normalised_tag("eval_set") == source, F.lit(False))
    known = (
        orders.select(F.lit("order").alias("kind"), F.col("order_id").alias("id"), tagged.alias("_tagged"))
        .unionByName(products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.lit(False).alias("_tagged")))
        .where(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(F.max("_tagged").alias("_tagged"))
    )
    order, product, unknown = F.col("kind") == "order", F.col("kind") == "product", F.col("_tagged").isNull()

    def total(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("bigint")

    return counted.join(known, ["kind", "id"], "full").agg(
        F.lit(source).alias("source"),
        total("_copies", order).alias("raw_rows"),
        (total("_copies", order) - total("_rows", order)).alias("repeated_rows"),
        total("_rows", product & F.col("id").isNull()).alias("null_product_rows"),
        total("_rows", order & unknown).alias("orphan_order_rows"),
        total("_rows", product & F.col("id").isNotNull() & unknown).alias("unknown_product_rows"),
        F.count_if(order & F.col("_tagged") & F.col("_rows").isNull()).alias("empty_orders"),
    )


def redelivery(name: str, table: DataFrame) -> DataFrame:
    """One row for a feed table: raw rows, distinct rows, distinct rows stored
    more than once, and distinct ``order_id``.  Rows compare on every column,
    NULL equal to NULL."""
    groups = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("repeated_keys"),
        F.count_distinct("order_id").alias("distinct_orders"),
    ).select(F.lit(name).alias("table_name"), "raw_rows", "distinct_rows", "repeated_keys", "distinct_orders")
