"""Jobs that replay past baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextcart.operators import backtest as B
from nextcart.operators.companions import catalogue_baskets
from nextcart.operators.samples import order_keys
from nextcart.sources.tables import ORDERS, PRIOR_LINES, PRODUCTS, read_tables
from nextcart.workspace import run_folder


def backtest_by_history_length(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How good repeat recommendations are after one past basket, after two, and so on."""
    root = out or run_folder(spark, "backtest")
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES, PRODUCTS))
    catalogue_baskets(t[ORDERS], t[PRIOR_LINES], t[PRODUCTS]).write.parquet(f"{root}/baskets")
    lines = spark.read.parquet(f"{root}/baskets")
    orders = order_keys(t[ORDERS]).join(lines.select("order_id").distinct(), "order_id", "left_semi")
    B.numbered_baskets(orders).join(lines, "order_id").select("user_id", "place", "product_id").write.parquet(f"{root}/lines")
    return B.metrics_by_history(B.replayed(spark.read.parquet(f"{root}/lines")))
