"""Replays of past baskets: how well repeat recommendations would have done.

Before every basket, a user's earlier products are ranked by how many earlier
baskets contain them.  Purchases only add to these counts, so the best ten
after a basket are among the ten before it and the products in it.  One pass
over a user's lines in order is therefore enough, holding one count per
product.  Users with very long histories are cut into segments that start from
stored counts, so that many tasks share them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextcart.operators.ranking import K, metric_columns, rank_candidates

SEGMENT_BASKETS = 1000

REPLAY_SCHEMA = "history_baskets int, _r bigint, _hits bigint, _ap_sum double, _dcg double"


def numbered_baskets(orders: DataFrame) -> DataFrame:
    """``order_id, user_id, place``: each user's orders counted from 1 by order number, then order id.

    An order without a number comes last.  It is a ranking like that of
    candidates, which also copes with users of very many orders.
    """
    as_candidates = orders.select(
        "user_id",
        F.col("order_id").alias("product_id"),
        (-F.col("order_number")).cast("double").alias("score"),
        F.lit(0).alias("label"),
    )
    return rank_candidates(as_candidates).select(
        F.col("product_id").alias("order_id"), "user_id", F.col("rank").alias("place")
    )


def with_starting_counts(lines: DataFrame, segment_baskets: int = SEGMENT_BASKETS) -> DataFrame:
    """``user_id, segment, place, product_id, earlier``: the lines, and what each later segment starts from.

    Rows at place 0 hold the number of baskets in earlier segments that
    contain the product.  Only users with more than one segment have them.
    """
    segment = F.floor((F.col("place") - 1) / segment_baskets).cast("int")
    dealt = lines.select("user_id", segment.alias("segment"), "place", "product_id", F.lit(0).cast("bigint").alias("earlier"))
    long_users = dealt.groupBy("user_id").agg(F.max("segment").alias("_last")).where(F.col("_last") > 0)
    bought = dealt.groupBy("user_id", "product_id", "segment").agg(F.count("*").alias("_n")).join(long_users, "user_id")
    by_segment = Window.partitionBy("user_id", "product_id").orderBy("segment")
    # A count holds from the next segment to the one in which the product is bought again.
    total = bought.withColumn("earlier", F.sum("_n").over(by_segment)).withColumn(
        "_until", F.coalesce(F.lead("segment").over(by_segment), F.col("_last"))
    )
    starts = total.where(F.col("_until") > F.col("segment")).select(
        "user_id",
        F.explode(F.sequence(F.col("segment") + 1, F.col("_until"))).alias("segment"),
        F.lit(0).alias("place"),
        "product_id",
        "earlier",
    )
    return dealt.unionByName(starts)


class Replay:
    """One user's segment, basket by basket."""

    def __init__(self, k: int):
        self.k, self.place = k, 0
        self.counts: dict[int, int] = {}
        self.best: list[int] = []
        self.basket: list[int] = []

    def close_basket(self) -> tuple[int, int, int, float, float] | None:
        """Count the basket in; its result if the user had one before."""
        result = None
        if self.place > 1:
            bought = set(self.basket)
            ranks = [rank for rank, product in enumerate(self.best, start=1) if product in bought]
            precision = sum(hits / rank for hits, rank in enumerate(ranks, start=1))
            result = (self.place - 1, len(bought), len(ranks), precision, sum(1 / math.log2(rank + 1) for rank in ranks))
        if self.place:
            for product in self.basket:
                self.counts[product] = self.counts.get(product, 0) + 1
        candidates = {*self.best, *self.basket}
        self.best = heapq.nsmallest(self.k, candidates, key=lambda product: (-self.counts[product], product))
        self.basket = []
        return result


def replayed(lines: DataFrame, k: int = K, segment_baskets: int = SEGMENT_BASKETS) -> DataFrame:
    """One row per basket from each user's second on: earlier baskets, products, and hits among the best ``k``.

    ``lines`` holds ``user_id, place, product_id``, each product once a basket.
    """

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, results = None, Replay(k), []
        for batch in batches:
            for user, segment, place, product, earlier in zip(*(column.to_pylist() for column in batch.columns)):
                if (user, segment) != current or place != state.place:
                    results.append(state.close_basket())
                    if (user, segment) != current:
                        current, state = (user, segment), Replay(k)
                    state.place = place
                if not place:
                    state.counts[product] = earlier
                state.basket.append(product)
            yield as_batch(results)
            results = []
        yield as_batch([state.close_basket()])

    def as_batch(results: list) -> pa.RecordBatch:
        columns = list(zip(*filter(None, results))) or [()] * 5
        types = (pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = ["history_baskets", "_r", "_hits", "_ap_sum", "_dcg"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = with_starting_counts(lines, segment_baskets)
    in_order = rows.repartition("user_id", "segment").sortWithinPartitions("user_id", "segment", "place")
    return in_order.mapInArrow(replay, REPLAY_SCHEMA)


def metrics_by_history(baskets: DataFrame, k: int = K) -> DataFrame:
    """Mean top-``k`` metrics of replayed baskets for every number of earlier baskets."""
    return baskets.select("history_baskets", *metric_columns(k)).groupBy("history_baskets").agg(
        F.count("*").alias("baskets"),
        F.avg("precision_at_k").alias("mean_precision_at_k"),
        F.avg("recall_at_k").alias("mean_recall_at_k"),
        F.avg("map_at_k").alias("map_at_k"),
        F.avg("ndcg_at_k").alias("mean_ndcg_at_k"),
    )


#: Reference SQL (DuckDB): every earlier product of every basket is counted and ranked anew.
BACKTEST_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM basket_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT user_id, order_number, order_id, product_id FROM order_lines_prior JOIN o USING (order_id)
      WHERE product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number NULLS LAST, order_id) AS place
      FROM (SELECT DISTINCT user_id, order_number, order_id FROM l)),
p AS (SELECT b.user_id, b.place, l.product_id FROM l JOIN b USING (order_id)),
c AS (SELECT b.user_id, b.place, p.product_id, count(*) AS n
      FROM b JOIN p ON p.user_id = b.user_id AND p.place < b.place GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, place ORDER BY n DESC, product_id) AS rank FROM c),
h AS (SELECT user_id, place, rank, row_number() OVER (PARTITION BY user_id, place ORDER BY rank) AS hits
      FROM k JOIN p USING (user_id, place, product_id) WHERE rank <= 10),
m AS (SELECT user_id, place, count(*) AS hits, sum(hits / rank) AS ap, sum(1 / log2(rank + 1)) AS dcg FROM h GROUP BY ALL),
r AS (SELECT user_id, place, count(*) AS r FROM p WHERE place > 1 GROUP BY ALL)
SELECT CAST(place - 1 AS INTEGER) AS history_baskets, count(*)::BIGINT AS baskets,
       avg(coalesce(hits, 0) / 10) AS mean_precision_at_k, avg(coalesce(hits, 0) / r) AS mean_recall_at_k,
       avg(coalesce(ap, 0) / least(r, 10)) AS map_at_k,
       avg(coalesce(dcg, 0) / list_sum([1 / log2(i + 1) FOR i IN range(1, least(r, 10) + 1)])) AS mean_ndcg_at_k
FROM r LEFT JOIN m USING (user_id, place) GROUP BY place
"""
