"""Labelled user-product samples from purchase histories and target baskets.

A user's *history* is every catalogue product bought in their history
orders; their *target* is the products of their target (``train``) basket.
Each product in the target is a positive (``y = 1``, first-time purchases
included); each history product missing from the target is a negative
(``y = 0``).  Only users with both a history and a target are kept.

The work is done on flat ``(user_id, product_id)`` pairs rather than per-user
sets, so no task ever has to hold a heavy user's whole basket list, and the
pairs are deduplicated with map-side partial aggregation before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcart.functions.columns import normalised_tag


def order_keys(orders: DataFrame) -> DataFrame:
    """One row per order: ``order_id, user_id, order_number, eval_set`` (normalised).

    Redelivered copies of an order are identical in every column, so a plain
    distinct over the projected columns keeps exactly one row per order; it
    runs as a code-generated hash aggregate with map-side combining.
    """
    return (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", "user_id", "order_number", normalised_tag("eval_set").alias("eval_set"))
        .distinct()
    )


def catalogue_ids(products: DataFrame) -> DataFrame:
    """Distinct non-null catalogue product ids."""
    return products.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a product, one per ``(order_id, product_id)``.

    Only exact redelivered copies repeat a key, so any copy is kept.
    """
    return lines.where(F.col("product_id").isNotNull()).dropDuplicates(["order_id", "product_id"])


def history_pairs(orders: DataFrame, prior_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` bought in history orders.

    History lines are joined to their order (any split tag) and kept only if
    the product is in the catalogue; lines of unknown orders drop out.
    Pairs are deduplicated before the catalogue check, so the join on the
    (skewed) product key sees each pair once.
    """
    lines = prior_lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    pairs = lines.join(order_keys(orders).select("order_id", "user_id"), "order_id").select(
        "user_id", "product_id"
    ).distinct()
    return pairs.join(catalogue_ids(products), "product_id", "left_semi").select("user_id", "product_id")


def target_pairs(orders: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` in target baskets (orders tagged ``train``).

    Target products are not checked against the catalogue; several target
    orders of one user merge.
    """
    targets = order_keys(orders).where(F.col("eval_set") == "train").select("order_id", "user_id")
    lines = train_lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return lines.join(targets, "order_id").select("user_id", "product_id").distinct()


def awaiting_users(orders: DataFrame) -> DataFrame:
    """Distinct users with an order tagged ``test``: a next basket awaits them."""
    return order_keys(orders).where(F.col("eval_set") == "test").select("user_id").distinct()


def labelled_samples(history: DataFrame, target: DataFrame) -> DataFrame:
    """``(user_id, product_id, y)``: target products are 1, other history products 0.

    Users lacking either side are dropped.  The two inputs are tagged,
    stacked and grouped once per pair.  The users having both sides come
    from a per-user aggregate of the pair flags (map-side partial, so a heavy
    user costs one row per task), and a semi-join keeps their pairs; a skewed
    user's partition of that join can be split by adaptive execution.
    """
    tagged = history.select(
        "user_id", "product_id", F.lit(1).alias("in_history"), F.lit(0).alias("y")
    ).unionByName(
        target.select("user_id", "product_id", F.lit(0).alias("in_history"), F.lit(1).alias("y"))
    )
    pairs = tagged.groupBy("user_id", "product_id").agg(
        F.max("in_history").alias("in_history"), F.max("y").alias("y")
    )
    both = (
        pairs.groupBy("user_id")
        .agg(F.max("in_history").alias("_h"), F.max("y").alias("_t"))
        .where((F.col("_h") == 1) & (F.col("_t") == 1))
        .select("user_id")
    )
    return pairs.join(both, "user_id", "left_semi").select("user_id", "product_id", F.col("y").cast("int").alias("y"))


def build_samples(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Labelled samples straight from the raw tables.

    Users without a target order have no samples, so their histories are left
    out before the lines are joined.
    """
    with_target = order_keys(orders).where(F.col("eval_set") == "train").select("user_id")
    asked = orders.join(with_target, "user_id", "left_semi")
    return labelled_samples(history_pairs(asked, prior_lines, products), target_pairs(orders, train_lines))


def sorted_sets(pairs: DataFrame, name: str) -> DataFrame:
    """Per user, the ascending array of the products of distinct pairs.

    The array of one user is bounded by the products that user bought.
    """
    return pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("product_id")).alias(name))


def user_baskets(history: DataFrame, target: DataFrame) -> DataFrame:
    """History set, target set and negatives (history minus target) per user with both."""
    h = sorted_sets(history, "all_products")
    t = sorted_sets(target, "train_products")
    return h.join(t, "user_id").select(
        "user_id",
        "all_products",
        "train_products",
        F.array_except("all_products", "train_products").alias("negative_samples"),
    )


def sample_counts(samples: DataFrame, history: DataFrame) -> DataFrame:
    """One-row summary of samples: totals by label, distinct users and products,
    and positives the user had already bought (catalogue-checked history)."""
    seen = history.select("user_id", "product_id", F.lit(1).alias("_seen"))
    flagged = samples.join(seen, ["user_id", "product_id"], "left")
    return flagged.agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("y") == 1).alias("positives"),
        F.count_if(F.col("y") == 0).alias("negatives"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        F.count_if((F.col("y") == 1) & (F.col("_seen") == 1)).alias("positives_bought_before"),
    )


#: Reference SQL (DuckDB) for the order keys, history and target pairs;
#: the building block of the sample queries below.
PAIRS_SQL = """
o AS (SELECT DISTINCT order_id, user_id, order_number, lower(trim(eval_set)) AS eval_set
      FROM basket_orders WHERE order_id IS NOT NULL),
h AS (SELECT DISTINCT o.user_id, l.product_id
      FROM order_lines_prior l JOIN o USING (order_id)
      WHERE l.product_id IS NOT NULL
        AND l.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
t AS (SELECT DISTINCT o.user_id, l.product_id
      FROM order_lines_train l JOIN o USING (order_id)
      WHERE o.eval_set = 'train' AND l.product_id IS NOT NULL),
s AS (SELECT user_id, product_id, CAST(max(y) AS INTEGER) AS y
      FROM (SELECT user_id, product_id, 0 AS y FROM h UNION ALL SELECT user_id, product_id, 1 FROM t)
      WHERE user_id IN (SELECT user_id FROM h) AND user_id IN (SELECT user_id FROM t)
      GROUP BY user_id, product_id)
"""

#: Reference SQL for the labelled samples.
LABELLED_SAMPLES_SQL = "WITH " + PAIRS_SQL + "SELECT user_id, product_id, y FROM s"

#: Reference SQL for per-user history sets.
HISTORY_SETS_SQL = (
    "WITH " + PAIRS_SQL + "SELECT user_id, list_sort(list(product_id)) AS all_products FROM h GROUP BY user_id"
)

#: Reference SQL for per-user target sets.
TARGET_SETS_SQL = (
    "WITH " + PAIRS_SQL + "SELECT user_id, list_sort(list(product_id)) AS train_products FROM t GROUP BY user_id"
)

#: Reference SQL for paired history and target sets with negatives.
USER_BASKETS_SQL = (
    "WITH "
    + PAIRS_SQL
    + """, hs AS (SELECT user_id, list_sort(list(product_id)) AS all_products FROM h GROUP BY user_id),
ts AS (SELECT user_id, list_sort(list(product_id)) AS train_products FROM t GROUP BY user_id),
ns AS (SELECT user_id, list_sort(list(product_id)) AS negative_samples FROM s WHERE y = 0 GROUP BY user_id)
SELECT hs.user_id, all_products, train_products, coalesce(negative_samples, []::BIGINT[]) AS negative_samples
FROM hs JOIN ts USING (user_id) LEFT JOIN ns USING (user_id)"""
)

#: Reference SQL for the one-row sample summary.
SAMPLE_COUNTS_SQL = (
    "WITH "
    + PAIRS_SQL
    + """SELECT count(*)::BIGINT AS samples,
       count(*) FILTER (WHERE y = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE y = 0)::BIGINT AS negatives,
       count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT product_id)::BIGINT AS products,
       count(*) FILTER (WHERE y = 1 AND (user_id, product_id) IN (SELECT (user_id, product_id) FROM h))::BIGINT
         AS positives_bought_before
FROM s"""
)
