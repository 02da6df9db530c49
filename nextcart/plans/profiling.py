"""Profiling and reporting jobs over the raw basket tables.

Each function takes ``(spark, data_dir)`` and returns a small report
DataFrame computed by distributed aggregation over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.operators import catalogue as C
from nextcart.operators import integrity as I
from nextcart.operators import profile as P
from nextcart.operators.purchases import product_frequency as _product_frequency
from nextcart.sources.tables import (
    AISLES, DEPARTMENTS, ORDERS, PRIOR_LINES, PRODUCTS, RAW_TABLES, SCHEMAS, TRAIN_LINES, read_table,
    read_tables,
)

ORDER_ATTRIBUTES = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDERS)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row and column counts of the six raw tables."""
    return P.table_shapes(read_tables(spark, data_dir, RAW_TABLES, declared=False))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, position and count of present values of every raw column."""
    return P.column_profile(read_tables(spark, data_dir, RAW_TABLES, declared=False)).select(
        "table_name", "column_name", "position", "data_type", "non_null"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) of every raw column."""
    return P.column_profile(read_tables(spark, data_dir, RAW_TABLES, declared=False)).select(
        "table_name", "column_name", "n_null"
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, std, min, quartiles and max of each numeric order attribute."""
    orders = P.distinct_orders(_orders(spark, data_dir))
    return P.summary(orders, ORDER_ATTRIBUTES)


def order_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics for days since the prior order, as one row."""
    orders = P.distinct_orders(_orders(spark, data_dir))
    return P.summary(orders, ["days_since_prior_order"]).drop("column_name")


def _histogram(spark: SparkSession, data_dir: str, col: str, bins: int) -> DataFrame:
    stored = _orders(spark, data_dir).select("order_id", col)
    return P.equal_width_histogram(P.distinct_orders(stored), col, bins, stored.where("order_id is not null"))


def order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in 30 equal-width bins of days since the prior order."""
    return _histogram(spark, data_dir, "days_since_prior_order", 30)


def order_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in 24 equal-width bins of hour of day."""
    return _histogram(spark, data_dir, "order_hour_of_day", 24)


def order_dow_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in 7 equal-width bins of weekday."""
    return _histogram(spark, data_dir, "order_dow", 7)


def order_hour_dow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and users for every weekday and hour."""
    return P.hour_dow_matrix(_orders(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many history orders have each basket size."""
    return P.basket_sizes(read_table(spark, data_dir, PRIOR_LINES))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five orders with the smallest order id, columns as stored."""
    return P.smallest_by_key(_orders(spark, data_dir), "order_id", 5)


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, orders and catalogue products."""
    t = read_tables(spark, data_dir, (ORDERS, PRODUCTS))
    return P.entity_counts(t[ORDERS], t[PRODUCTS])


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, orders and products."""
    t = read_tables(spark, data_dir, (ORDERS, PRODUCTS))
    return P.entity_counts(t[ORDERS], t[PRODUCTS], approximate=True)


def approx_order_gap_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of days since the prior order."""
    orders = P.distinct_orders(_orders(spark, data_dir)).select("order_id", "days_since_prior_order")
    return P.approx_quartiles(orders, "days_since_prior_order")


def distinct_eval_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored split tags with their normalised form, orders and users."""
    return P.eval_set_counts(_orders(spark, data_dir))


def product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """History purchases (lines, not buyers) of every product."""
    return _product_frequency(read_table(spark, data_dir, PRIOR_LINES))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most purchased products."""
    return C.top_products(read_table(spark, data_dir, PRIOR_LINES), 10)


def top_products_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most purchased products with their catalogue names."""
    t = read_tables(spark, data_dir, (PRIOR_LINES, PRODUCTS))
    return C.top_products_named(t[PRIOR_LINES], t[PRODUCTS], 10)


def reorder_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of history lines that are repeat purchases."""
    return C.reorder_ratio(read_table(spark, data_dir, PRIOR_LINES))


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, reorders and reorder rate per product, with its name."""
    t = read_tables(spark, data_dir, (PRIOR_LINES, PRODUCTS))
    return C.product_reorder_rates(t[PRIOR_LINES], t[PRODUCTS])


def department_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """History purchases and their share per department."""
    t = read_tables(spark, data_dir, (PRIOR_LINES, PRODUCTS, DEPARTMENTS))
    return C.department_share(t[PRIOR_LINES], t[PRODUCTS], t[DEPARTMENTS])


def aisle_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most purchased products of every aisle."""
    t = read_tables(spark, data_dir, (PRIOR_LINES, PRODUCTS, AISLES))
    return C.aisle_top_products(t[PRIOR_LINES], t[PRODUCTS], t[AISLES], 3)


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user order count, mean gap, latest tag and history lines."""
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES))
    return C.user_order_stats(t[ORDERS], t[PRIOR_LINES])


def orders_by_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, orders and users reaching the feed per UTC day."""
    return P.ingest_days(_orders(spark, data_dir))


def order_line_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line file: raw, repeated, product-less, orphan and uncatalogued lines, empty orders."""
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES, TRAIN_LINES, PRODUCTS))
    return I.line_integrity("prior", t[PRIOR_LINES], t[ORDERS], t[PRODUCTS]).unionByName(
        I.line_integrity("train", t[TRAIN_LINES], t[ORDERS], t[PRODUCTS])
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered rows of each raw feed table."""
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES, TRAIN_LINES), declared=False)
    out = None
    for name in (ORDERS, PRIOR_LINES, TRAIN_LINES):
        part = I.redelivery(name, t[name])
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the reports above.

_DISTINCT_ORDERS = "(SELECT DISTINCT * FROM basket_orders WHERE order_id IS NOT NULL)"
_LINES = "(SELECT DISTINCT order_id, product_id, reordered FROM order_lines_prior WHERE product_id IS NOT NULL)"
_FREQ = f"(SELECT product_id, count(*)::BIGINT AS purchases FROM {_LINES} GROUP BY product_id)"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _summary_sql(c: str, with_name: bool) -> str:
    v = _nan_null(c)
    name = f"'{c}' AS column_name, " if with_name else ""
    return (
        f"SELECT {name}count({v})::BIGINT AS n, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
        f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, "
        f"max({v}) AS max FROM {_DISTINCT_ORDERS}"
    )


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(_summary_sql(c, True) for c in ORDER_ATTRIBUTES)
ORDER_GAP_SUMMARY_SQL = _summary_sql("days_since_prior_order", False)


def _histogram_sql(c: str, bins: int) -> str:
    v = _nan_null(c)
    return f"""
WITH x AS (SELECT {v} AS x FROM {_DISTINCT_ORDERS}),
xs AS (SELECT x FROM x WHERE x IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM xs HAVING count(*) > 0),
b AS (SELECT CAST(least(floor((x - lo0) * {bins}.0 / (hi0 - lo0)), {bins - 1}) AS INTEGER) AS bin FROM xs, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo0 + g.bin * ((hi0 - lo0) / {bins}) AS lo,
       lo0 + (g.bin + 1) * ((hi0 - lo0) / {bins}) AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM r, range(0, {bins}) AS g(bin) LEFT JOIN c ON c.bin = g.bin
"""


ORDER_GAP_HISTOGRAM_SQL = _histogram_sql("days_since_prior_order", 30)
ORDER_HOUR_HISTOGRAM_SQL = _histogram_sql("order_hour_of_day", 24)
ORDER_DOW_HISTOGRAM_SQL = _histogram_sql("order_dow", 7)

ORDER_HOUR_DOW_MATRIX_SQL = f"""
WITH c AS (SELECT order_dow, order_hour_of_day, count(*) AS orders, count(DISTINCT user_id) AS users
           FROM {_DISTINCT_ORDERS} GROUP BY ALL)
SELECT CAST(d AS INTEGER) AS order_dow, CAST(h AS INTEGER) AS order_hour_of_day,
       coalesce(orders, 0)::BIGINT AS orders, coalesce(users, 0)::BIGINT AS users
FROM range(0, 7) AS a(d), range(0, 24) AS b(h) LEFT JOIN c ON c.order_dow = d AND c.order_hour_of_day = h
"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT basket_size, count(*)::BIGINT AS orders FROM (
  SELECT order_id, count(*)::BIGINT AS basket_size
  FROM (SELECT DISTINCT order_id, product_id FROM order_lines_prior WHERE product_id IS NOT NULL) GROUP BY order_id)
GROUP BY basket_size
"""

TABLE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS rank, *
FROM {_DISTINCT_ORDERS} ORDER BY order_id LIMIT 5
"""

ENTITY_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT user_id) FROM basket_orders)::BIGINT AS users,
       (SELECT count(DISTINCT order_id) FROM basket_orders)::BIGINT AS orders,
       (SELECT count(DISTINCT product_id) FROM products)::BIGINT AS products
"""

DISTINCT_EVAL_SETS_SQL = f"""
SELECT eval_set AS eval_set_raw, lower(trim(eval_set)) AS eval_set, count(*)::BIGINT AS orders,
       count(DISTINCT user_id)::BIGINT AS users
FROM {_DISTINCT_ORDERS} GROUP BY eval_set
"""

PRODUCT_FREQUENCY_SQL = f"SELECT * FROM {_FREQ}"

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, product_id) AS INTEGER) AS rank, product_id, purchases
FROM {_FREQ} ORDER BY purchases DESC, product_id LIMIT 10
"""

TOP_PRODUCTS_NAMED_SQL = f"""
SELECT t.rank, t.product_id, p.product_name, t.purchases
FROM ({TOP_PRODUCTS_SQL}) t LEFT JOIN products p USING (product_id)
"""

REORDER_RATIO_SQL = f"""
SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE reordered = 1)::BIGINT AS reordered_lines,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE reordered = 1)) / count(*) END AS ratio
FROM {_LINES}
"""

PRODUCT_REORDER_RATES_SQL = f"""
SELECT l.product_id, p.product_name, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE reordered = 1)::BIGINT AS reorders,
       (count(*) FILTER (WHERE reordered = 1)) / count(*) AS reorder_rate
FROM {_LINES} l LEFT JOIN products p USING (product_id) GROUP BY l.product_id, p.product_name
"""

DEPARTMENT_PURCHASE_SHARE_SQL = f"""
WITH c AS (SELECT p.department_id, sum(f.purchases)::BIGINT AS purchases
           FROM {_FREQ} f JOIN products p USING (product_id) GROUP BY p.department_id)
SELECT c.department_id, d.department, c.purchases, c.purchases / sum(c.purchases) OVER () AS share
FROM c LEFT JOIN departments d USING (department_id)
"""

AISLE_TOP_PRODUCTS_SQL = f"""
WITH r AS (SELECT p.aisle_id, f.product_id, p.product_name, f.purchases,
                  CAST(row_number() OVER (PARTITION BY p.aisle_id ORDER BY f.purchases DESC, f.product_id) AS INTEGER)
                    AS rank
           FROM {_FREQ} f JOIN products p USING (product_id) WHERE p.aisle_id IS NOT NULL)
SELECT r.aisle_id, a.aisle, r.rank, r.product_id, r.product_name, r.purchases
FROM r LEFT JOIN aisles a USING (aisle_id) WHERE r.rank <= 3
"""

USER_ORDER_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, lower(trim(eval_set)) AS eval_set,
                  {_nan_null('days_since_prior_order')} AS gap FROM basket_orders),
u AS (SELECT user_id, count(*)::BIGINT AS orders, avg(gap) AS mean_gap,
             arg_max(eval_set, (order_number, order_id)) AS last_eval_set FROM o GROUP BY user_id),
h AS (SELECT o.user_id, count(*)::BIGINT AS history_lines
      FROM (SELECT DISTINCT order_id, product_id FROM order_lines_prior WHERE product_id IS NOT NULL) l
      JOIN (SELECT DISTINCT order_id, user_id FROM o) o USING (order_id) GROUP BY o.user_id)
SELECT u.user_id, u.orders, u.mean_gap, u.last_eval_set, coalesce(h.history_lines, 0)::BIGINT AS history_lines
FROM u LEFT JOIN h USING (user_id)
"""

ORDERS_BY_INGEST_DAY_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*)::BIGINT AS raw_rows,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS users
FROM basket_orders GROUP BY 1
"""


def _integrity_sql(source: str, table: str) -> str:
    return f"""
SELECT '{source}' AS source,
  (SELECT count(*) FROM {table})::BIGINT AS raw_rows,
  (SELECT count(*) FROM {table})::BIGINT - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT
    AS repeated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE product_id IS NULL)::BIGINT AS null_product_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d
     WHERE d.order_id NOT IN (SELECT order_id FROM basket_orders WHERE order_id IS NOT NULL)
        OR d.order_id IS NULL)::BIGINT AS orphan_order_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE d.product_id IS NOT NULL
     AND d.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))::BIGINT
    AS unknown_product_rows,
  (SELECT count(DISTINCT order_id) FROM basket_orders o WHERE lower(trim(eval_set)) = '{source}'
     AND o.order_id NOT IN (SELECT order_id FROM {table} WHERE order_id IS NOT NULL))::BIGINT AS empty_orders
"""


ORDER_LINE_INTEGRITY_SQL = _integrity_sql("prior", "order_lines_prior") + " UNION ALL " + _integrity_sql(
    "train", "order_lines_train"
)


def _redelivery_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sum(c)::BIGINT AS raw_rows, count(*)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE c > 1)::BIGINT AS repeated_keys, count(DISTINCT order_id)::BIGINT AS distinct_orders
FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL)
"""


REDELIVERY_REPORT_SQL = " UNION ALL ".join(
    _redelivery_sql(t) for t in ("basket_orders", "order_lines_prior", "order_lines_train")
)


def _shape_sql(t: str, n_cols: int) -> str:
    return f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, {n_cols} AS n_cols FROM {t}"


TABLE_SHAPES_SQL = " UNION ALL ".join(
    _shape_sql(t, n)
    for t, n in (
        ("basket_orders", 8), ("order_lines_prior", 4), ("order_lines_train", 4),
        ("products", 4), ("aisles", 2), ("departments", 2),
    )
)


def _column_profile_sql(table: str) -> str:
    fields = SCHEMAS[table].fields
    parts = []
    for pos, f in enumerate(fields, start=1):
        present_sql = f"{f.name} IS NOT NULL"
        if f.dataType.simpleString() in ("double", "float"):
            present_sql += f" AND NOT isnan({f.name})"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {pos} AS position, "
            f"'{f.dataType.simpleString()}' AS data_type, count(*)::BIGINT AS n_rows, "
            f"count(*) FILTER (WHERE {present_sql})::BIGINT AS non_null FROM {table}"
        )
    return " UNION ALL ".join(parts)


_COLUMN_PROFILE = " UNION ALL ".join(_column_profile_sql(t) for t in RAW_TABLES)

#: Reference SQL (DuckDB) for the column profile, from the declared column lists and types.
SCHEMA_PROFILE_SQL = f"SELECT table_name, column_name, position, data_type, non_null FROM ({_COLUMN_PROFILE})"

#: Reference SQL for missing values per column.
NULL_COUNTS_SQL = f"SELECT table_name, column_name, n_rows - non_null AS n_null FROM ({_COLUMN_PROFILE})"
