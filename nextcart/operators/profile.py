"""Profiling of the raw basket tables: shapes, schemas, statistics, histograms.

Every profile is a distributed aggregate.  Only scalars (a column's minimum
and maximum, or the handful of keys a preview needs) ever reach the driver;
whole-table statistics are computed in one pass per table with all columns
aggregated together, then unpivoted into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.functions.columns import nan_to_null, normalised_tag, present

FLOATING = (T.FloatType, T.DoubleType)


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, FLOATING)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per ``(table_name, column_name)``: position, type, rows and present values.

    A value is present when it is neither NULL nor, in floating columns, NaN.
    Each table is scanned once, all its columns counted in one aggregate.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(present(F.col(c), _is_floating(df, c))).alias(f"_c{i}"))
        one = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(t).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, (c, t) in enumerate(df.dtypes)
        ]
        parts.append(
            one.select(F.lit(name).alias("table_name"), "_rows", F.inline(F.array(*entries)))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_null", F.col("_rows") - F.col("non_null"))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: stored rows (repeats included) and column count."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_cols")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order, columns as stored (redelivered copies are identical)."""
    return orders.where(F.col("order_id").isNotNull()).distinct()


def summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: n, mean, sample std, min, exact interpolated quartiles, max.

    NULL and NaN are skipped.  Exact percentiles keep one counter per distinct
    value, which stays small for the bounded attributes profiled here.  All
    columns are summarised in one aggregate pass.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.get(F.col(f"q{i}"), 0).alias("p25"),
            F.get(F.col(f"q{i}"), 1).alias("p50"),
            F.get(F.col(f"q{i}"), 2).alias("p75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*entries)))


def equal_width_histogram(values: DataFrame, col: str, bins: int, observed: DataFrame | None = None) -> DataFrame:
    """``(bin, lo, hi, n)`` over ``bins`` equal-width bins spanning the observed range.

    The last bin is closed (the maximum lands in it), empty bins are kept, and
    a constant column is widened to ``[v - 0.5, v + 0.5]``.  No values give no
    rows.  Only the minimum and maximum reach the driver.  They are taken from
    ``observed`` where given: the same values with repeats, if that is cheaper
    to read.
    """
    spark = values.sparkSession
    x = nan_to_null(F.col(col).cast("double"))
    xs = values.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = (observed or values).select(x.alias("x")).agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo0, hi0 = float(stats["lo"]), float(stats["hi"])
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    width = (hi0 - lo0) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo0)) * F.lit(float(bins)) / F.lit(hi0 - lo0)), F.lit(bins - 1))
    counts = xs.groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo0) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def hour_dow_matrix(orders: DataFrame) -> DataFrame:
    """Orders and distinct users for all 168 weekday x hour cells, empty ones as 0."""
    spark = orders.sparkSession
    counts = distinct_orders(orders).groupBy("order_dow", "order_hour_of_day").agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("users")
    )
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("order_dow"), (F.col("id") % 24).cast("int").alias("order_hour_of_day")
    )
    return grid.join(F.broadcast(counts), ["order_dow", "order_hour_of_day"], "left").select(
        "order_dow",
        "order_hour_of_day",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
    )


def smallest_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest distinct ``key`` (one row per key), with ``rank``."""
    smallest = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    # At most n keys are broadcast.
    chosen = df.join(F.broadcast(smallest), key, "left_semi")
    rows = chosen.dropDuplicates([key])
    # At most n rows remain, so a window without partitions is bounded.
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy(key)).cast("int"))
    return ranked.select("rank", *df.columns)


def combine_rows(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    Each frame is padded with NULL for the others' columns, the frames are
    stacked, and ``max`` per column keeps the one non-NULL value.
    """
    columns = [c for p in parts for c in p.columns]
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    padded = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
        for p in parts
    ]
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def entity_counts(orders: DataFrame, products: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: distinct users and orders of the feed and catalogue products.

    With ``approximate=True`` the counts are HyperLogLog++ estimates with
    relative standard deviation ``rsd``; repeated rows never inflate them.
    """
    def distinct(c: str) -> Column:
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    a = orders.agg(distinct("user_id").cast("bigint").alias("users"), distinct("order_id").cast("bigint").alias("orders"))
    b = products.agg(distinct("product_id").cast("bigint").alias("products"))
    return combine_rows([a, b])


def approx_quartiles(values: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """One row ``p25, p50, p75``: approximate quartiles (rank error about 1/accuracy)."""
    v = nan_to_null(F.col(col).cast("double"))
    q = values.agg(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(F.get("q", 0).alias("p25"), F.get("q", 1).alias("p50"), F.get("q", 2).alias("p75"))


def eval_set_counts(orders: DataFrame) -> DataFrame:
    """Per stored split tag: its normalised form, orders and distinct users."""
    return (
        distinct_orders(orders)
        .groupBy(F.col("eval_set").alias("eval_set_raw"))
        .agg(F.count("*").alias("orders"), F.count_distinct("user_id").alias("users"))
        .select("eval_set_raw", normalised_tag("eval_set_raw").alias("eval_set"), "orders", "users")
    )


def basket_sizes(prior_lines: DataFrame) -> DataFrame:
    """``(basket_size, orders)``: how many history orders have each number of lines."""
    from nextcart.operators.samples import distinct_lines

    per_order = distinct_lines(prior_lines).groupBy("order_id").agg(F.count("*").alias("basket_size"))
    return per_order.groupBy("basket_size").agg(F.count("*").alias("orders"))


def ingest_days(orders: DataFrame) -> DataFrame:
    """Per UTC date of ``ingested_at``: stored rows, distinct orders and users.

    The date comes from microseconds since the epoch, so it is the UTC date
    whatever the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    return orders.groupBy(day.alias("ingest_date")).agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
    )
