"""Dense id numbering, index encoding and one-hot features.

Vocabularies map a raw id to ``0..n-1`` in ascending id order.  A global
order cannot come from a window without partitions (that runs in one task),
so :func:`dense_index` range-partitions the keys, numbers rows inside each
range, and adds the count of all earlier ranges - the distributed form of
``zipWithIndex``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcart.workspace import checkpoint_root


def dense_index(df: DataFrame, order_by: list[str], idx: str = "idx", buckets: int | None = None) -> DataFrame:
    """Add ``idx``: the 0-based position of each row in ascending ``order_by``.

    ``order_by`` must be unique per row.  Rows are range-partitioned into
    ``buckets`` sorted ranges (sampled boundaries keep ranges balanced even
    for skewed ids), each row gets its position inside its range, and a small
    table of per-range counts, prefix-summed, gives each range its offset.
    The ranged table is checkpointed to the shared checkpoint folder first,
    so range membership and positions stay fixed even if tasks are retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_buckets, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_bucket").agg(F.count("*").alias("_n"))
    # One row per bucket: a window over it is bounded by the bucket count.
    offsets = counts.select(
        "_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset")
    )
    cols = [c for c in df.columns]
    return ranged.join(F.broadcast(offsets), "_bucket").select(
        *cols, (F.col("_offset") + F.col("_pos")).cast("int").alias(idx)
    )


def vocabulary(samples: DataFrame, id_col: str, buckets: int | None = None) -> DataFrame:
    """``(id, idx)`` for the distinct non-null values of ``id_col``, ascending from 0."""
    ids = samples.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return dense_index(ids, ["id"], "idx", buckets)


def encode(df: DataFrame, user_vocab: DataFrame, product_vocab: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``product_idx``; an id missing from a vocabulary gets NULL."""
    u = user_vocab.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    p = product_vocab.select(F.col("id").alias("product_id"), F.col("idx").alias("product_idx"))
    return df.join(u, "user_id", "left").join(p, "product_id", "left")


def decode(encoded: DataFrame, user_vocab: DataFrame, product_vocab: DataFrame) -> DataFrame:
    """Add raw ``user_id`` and ``product_id`` for the indices; unknown indices give NULL."""
    u = user_vocab.select(F.col("idx").alias("user_idx"), F.col("id").alias("user_id"))
    p = product_vocab.select(F.col("idx").alias("product_idx"), F.col("id").alias("product_id"))
    return encoded.join(u, "user_idx", "left").join(p, "product_idx", "left")


def one_hot_indices(user_idx: Column, product_idx: Column, n_users: Column | int) -> Column:
    """Active positions of the one-hot vector: user block first, then product block.

    A missing index (NULL) leaves its block all zero, so it adds no position.
    """
    n_users = F.lit(n_users) if isinstance(n_users, int) else n_users
    return F.filter(F.array(user_idx, n_users + product_idx), lambda x: x.isNotNull())


def one_hot_features(encoded: DataFrame, n_users: int, n_products: int) -> DataFrame:
    """``features_size`` and ascending ``features_indices`` of each encoded row."""
    return encoded.withColumn("features_size", F.lit(n_users + n_products).cast("int")).withColumn(
        "features_indices", one_hot_indices(F.col("user_idx"), F.col("product_idx"), n_users).cast("array<int>")
    )


def sparse_vectors(encoded: DataFrame, n_users: int, n_products: int, out: str = "features") -> DataFrame:
    """Add an MLlib sparse vector column (values 1.0) for use with ``pyspark.ml``.

    Built with ``OneHotEncoder`` per block and ``VectorAssembler``, both
    JVM-side.  A NULL index is mapped to the block width, the one category
    ``dropLast=True`` drops, so it encodes as an all-zero block.
    """
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler

    prepared = encoded.withColumn("_u", F.coalesce(F.col("user_idx"), F.lit(n_users)).cast("double")).withColumn(
        "_p", F.coalesce(F.col("product_idx"), F.lit(n_products)).cast("double")
    )
    enc = OneHotEncoder(inputCols=["_u", "_p"], outputCols=["_uv", "_pv"], dropLast=True, handleInvalid="error")
    # Fitting sizes each block from the largest value seen; fitting on one
    # row holding the block widths pins both sizes.
    spark = encoded.sparkSession
    sizes = spark.createDataFrame([(float(n_users), float(n_products))], ["_u", "_p"])
    model = enc.fit(sizes)
    assembled = VectorAssembler(inputCols=["_uv", "_pv"], outputCol=out).transform(model.transform(prepared))
    return assembled.drop("_u", "_p", "_uv", "_pv")
