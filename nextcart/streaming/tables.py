"""Keyed result tables that streaming queries upsert into, batch by batch.

A keyed result (running counts per product, purchase sets per user) is cut
into buckets by a hash of its key.  A micro-batch merges its changed rows into
their buckets, writes only these anew, and then commits a manifest, a small
table that names the folder of every bucket:

* a micro-batch replayed after a restart finds its manifest already committed
  and writes nothing (the upsert is idempotent);
* a micro-batch cut short leaves bucket folders that no manifest names;
* readers always see the buckets of one manifest, never a half-merged table.

Folders that the last two manifests no longer name are removed if the same run
wrote them.  A table keeps the number of buckets that it started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.workspace import committed_attempt, remove_own, write_attempt

MANIFEST_SCHEMA = "bucket int, path string, buckets int"


def _manifest_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/manifests/batch={batch_id}"


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/manifests")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("batch="))


def latest_manifest(spark: SparkSession, root: str, before: int | None = None) -> tuple[dict[int, str], int | None]:
    """Folder of every filled bucket and the number of buckets, as last committed (below batch ``before`` if given)."""
    for batch_id in reversed(_batch_ids(spark, root)):
        if before is not None and batch_id >= before:
            continue
        found = committed_attempt(spark, _manifest_path(root, batch_id))
        if found is not None:
            rows = spark.read.schema(MANIFEST_SCHEMA).parquet(found).collect()
            return {r["bucket"]: r["path"] for r in rows}, rows[0]["buckets"] if rows else None
    return {}, None


def upsert_batch(
    batch: DataFrame, batch_id: int, root: str, keys: list[str], written: set[str] | None = None, buckets: int | None = None
) -> None:
    """Merge a micro-batch's rows into the keyed table at ``root``.

    Rows of the batch, one per key, replace rows with the same key; other
    rows are kept.  Meant to be called from ``foreachBatch``.  ``written``
    remembers the folders of this run from one batch to the next, so that
    superseded ones can be removed; without it all are kept.  A new table gets
    ``buckets`` buckets, by default as many as the session has shuffle
    partitions.
    """
    spark = batch.sparkSession
    if committed_attempt(spark, _manifest_path(root, batch_id)) is not None:
        return
    current, started_with = latest_manifest(spark, root, before=batch_id)
    buckets = started_with or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = [c for c in batch.columns if c not in keys]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = batch.withColumn("_bucket", bucket).persist()  # evaluated once, for the buckets and for their rows
    try:
        changed = [r["_bucket"] for r in changes.select("_bucket").distinct().collect()]
        rows = changes.withColumn("_new", F.lit(1))
        stale = [current[b] for b in changed if b in current]
        if stale:
            kept = spark.read.schema(batch.schema).parquet(*stale).withColumn("_bucket", bucket)
            rows = rows.unionByName(kept.withColumn("_new", F.lit(0)))
        # Grouping by bucket and key reuses the exchange by bucket.
        merged = rows.repartition("_bucket").groupBy("_bucket", *keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        following = dict(current)
        if changed:
            path = write_attempt(merged.select("_bucket", *keys, "_row.*"), f"{root.rstrip('/')}/buckets", ["_bucket"])
            following.update({b: f"{path}/_bucket={b}" for b in changed})
    finally:
        changes.unpersist()
    manifest = spark.createDataFrame([(b, p, buckets) for b, p in sorted(following.items())], MANIFEST_SCHEMA)
    write_attempt(manifest.coalesce(1), _manifest_path(root, batch_id))
    if written is not None:
        for path in written - set(current.values()) - set(following.values()):
            remove_own(spark, path)
            written.discard(path)
        written.update(following[b] for b in changed)


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table at ``root`` as last committed, or an empty table of ``schema``."""
    current, _ = latest_manifest(spark, root)
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*current.values())
