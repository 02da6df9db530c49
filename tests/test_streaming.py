"""Streaming jobs: restarts, late and repeated input, idempotent upserts.

The raw tables are cut into several files that arrive in turns; the
stream is run, stopped, given more files and restarted.  Whatever the
division, the final tables must equal the batch results stated in SQL.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from nextcart.operators import samples
from nextcart.plans import profiling
from nextcart.sources.tables import read_table
from nextcart.streaming import jobs as J
from nextcart.streaming import tables
from nextcart.streaming.tables import latest_manifest, read_latest, upsert_batch
from nextcart.workspace import write_attempt
from oracle import assert_same, duck


def _cut(src: str, dest: str, parts: int, reverse: bool = False) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dest`` (row ranges, optionally last first)."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    pieces = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        pieces = pieces[::-1]
    os.makedirs(dest, exist_ok=True)
    names = []
    for i, piece in enumerate(pieces):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        names.append(path)
        pq.write_table(piece, path)
    return names


def _arrive(files: list[str], feed: str) -> None:
    os.makedirs(feed, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(f)))


def test_product_frequency_stream_counts_copies_once(spark, scratch, data_root):
    odd = os.path.join(data_root, "odd")
    base = os.path.join(scratch, "frequency-stream")
    files = _cut(os.path.join(odd, "order_lines_prior.parquet"), os.path.join(base, "cut"), 4, reverse=True)
    feed, out = os.path.join(base, "feed"), os.path.join(base, "out")
    _arrive(files[:3], feed)
    J.product_frequency_job(spark, feed, out, max_files_per_trigger=1)
    _arrive(files[3:], feed)
    final = J.product_frequency_job(spark, feed, out, max_files_per_trigger=1)
    assert_same(final, duck(odd), profiling.PRODUCT_FREQUENCY_SQL)


def test_user_sets_stream_restarts_to_history_sets(spark, scratch, data_root):
    odd = os.path.join(data_root, "odd")
    base = os.path.join(scratch, "sets-stream")
    files = _cut(os.path.join(odd, "order_lines_prior.parquet"), os.path.join(base, "cut"), 3)
    feed, out = os.path.join(base, "feed"), os.path.join(base, "out")
    orders = read_table(spark, odd, "basket_orders")
    products = read_table(spark, odd, "products")
    _arrive(files[:1], feed)
    J.user_history_sets_job(spark, feed, orders, products, out, max_files_per_trigger=1)
    _arrive(files[1:], feed)
    final = J.user_history_sets_job(spark, feed, orders, products, out, max_files_per_trigger=1)
    assert_same(final, duck(odd), samples.HISTORY_SETS_SQL)


def test_user_sets_stream_learns_orders_that_came_between_runs(spark, scratch, data_root):
    odd = os.path.join(data_root, "odd")
    base = os.path.join(scratch, "growing-sets-stream")
    files = _cut(os.path.join(odd, "order_lines_prior.parquet"), os.path.join(base, "cut"), 2)
    feed, out = os.path.join(base, "feed"), os.path.join(base, "out")
    orders = read_table(spark, odd, "basket_orders")
    products = read_table(spark, odd, "products")
    _arrive(files[:1], feed)
    known = orders.join(spark.read.parquet(files[0]), "order_id", "left_semi")
    J.user_history_sets_job(spark, feed, known, products, out)
    _arrive(files[1:], feed)
    final = J.user_history_sets_job(spark, feed, orders, products, out)
    assert_same(final, duck(odd), samples.HISTORY_SETS_SQL)


def test_upsert_batch_is_idempotent(spark, scratch):
    root = os.path.join(scratch, "upsert-table")
    b0 = spark.createDataFrame([(1, 5), (2, 7)], "product_id bigint, purchases bigint")
    b1 = spark.createDataFrame([(2, 9), (3, 1)], "product_id bigint, purchases bigint")
    upsert_batch(b0, 0, root, ["product_id"])
    upsert_batch(b1, 1, root, ["product_id"])
    # Replaying batch 1 (as after a restart) leaves the table unchanged.
    upsert_batch(b1, 1, root, ["product_id"])
    got = sorted(tuple(r) for r in read_latest(spark, root, "product_id bigint, purchases bigint").collect())
    assert got == [(1, 5), (2, 9), (3, 1)]


def test_upsert_rewrites_only_changed_buckets_and_removes_old_ones(spark, scratch):
    root, schema, written = os.path.join(scratch, "bucket-table"), "product_id bigint, purchases bigint", set()
    expected = {i: 0 for i in range(100)} | {None: 0}
    upsert_batch(spark.createDataFrame(list(expected.items()), schema), 0, root, ["product_id"], written, buckets=16)
    seen = [latest_manifest(spark, root)[0]]
    assert len(seen[0]) == 16
    for batch_id, key in enumerate([5, 5, None, 200, 5], start=1):
        expected[key] = batch_id
        upsert_batch(spark.createDataFrame([(key, batch_id)], schema), batch_id, root, ["product_id"], written)
        seen.append(latest_manifest(spark, root)[0])
        assert sum(seen[-1][b] != seen[-2][b] for b in range(16)) == 1
        assert {r["product_id"]: r["purchases"] for r in read_latest(spark, root, schema).collect()} == expected
    upsert_batch(spark.createDataFrame([], schema), 6, root, ["product_id"], written)
    assert latest_manifest(spark, root)[0] == seen[-1]
    named = {path for manifest in seen[-2:] for path in manifest.values()}
    stored = {path for manifest in seen for path in manifest.values() if os.path.exists(path)}
    assert set(seen[-1].values()) <= stored <= named


def test_stream_stopped_in_mid_batch_ends_with_the_right_table(spark, scratch, data_root, monkeypatch):
    """The second batch fails after its buckets are written and before they are committed."""
    odd = os.path.join(data_root, "odd")
    base = os.path.join(scratch, "stopped-stream")
    feed, out = os.path.join(base, "feed"), os.path.join(base, "out")
    _arrive(_cut(os.path.join(odd, "order_lines_prior.parquet"), os.path.join(base, "cut"), 3), feed)

    def failing(df, path, partition_by=None):
        if path.endswith("manifests/batch=1"):
            raise OSError("stopped")
        return write_attempt(df, path, partition_by)

    monkeypatch.setattr(tables, "write_attempt", failing)
    with pytest.raises(Exception, match="stopped"):
        J.product_frequency_job(spark, feed, out, max_files_per_trigger=1)
    monkeypatch.undo()
    assert len(os.listdir(os.path.join(out, "frequency", "buckets"))) == 2
    final = J.product_frequency_job(spark, feed, out, max_files_per_trigger=1)
    assert_same(final, duck(odd), profiling.PRODUCT_FREQUENCY_SQL)


def test_state_store_is_disk_backed_unless_chosen(spark):
    from nextcart.streaming.jobs import ROCKSDB_PROVIDER, STATE_PROVIDER, prefer_disk_state

    before = spark.conf.get(STATE_PROVIDER, None)
    try:
        spark.conf.unset(STATE_PROVIDER)
        prefer_disk_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == ROCKSDB_PROVIDER
        chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        spark.conf.set(STATE_PROVIDER, chosen)
        prefer_disk_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == chosen
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)
