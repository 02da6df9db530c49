"""Approximate profiles and the exploration session.

Approximate counts and quartiles have no exact answer; they are checked
against the exact values within their stated error.
"""

from __future__ import annotations

import math
import os

import duckdb

from nextcart.plans import profiling


def test_approx_entity_counts_close_to_exact(spark, sf001):
    approx = profiling.approx_entity_counts(spark, sf001).first()
    exact = profiling.entity_counts(spark, sf001).first()
    for c in ("users", "orders", "products"):
        assert abs(approx[c] - exact[c]) <= max(2, 0.05 * exact[c])


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = profiling.approx_order_gap_quartiles(spark, sf001).first()
    path = os.path.join(sf001, "basket_orders.parquet")
    values = sorted(
        v
        for (v,) in duckdb.sql(
            f"SELECT DISTINCT ON (order_id) days_since_prior_order FROM '{path}' "
            "WHERE days_since_prior_order IS NOT NULL AND NOT isnan(days_since_prior_order)"
        ).fetchall()
    )
    n = len(values)
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        v = got[name]
        assert values[0] <= v <= values[-1]
        lo = values[max(0, math.floor(q * n) - max(1, n // 100) - 1)]
        hi = values[min(n - 1, math.ceil(q * n) + max(1, n // 100))]
        assert lo <= v <= hi


def _brute_smallest(rows, n):
    seen = {}
    for key, tag in sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0)):
        if key is not None and key not in seen:
            seen[key] = tag
    return [(i + 1, k) for i, k in enumerate(sorted(seen)[:n])]


def test_smallest_by_key_survives_a_crowded_head(spark):
    from nextcart.operators.profile import smallest_by_key

    # Made up: key 1 is repeated 500 times, so the head of the sort is crowded.
    rows = [(1, "copy")] * 500 + [(None, "no key"), (7, "a"), (3, "b"), (3, "b"), (9, "c"), (5, "d")]
    df = spark.createDataFrame(rows, "k bigint, tag string").repartition(4)
    for n in (3, 10):
        got = [(r["rank"], r["k"]) for r in smallest_by_key(df, "k", n).orderBy("rank").collect()]
        assert got == _brute_smallest(rows, n)
    assert smallest_by_key(df.where("k > 100"), "k", 3).count() == 0


def test_redelivery_of_an_empty_table(spark):
    from nextcart.operators.integrity import redelivery

    empty = spark.createDataFrame([], "order_id long, product_id long")
    assert tuple(redelivery("orders", empty).first()) == ("orders", 0, 0, 0, 0)
