"""Labelled samples from small hand-made tables."""

from __future__ import annotations

from nextcart.operators import samples as S


def test_only_users_with_a_target_order_bring_their_history(spark, monkeypatch):
    orders = spark.createDataFrame(
        [(1, 1, "prior", 1), (2, 1, " Train", 2), (3, 2, "prior", 1), (4, 2, "test", 2), (5, 3, "train", 1)],
        "order_id bigint, user_id bigint, eval_set string, order_number int",
    )
    prior = spark.createDataFrame([(1, 10), (1, 11), (3, 10)], "order_id bigint, product_id bigint")
    train = spark.createDataFrame([(2, 11), (2, 12), (5, 10)], "order_id bigint, product_id bigint")
    products = spark.createDataFrame([(10,), (11,)], "product_id bigint")
    joined, history_pairs = [], S.history_pairs
    monkeypatch.setattr(S, "history_pairs", lambda given, *others: joined.append(given) or history_pairs(given, *others))
    found = S.build_samples(orders, prior, train, products)
    assert {tuple(r) for r in found.collect()} == {(1, 10, 0), (1, 11, 1), (1, 12, 1)}
    assert {r["user_id"] for r in joined[0].collect()} == {1, 3}
