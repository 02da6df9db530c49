"""One-hot encodings: the MLlib vector form against a brute-force layout."""

from __future__ import annotations

from nextcart.operators.encoding import one_hot_features, sparse_vectors


def test_sparse_vectors_match_brute_force_layout(spark):
    n_users, n_products = 3, 4
    # Made up: encoded pairs, including ids missing from a vocabulary (NULL index).
    rows = [(0, 0), (2, 3), (1, None), (None, 2), (None, None), (2, 0)]
    encoded = spark.createDataFrame(rows, "user_idx int, product_idx int")
    got = sparse_vectors(encoded, n_users, n_products).collect()
    assert len(got) == len(rows)
    for r in got:
        v = r["features"]
        assert v.size == n_users + n_products
        expected = []
        if r["user_idx"] is not None:
            expected.append(r["user_idx"])
        if r["product_idx"] is not None:
            expected.append(n_users + r["product_idx"])
        assert list(v.indices) == expected
        assert list(v.values) == [1.0] * len(expected)

    indexed = {
        (r["user_idx"], r["product_idx"]): list(r["features_indices"])
        for r in one_hot_features(encoded.where("user_idx IS NOT NULL AND product_idx IS NOT NULL"), n_users, n_products).collect()
    }
    for r in got:
        key = (r["user_idx"], r["product_idx"])
        if key in indexed:
            assert indexed[key] == list(r["features"].indices)

