"""Ranking metrics against an independent implementation."""

from __future__ import annotations

from pyspark.sql import functions as F

from nextcart.operators import model as M


def test_ranking_metrics_agree_with_mllib_ranking_evaluator(spark, sf001):
    """Per-user metrics against MLlib's independent RankingEvaluator.

    The evaluator scores a user with no relevant item as 0 rather than
    skipping them, so it is given the evaluable users only.
    """
    from pyspark.ml.evaluation import RankingEvaluator

    from nextcart.operators import ranking as R
    from nextcart.plans.scoring import fm_score_pairs

    preds = fm_score_pairs(spark, sf001).select("user_id", "product_id", "score", "label").toPandas()
    ours = R.mean_metrics(R.user_metrics(spark.createDataFrame(preds), R.K)).first()

    lists = []
    for user, group in preds.groupby("user_id"):
        relevant = [float(p) for p in group.loc[group["label"] == 1, "product_id"]]
        if not relevant:
            continue
        ranked = group.sort_values(["score", "product_id"], ascending=[False, True])
        lists.append(([float(p) for p in ranked["product_id"]], relevant))
    assert ours["users"] == len(lists)
    frame = spark.createDataFrame(lists, "prediction array<double>, label array<double>")
    for metric, column in (
        ("precisionAtK", "mean_precision_at_k"),
        ("recallAtK", "mean_recall_at_k"),
        ("meanAveragePrecisionAtK", "map_at_k"),
        ("ndcgAtK", "mean_ndcg_at_k"),
    ):
        theirs = RankingEvaluator(metricName=metric, k=R.K).evaluate(frame)
        assert abs(theirs - ours[column]) < 1e-9, metric


def test_scoring_sorts_no_vectors_and_leaves_the_pairs_by_user(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        samples = spark.createDataFrame([(u, p, (u + p) % 2) for u in range(6) for p in range(5)], "user_id long, product_id long, y int")
        scored = M.predictions(samples, M.stand_in_parameters(samples, k=4), 4)
        counted = scored.groupBy("user_id").agg(F.sum("score"))
        plan = counted._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin [user_id" in plan
        above_join = plan[: plan.index("ShuffledHashJoin [user_id")]
        assert "Exchange" not in above_join and "Sort " not in above_join
        assert counted.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
