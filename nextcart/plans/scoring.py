"""Scoring, ranking and evaluation jobs with the hash-defined stand-in model.

The stand-in model (seed 42, k = 32, global bias 0) gives every sample user
and product exact parameter values, so scores, ranks and metrics can be
checked exactly.  The same code paths score a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcart.operators import model as M
from nextcart.operators import ranking as R
from nextcart.operators import samples as S
from nextcart.operators import split as SP
from nextcart.operators.purchases import PRODUCT_FREQUENCY_SQL, USER_PRODUCT_COUNTS_SQL, product_frequency, user_product_counts
from nextcart.plans.labelling import build_labelled_samples, samples_frame
from nextcart.sources.model_store import load_model, save_model
from nextcart.sources.tables import ORDERS, PRIOR_LINES, PRODUCTS, read_tables
from nextcart.workspace import run_folder

SEED = 42
FACTORS = 32
TEST_SIZE = 0.2


def _stored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled samples written once to a fresh run folder and read back.

    Jobs below read the samples several times (pairs, user ids, product ids,
    the split); reading a stored table computes the joins over the raw tables
    once instead of once per use.
    """
    return build_labelled_samples(spark, data_dir)


def _stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _stored_samples(spark, data_dir)
    params = M.stand_in_parameters(samples, SEED, FACTORS)
    return M.predictions(samples, params, FACTORS, 0.0)


def oracle_fm_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in parameters ``(side, id, bias, factors)`` for every sample user and product."""
    return M.stand_in_parameters(_stored_samples(spark, data_dir), SEED, FACTORS)


def fm_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled pair scored by the stand-in model: ``(user_id, product_id, score, label)``."""
    return _stand_in_predictions(spark, data_dir)


def oracle_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logistic loss of the stand-in model over all labelled pairs."""
    return M.mean_log_loss(_stand_in_predictions(spark, data_dir))


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's scored candidates with their 1-based rank."""
    return R.rank_candidates(_stand_in_predictions(spark, data_dir))


def running_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative hits and precision at each rank of each user's candidates."""
    return R.running_precision(_stand_in_predictions(spark, data_dir)).select(
        "user_id", "product_id", "rank", "label", "cum_hits", "precision_at_rank"
    )


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-scored candidates per user."""
    return R.top_k(_stand_in_predictions(spark, data_dir), R.K).select("user_id", "rank", "product_id", "score")


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct relevant (label 1) candidates."""
    return R.relevant_items(_stand_in_predictions(spark, data_dir))


def evaluable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a relevant candidate, with candidate and relevant counts."""
    return R.evaluable_users(_stand_in_predictions(spark, data_dir))


def hits_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant candidates in each user's top ten, and relevant overall."""
    return R.hits_at_k(_stand_in_predictions(spark, data_dir), R.K)


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, AP and NDCG at ten for each evaluable user."""
    return R.user_metrics(_stand_in_predictions(spark, data_dir), R.K)


def mean_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted means of the per-user metrics at ten."""
    return R.mean_metrics(R.user_metrics(_stand_in_predictions(spark, data_dir), R.K))


def _held_out_samples(samples: DataFrame) -> DataFrame:
    split = SP.user_split(samples, TEST_SIZE, SEED)
    held = split.where(F.col("split") == SP.HELD_OUT).select("user_id")
    return samples.join(held, "user_id", "left_semi")


def predict_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out users' labelled pairs scored by the stand-in model, with true ids."""
    samples = _stored_samples(spark, data_dir)
    params = M.stand_in_parameters(samples, SEED, FACTORS)
    return M.predictions(_held_out_samples(samples), params, FACTORS, 0.0)


def evaluate_oracle_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The evaluation job end to end with the stand-in model.

    Saves the stand-in parameters as model tables, loads them back (checking
    the factor length), scores the held-out users, writes per-user metrics
    and returns their means.
    """
    root = out or run_folder(spark, "evaluate_oracle_model")
    samples = _stored_samples(spark, data_dir)
    params = M.with_global(M.stand_in_parameters(samples, SEED, FACTORS), 0.0)
    save_model(params, f"{root}/model", FACTORS, SEED, SEED, TEST_SIZE)
    model = load_model(spark, f"{root}/model")
    preds = M.predictions(_held_out_samples(samples), model.parameters, model.k, model.global_bias)
    R.user_metrics(preds, R.K).write.parquet(f"{root}/user_metrics")
    return R.mean_metrics(spark.read.parquet(f"{root}/user_metrics"))


def popularity_predictions(samples: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Labelled samples scored by how often anybody bought the product."""
    return samples.join(product_frequency(prior_lines), "product_id", "left").select(
        "user_id", "product_id",
        F.coalesce(F.col("purchases"), F.lit(0)).cast("double").alias("score"),
        F.col("y").cast("float").alias("label"),
    )


def repeat_frequency_predictions(samples: DataFrame, orders: DataFrame, prior_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Labelled samples scored by how often the user bought the product."""
    counts = user_product_counts(orders, prior_lines, products).select("user_id", "product_id", "orders")
    return samples.join(counts, ["user_id", "product_id"], "left").select(
        "user_id", "product_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("double").alias("score"),
        F.col("y").cast("float").alias("label"),
    )


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean top-ten metrics when candidates are ranked by global purchase count."""
    t = read_tables(spark, data_dir, (PRIOR_LINES,))
    return R.mean_metrics(R.user_metrics(popularity_predictions(samples_frame(spark, data_dir), t[PRIOR_LINES]), R.K))


def repeat_frequency_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean top-ten metrics when candidates are ranked by the user's own purchase count."""
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES, PRODUCTS))
    preds = repeat_frequency_predictions(samples_frame(spark, data_dir), t[ORDERS], t[PRIOR_LINES], t[PRODUCTS])
    return R.mean_metrics(R.user_metrics(preds, R.K))


def user_product_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many history orders of each user held each catalogue product, first and last."""
    t = read_tables(spark, data_dir, (ORDERS, PRIOR_LINES, PRODUCTS))
    return user_product_counts(t[ORDERS], t[PRIOR_LINES], t[PRODUCTS])


_SCORED = "WITH " + S.PAIRS_SQL + "," + M.STAND_IN_PARAMETERS_SQL + "," + M.STAND_IN_SCORES_SQL

#: Reference SQL (DuckDB) for the stand-in parameters.
STAND_IN_PARAMETERS_QUERY_SQL = "WITH " + S.PAIRS_SQL + "," + M.STAND_IN_PARAMETERS_SQL + "SELECT * FROM params"

#: Reference SQL for stand-in scores of all labelled pairs.
STAND_IN_SCORES_QUERY_SQL = _SCORED + "SELECT user_id, product_id, score, label FROM sc"

#: Reference SQL for the stand-in model's mean log loss.
STAND_IN_LOG_LOSS_SQL = (
    _SCORED
    + "SELECT count(*)::BIGINT AS rows, avg(greatest(score, 0) - score * label + ln(1 + exp(-abs(score)))) AS loss FROM sc"
)

_RANKED = _SCORED + ", p AS (SELECT * FROM sc)," + R.RANKED_SQL

#: Reference SQL for ranked candidates.
RANKED_CANDIDATES_SQL = _RANKED + "SELECT user_id, product_id, score, label, rank FROM rk"

#: Reference SQL for running precision.
RUNNING_PRECISION_SQL = (
    _RANKED + "SELECT user_id, product_id, rank, label, cum_hits, cum_hits / rank AS precision_at_rank FROM rp"
)

#: Reference SQL for the top ten per user.
TOP_K_SQL = _RANKED + "SELECT user_id, rank, product_id, score FROM rk WHERE rank <= 10"

#: Reference SQL for relevant items.
RELEVANT_ITEMS_SQL = _SCORED + "SELECT DISTINCT user_id, product_id FROM sc WHERE label = 1"

#: Reference SQL for evaluable users.
EVALUABLE_USERS_SQL = (
    _SCORED
    + """SELECT user_id, count(*)::BIGINT AS candidates, count(*) FILTER (WHERE label = 1)::BIGINT AS relevant
FROM sc GROUP BY user_id HAVING count(*) FILTER (WHERE label = 1) > 0"""
)

#: Reference SQL for hits in the top ten.
HITS_AT_K_SQL = (
    _RANKED
    + """SELECT user_id, count(*) FILTER (WHERE label = 1 AND rank <= 10)::BIGINT AS hits,
       count(*) FILTER (WHERE label = 1)::BIGINT AS relevant FROM rk GROUP BY user_id"""
)

#: Reference SQL for per-user metrics at ten.
USER_METRICS_QUERY_SQL = (
    _RANKED + "," + R.USER_METRICS_SQL
    + "SELECT user_id, precision_at_k, recall_at_k, map_at_k, ndcg_at_k FROM um"
)

#: Reference SQL for mean metrics at ten.
MEAN_METRICS_QUERY_SQL = _RANKED + "," + R.USER_METRICS_SQL + R.MEAN_METRICS_SQL


def _baseline_sql(score_sql: str) -> str:
    return (
        "WITH " + S.PAIRS_SQL + ", p AS (" + score_sql + ")," + R.RANKED_SQL + "," + R.USER_METRICS_SQL
        + R.MEAN_METRICS_SQL
    )


#: Reference SQL for the popularity baseline.
POPULARITY_BASELINE_SQL = _baseline_sql(
    "SELECT s.user_id, s.product_id, CAST(coalesce(f.purchases, 0) AS DOUBLE) AS score, CAST(s.y AS FLOAT) AS label "
    "FROM s LEFT JOIN (" + PRODUCT_FREQUENCY_SQL + ") f USING (product_id)"
)

#: Reference SQL for the repeat-frequency baseline.
REPEAT_FREQUENCY_BASELINE_SQL = _baseline_sql(
    "SELECT s.user_id, s.product_id, CAST(coalesce(c.orders, 0) AS DOUBLE) AS score, CAST(s.y AS FLOAT) AS label "
    "FROM s LEFT JOIN (" + USER_PRODUCT_COUNTS_SQL + ") c USING (user_id, product_id)"
)


_HELD_OUT_SCORED = (
    _SCORED
    + ","
    + SP.USER_SPLIT_TEMPLATE_SQL.format(samples="s", seed=SEED, test_size=TEST_SIZE)
    + ", p AS (SELECT sc.user_id, sc.product_id, sc.score, sc.label FROM sc JOIN sp ON sp.user_id = sc.user_id"
    + " WHERE sp.split = 'held_out')"
)

#: Reference SQL for the held-out users' pairs scored by the stand-in model.
PREDICT_HELD_OUT_SQL = _HELD_OUT_SCORED + " SELECT user_id, product_id, score, label FROM p"

#: Reference SQL for the end-to-end evaluation with the stand-in model.
EVALUATE_ORACLE_MODEL_SQL = _HELD_OUT_SCORED + "," + R.RANKED_SQL + "," + R.USER_METRICS_SQL + R.MEAN_METRICS_SQL
