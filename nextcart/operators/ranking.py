"""Per-user ranking of scored candidates and ranking-quality metrics.

Candidates of a user are that user's scored pairs.  Ranks order by score
descending with ties to the lower ``product_id``, so every metric shares one
deterministic ranking; a NULL or NaN score ranks last.

No step puts all candidates of one user into one task, because a single
heavy user may hold a large share of all pairs:

* Top-K work (recommendations, hits, metrics) filters ``row_number <= k``,
  which Spark plans as a partial per-group limit *before* the shuffle, so a
  user ships at most ``k`` rows per map task.  Per-user relevant counts are
  plain aggregates with map-side partial counts.
* Full rankings (every candidate with its rank) use a global range-partitioned
  sort on ``(user, score, product)``.  A heavy user's candidates spread over
  many sorted partitions; each row's rank is its position within its
  (partition, user) run plus the rows of that user in earlier partitions,
  summed over a small per-run count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcart.functions.columns import ideal_dcg_table
from nextcart.workspace import checkpoint_root

K = 10


def _clean_score(col: str = "score") -> Column:
    s = F.col(col)
    return F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)


def user_order(score: str = "score") -> Window:
    """Window over a user's candidates: score descending (NULL/NaN last), then product id."""
    return Window.partitionBy("user_id").orderBy(_clean_score(score).desc_nulls_last(), F.col("product_id").asc())


def _is_hit(label: str = "label") -> Column:
    return F.col(label) == 1


def _hit_flag(label: str = "label") -> Column:
    return F.when(_is_hit(label), 1).otherwise(0)


def _sorted_runs(preds: DataFrame, score: str) -> DataFrame:
    """Candidates globally sorted by (user, score desc, product), tagged with
    their sorted partition ``_part`` and a within-partition position ``_pos``.

    The range partitioner splits a heavy user over as many partitions as its
    rows need.  The sorted table is checkpointed (in the session's shared
    checkpoint folder) so every later pass sees the same partitions.
    """
    checkpoint_root(preds.sparkSession)
    ordered = (
        preds.withColumn("_s", _clean_score(score))
        .orderBy(F.col("user_id").asc_nulls_first(), F.col("_s").desc_nulls_last(), F.col("product_id").asc_nulls_first())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return ordered.checkpoint(eager=True)


def _ranked_runs(preds: DataFrame, score: str) -> DataFrame:
    """Every candidate with ``rank`` and running ``cum_hits`` within its user.

    Within one (partition, user) run, a running window over ``_pos`` gives
    the local rank and hits; a run is bounded by one sorted partition.  The
    rows and hits of the same user in earlier partitions come from the run
    count table (one row per run; a user spans at most all partitions).
    """
    runs = _sorted_runs(preds, score)
    run = Window.partitionBy("_part", "user_id").orderBy("_pos")
    local = runs.withColumn("_lrank", F.row_number().over(run)).withColumn(
        "_lhits", F.sum(_hit_flag()).over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    counts = runs.groupBy("_part", "user_id").agg(F.count("*").alias("_n"), F.sum(_hit_flag()).alias("_h"))
    earlier = Window.partitionBy("user_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_opart"),
        F.col("user_id").alias("_ouser"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_h").over(earlier), F.lit(0)).alias("_h_before"),
    )
    cond = (local["_part"] == offsets["_opart"]) & local["user_id"].eqNullSafe(offsets["_ouser"])
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn("rank", (F.col("_n_before") + F.col("_lrank")).cast("int")).withColumn(
        "cum_hits", (F.col("_h_before") + F.col("_lhits")).cast("bigint")
    )


def rank_candidates(preds: DataFrame, score: str = "score") -> DataFrame:
    """Add the 1-based ``rank`` of each candidate within its user."""
    return _ranked_runs(preds, score).select(*preds.columns, "rank")


def running_precision(preds: DataFrame, score: str = "score") -> DataFrame:
    """Rank plus ``cum_hits`` (relevant rows ranked at or above) and ``cum_hits / rank``."""
    return _ranked_runs(preds, score).select(
        *preds.columns, "rank", "cum_hits", (F.col("cum_hits") / F.col("rank")).alias("precision_at_rank")
    )


def top_k(preds: DataFrame, k: int = K, score: str = "score") -> DataFrame:
    """The best ``k`` candidates of each user (fewer if the user has fewer).

    The ``rank <= k`` filter over ``row_number`` becomes a per-group limit
    applied on each map task before the shuffle and again after it.
    """
    return preds.withColumn("rank", F.row_number().over(user_order(score)).cast("int")).where(F.col("rank") <= k)


def relevant_items(preds: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` with label 1."""
    return preds.where(_is_hit()).select("user_id", "product_id").distinct()


def candidate_counts(preds: DataFrame) -> DataFrame:
    """Per user: ``candidates`` and ``relevant`` (label-1 rows, before any cut)."""
    return preds.groupBy("user_id").agg(
        F.count("*").alias("candidates"), F.count_if(_is_hit()).alias("relevant")
    )


def evaluable_users(preds: DataFrame) -> DataFrame:
    """Users with at least one relevant candidate, with their counts."""
    return candidate_counts(preds).where(F.col("relevant") > 0)


def _top_k_hits(preds: DataFrame, k: int, score: str) -> DataFrame:
    """Per user with candidates: ``_hits``, ``_ap_sum`` and ``_dcg`` over the top ``k``.

    The running hit count is a window over at most ``k`` rows per user that
    reuses the top-k partitioning.
    """
    top = top_k(preds, k, score)
    upto = Window.partitionBy("user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = top.withColumn("_cum", F.sum(_hit_flag()).over(upto))
    return top.groupBy("user_id").agg(
        F.count_if(_is_hit()).alias("_hits"),
        F.sum(F.when(_is_hit(), F.col("_cum") / F.col("rank")).otherwise(0.0)).alias("_ap_sum"),
        F.sum(F.when(_is_hit(), 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("_dcg"),
    )


def hits_at_k(preds: DataFrame, k: int = K, score: str = "score") -> DataFrame:
    """Per user: relevant rows in the top ``k`` and relevant rows overall."""
    counts = candidate_counts(preds).select("user_id", "relevant")
    hits = _top_k_hits(preds, k, score).select("user_id", F.col("_hits").alias("hits"))
    return counts.join(hits, counts["user_id"].eqNullSafe(hits["user_id"])).select(
        counts["user_id"], "hits", "relevant"
    )


def metric_columns(k: int = K) -> list[Column]:
    """The four metrics at ``k`` from ``_r`` relevant items, and the ``_hits``, ``_ap_sum`` and ``_dcg`` of the top ``k``."""
    idcg = F.array(*[F.lit(v) for v in ideal_dcg_table(k)])
    cut = F.least(F.col("_r"), F.lit(k)).cast("int")
    return [
        (F.col("_hits") / F.lit(float(k))).alias("precision_at_k"),
        (F.col("_hits") / F.col("_r")).alias("recall_at_k"),
        (F.col("_ap_sum") / cut).alias("map_at_k"),
        F.coalesce(F.try_divide(F.col("_dcg"), F.element_at(idcg, cut)), F.lit(0.0)).alias("ndcg_at_k"),
    ]


def user_metrics(preds: DataFrame, k: int = K, score: str = "score") -> DataFrame:
    """Precision, recall, average precision and NDCG at ``k`` for users with R > 0.

    * precision = hits / k (even with fewer than k candidates)
    * recall    = hits / R, R counted before the cut
    * AP        = sum over hits of (hits so far / rank), over min(R, k)
    * NDCG      = DCG / IDCG with linear gain, DCG = sum over hits of
      1 / log2(rank + 1) and IDCG the same for min(R, k) hits at the top.

    R comes from a partially aggregated count over all candidates; hits, AP
    and DCG only need each user's top ``k`` rows.
    """
    relevant = evaluable_users(preds).select("user_id", F.col("relevant").alias("_r"))
    top = _top_k_hits(preds, k, score)
    per_user = relevant.join(top, relevant["user_id"].eqNullSafe(top["user_id"])).select(
        relevant["user_id"], "_r", "_hits", "_ap_sum", "_dcg"
    )
    return per_user.select("user_id", *metric_columns(k))


def mean_metrics(per_user: DataFrame) -> DataFrame:
    """One row: evaluable ``users`` and the unweighted mean of each metric (MAP for AP)."""
    return per_user.agg(
        F.count("*").alias("users"),
        F.avg("precision_at_k").alias("mean_precision_at_k"),
        F.avg("recall_at_k").alias("mean_recall_at_k"),
        F.avg("map_at_k").alias("map_at_k"),
        F.avg("ndcg_at_k").alias("mean_ndcg_at_k"),
    )


#: Reference SQL (DuckDB) ranking a relation ``p(user_id, product_id, score, label)``.
RANKED_SQL = """
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY
                   CASE WHEN isnan(score) THEN NULL ELSE score END DESC NULLS LAST, product_id) AS INTEGER) AS rank
       FROM p),
rp AS (SELECT *, CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY rank
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_hits
       FROM rk)
"""

#: Reference SQL for per-user metrics at 10 over ``rp``.
USER_METRICS_SQL = """
um0 AS (SELECT user_id,
               count(*) FILTER (WHERE label = 1) AS r,
               count(*) FILTER (WHERE label = 1 AND rank <= 10) AS hits,
               coalesce(sum(cum_hits / rank) FILTER (WHERE label = 1 AND rank <= 10), 0) AS ap,
               coalesce(sum(1.0 / log2(rank + 1)) FILTER (WHERE label = 1 AND rank <= 10), 0) AS dcg
        FROM rp GROUP BY user_id),
um AS (SELECT user_id, hits / 10.0 AS precision_at_k, hits / r AS recall_at_k,
              ap / least(r, 10) AS map_at_k,
              dcg / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(r, 10) + 1) AS t(i)) AS ndcg_at_k
       FROM um0 WHERE r > 0)
"""

#: Reference SQL for the one-row means over ``um``.
MEAN_METRICS_SQL = """
SELECT count(*)::BIGINT AS users, avg(precision_at_k) AS mean_precision_at_k, avg(recall_at_k) AS mean_recall_at_k,
       avg(map_at_k) AS map_at_k, avg(ndcg_at_k) AS mean_ndcg_at_k
FROM um
"""
