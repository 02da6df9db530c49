"""Factorization-machine parameters as tables, and scoring with them.

A model is one table ``(side, id, bias, factors)``: side ``'user'`` and
``'product'`` rows hold a bias and a length-``k`` factor vector per raw id,
and one ``'global'`` row (id 0, empty factors) holds the global bias.  The
score of a pair is the logit

    b + b_user + b_product + dot(v_user, v_product)

with no sigmoid.  An id without parameters contributes bias 0 and zero
factors, so unknown (cold) users are ranked by product bias alone.

Scoring joins the pairs to the parameter rows, so the model never passes
through the driver and its size is bounded only by the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcart.functions.columns import dot, log_loss, md5_unit_hash

USER = "user"
PRODUCT = "product"
GLOBAL = "global"


def hashed_unit_value(seed: int, side: str, id_col: Column, j: Column) -> Column:
    """Deterministic parameter value in ``[-1, 1]`` in steps of 1/64.

    ``h`` is the first 8 hex digits of ``md5('<seed>:<side>:<id>:<j>')`` and
    the value is ``(h mod 129 - 64) / 64``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(side), id_col.cast("string"), j.cast("string"))
    return (md5_unit_hash(text, 8) % 129 - 64).cast("double") / 64.0


def hashed_parameters(ids: DataFrame, side: str, seed: int = 42, k: int = 32, scale: float = 1.0) -> DataFrame:
    """Parameter rows for the distinct ``id`` of ``ids``: bias uses ``j = -1``,
    factors ``j = 0..k-1``; all values multiplied by ``scale``."""
    idc = F.col("id")
    factors = F.array(*[hashed_unit_value(seed, side, idc, F.lit(j)) * scale for j in range(k)])
    return ids.select("id").where(idc.isNotNull()).distinct().select(
        F.lit(side).alias("side"),
        idc.alias("id"),
        (hashed_unit_value(seed, side, idc, F.lit(-1)) * scale).alias("bias"),
        factors.alias("factors"),
    )


def stand_in_parameters(samples: DataFrame, seed: int = 42, k: int = 32, scale: float = 1.0) -> DataFrame:
    """Hash-defined parameters for every user and product of ``samples``.

    Values are exact multiples of 1/64 (times ``scale``), so scores built from
    them are exact in any summation order.  This deterministic model makes
    scoring, ranking and evaluation testable exactly, and (scaled down) is a
    seeded starting point for training.
    """
    users = hashed_parameters(samples.select(F.col("user_id").alias("id")), USER, seed, k, scale)
    products = hashed_parameters(samples.select(F.col("product_id").alias("id")), PRODUCT, seed, k, scale)
    return users.unionByName(products)


def with_global(params: DataFrame, global_bias: float = 0.0) -> DataFrame:
    """Add the ``'global'`` row (id 0, empty factors) holding the global bias."""
    spark = params.sparkSession
    g = spark.range(1).select(
        F.lit(GLOBAL).alias("side"),
        F.lit(0).cast("bigint").alias("id"),
        F.lit(float(global_bias)).alias("bias"),
        F.array().cast("array<double>").alias("factors"),
    )
    return params.where(F.col("side") != GLOBAL).unionByName(g)


def side_table(params: DataFrame, side: str, key: str) -> DataFrame:
    """Parameter rows of one side renamed for joining on ``key``."""
    tag = "u" if side == USER else "p"
    return params.where(F.col("side") == side).select(
        F.col("id").alias(key), F.col("bias").alias(f"_b{tag}"), F.col("factors").alias(f"_v{tag}")
    )


def score_pairs(pairs: DataFrame, params: DataFrame, k: int, global_bias: Column | float = 0.0) -> DataFrame:
    """Add ``score`` to every ``(user_id, product_id)`` row of ``pairs``.

    Two left joins fetch each side's parameters; the score is one generated
    column expression (the dot product is unrolled over ``k``).  The users
    come last and are hashed, as they have one row per id: pairs are never
    sorted with a vector attached, and the scored pairs lie by user, as
    rankings and counts per user need them.
    """
    gb = global_bias if isinstance(global_bias, Column) else F.lit(float(global_bias))
    joined = pairs.join(side_table(params, PRODUCT, "product_id"), "product_id", "left").join(
        side_table(params, USER, "user_id").hint("shuffle_hash"), "user_id", "left"
    )
    score = gb + F.coalesce(F.col("_bu"), F.lit(0.0)) + F.coalesce(F.col("_bp"), F.lit(0.0)) + dot("_vu", "_vp", k)
    return joined.withColumn("score", score).drop("_bu", "_bp", "_vu", "_vp")


def predictions(samples: DataFrame, params: DataFrame, k: int, global_bias: float = 0.0) -> DataFrame:
    """``(user_id, product_id, score, label)`` for labelled samples (``y`` as float)."""
    pairs = samples.select("user_id", "product_id", F.col("y").cast("float").alias("label"))
    return score_pairs(pairs, params, k, global_bias).select("user_id", "product_id", "score", "label")


def mean_log_loss(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: ``rows`` and the mean logistic ``loss`` (NULL with no rows)."""
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(log_loss(F.col(score), F.col(label).cast("double"))).alias("loss"),
    )


#: Reference SQL (DuckDB) for the stand-in parameters of a relation ``s``
#: of labelled samples, seed 42 and k = 32; value = (h % 129 - 64) / 64.
STAND_IN_PARAMETERS_SQL = """
ids AS (SELECT DISTINCT 'user' AS side, user_id AS id FROM s
        UNION SELECT DISTINCT 'product', product_id FROM s),
pv AS (SELECT side, id, j,
              ((('0x' || substr(md5('42:' || side || ':' || CAST(id AS VARCHAR) || ':' || CAST(j AS VARCHAR)), 1, 8))::BIGINT
                % 129) - 64) / 64.0 AS v
       FROM ids, range(-1, 32) AS r(j)),
params AS (SELECT side, id,
                  max(v) FILTER (WHERE j = -1) AS bias,
                  list(v ORDER BY j) FILTER (WHERE j >= 0) AS factors
           FROM pv GROUP BY side, id)
"""

#: Reference SQL for stand-in scores of every labelled pair.
STAND_IN_SCORES_SQL = """
sc AS (SELECT s.user_id, s.product_id, CAST(s.y AS FLOAT) AS label,
              0.0 + u.bias + p.bias + list_dot_product(u.factors, p.factors) AS score
       FROM s JOIN params u ON u.side = 'user' AND u.id = s.user_id
              JOIN params p ON p.side = 'product' AND p.id = s.product_id)
"""
