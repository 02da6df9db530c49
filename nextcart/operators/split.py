"""Seeded, exact, partition-independent split of users into fit and held-out sides.

Users are ordered by a keyed hash of ``'<seed>:<user_id>'`` and the first
``ceil(test_size * n)`` are held out.  The hash depends only on the seed and
the id, so the split is repeatable under any partitioning, exact in size, and
favours neither low ids nor heavy users.  The ordering uses the distributed
dense numbering, never a single-task window.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcart.functions.columns import md5_unit_hash
from nextcart.operators.encoding import dense_index

FIT = "fit"
HELD_OUT = "held_out"


def split_key(user_id: Column, seed: int) -> Column:
    """60-bit ordering key: the first 15 hex digits of ``md5('<seed>:<user_id>')``."""
    return md5_unit_hash(F.concat(F.lit(f"{seed}:"), user_id.cast("string")), 15)


def held_out_count(n_users: int, test_size: float) -> int:
    """Number of held-out users: ``ceil(test_size * n)``, computed exactly.

    The fraction is taken from its decimal text, so the count never depends
    on how the binary float product happens to round.
    """
    return int(math.ceil(Fraction(str(test_size)) * n_users))


def user_split(users: DataFrame, test_size: float = 0.2, seed: int = 42, buckets: int | None = None) -> DataFrame:
    """``(user_id, split)`` for the distinct users of ``users``."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    keyed = ids.withColumn("_key", split_key(F.col("user_id"), seed))
    ranked = dense_index(keyed, ["_key", "user_id"], "_rank", buckets)
    n = ranked.count()
    cut = held_out_count(n, test_size)
    return ranked.select(
        "user_id", F.when(F.col("_rank") < cut, F.lit(HELD_OUT)).otherwise(F.lit(FIT)).alias("split")
    )


#: Reference SQL (DuckDB) for the user split over a relation ``samples``;
#: the same hash, order and cut as :func:`user_split` with seed 42 and 0.2.
USER_SPLIT_TEMPLATE_SQL = """
su AS (SELECT DISTINCT user_id FROM {samples}),
sk AS (SELECT user_id,
              row_number() OVER (ORDER BY ('0x' || substr(md5('{seed}:' || CAST(user_id AS VARCHAR)), 1, 15))::BIGINT,
                                 user_id) - 1 AS r,
              count(*) OVER () AS n
       FROM su),
sp AS (SELECT user_id, CASE WHEN r < ceil({test_size} * n) THEN 'held_out' ELSE 'fit' END AS split FROM sk)
"""
