"""Exact top-k inner-product search with MaxScore pruning.

A vector's components are terms, and a column of components over all vectors
is a term's postings.  Vectors are dealt into blocks, queries into smaller
ones, and each pair of blocks is searched on its own.  For each query the
terms are ordered by the most they can add to any score in the block.  The
leading, essential terms are traversed for all vectors; the others are only
probed for vectors that could still reach the k best, given what the unread
terms can add.  The blocks' best are merged at the end.  Nothing is
approximate: a vector is left out only if its bound is below k exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextcart.llm.tables import read, stored

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512  # at least, where there are enough pairs of blocks for all tasks
MOST_QUERIES = 32768
ESSENTIAL_SHARE = 0.5


def quantised(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, computed in double precision."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def usable(embedding: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(embedding.isNotNull() & finite, F.lit(False))


def best_of_block(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ``(ids, scores)`` for one query; ``postings`` is terms x vectors, ids ascending.

    ``own`` is the query's own id, which takes no part.  Ties go to the
    smaller id.
    """
    bounds = np.maximum(query * postings.max(axis=1), query * postings.min(axis=1))
    terms = np.argsort(-np.abs(bounds), kind="stable")
    essential = max(1, int(len(terms) * ESSENTIAL_SHARE))
    alive = np.flatnonzero(ids != own)
    scores = (query[terms[:essential]] @ postings[terms[:essential]])[alive]
    step = max(1, (len(terms) - essential) // 4)
    if len(alive) > k:
        # Exact scores of the leaders so far are a floor for the k-th best.
        lead = alive[np.argpartition(-scores, k - 1)[:k]]
        floor = (query @ postings[:, lead]).min()
        for at in range(essential, len(terms), step):
            competitive = scores + bounds[terms[at:]].sum() >= floor
            alive, scores = alive[competitive], scores[competitive]
            probed = terms[at : at + step]
            scores = scores + query[probed] @ postings[np.ix_(probed, alive)]
    else:
        scores = query @ postings[:, alive]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def _matrix(rows, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def search_blocks(pairs: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k best of each vector block for each query of the query block beside it."""
    for frame in pairs:
        for pair in frame.itertuples(index=False):
            width = max(map(len, [*pair.vectors, *pair.queries]), default=0)
            ids = np.asarray(pair.ids)
            order = np.argsort(ids, kind="stable")
            postings = np.ascontiguousarray(_matrix(pair.vectors, width)[order].T)
            found = [(q, *best_of_block(postings, ids[order], v, q, k)) for q, v in zip(pair.query_ids, _matrix(pair.queries, width))]
            yield pd.DataFrame(
                {
                    "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype("int64"),
                    "vec_id": np.concatenate([i for _, i, _ in found]).astype("int64"),
                    "score": np.concatenate([s for _, _, s in found]).astype("int64"),
                }
            )


def _blocks(vectors: DataFrame, n: int, rows: int, block: str, ids: str, values: str) -> DataFrame:
    """Rows of about ``rows`` vectors each, dealt by a hash of the id."""
    return (
        vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // rows)))).alias(block))
        .agg(F.collect_list(F.struct("id", "vector")).alias("_all"))
        .select(block, F.col("_all.id").alias(ids), F.col("_all.vector").alias(values))
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best vectors for every query.

    Both inputs have a unique ``id`` and ``vector``, an array of whole
    numbers; a missing last component counts as 0.  A query never finds the
    vector with its own id.  Without vectors or queries the result is empty.
    """
    spark = vectors.sparkSession
    n_vectors, n_queries = vectors.count(), queries.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = stored(_blocks(vectors, n_vectors, BLOCK_VECTORS, "block", "ids", "vectors"), "vector-blocks")
    n_blocks = max(1, -(-n_vectors // BLOCK_VECTORS))
    # A vector block is copied for every query block, so these are only as small as keeps all tasks busy.
    per_block = min(max(BLOCK_QUERIES, n_queries * n_blocks // tasks), MOST_QUERIES)
    asked = _blocks(queries, n_queries, per_block, "_query_block", "query_ids", "queries")
    # Every query block visits every vector block.  Spark sizes the visits by the queries before they are
    # copied and would broadcast them all through the driver; a merge join never does.
    visits = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    pairs = visits.hint("merge").join(shards, "block").select("ids", "vectors", "query_ids", "queries")
    pairs = pairs.repartition(max(tasks, n_blocks * -(-n_queries // per_block)))
    found = pairs.mapInPandas(lambda frames: search_blocks(frames, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = vectors.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5)
