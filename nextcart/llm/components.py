"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextcart.llm.tables import stored


def _summary(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (columns ``u, v``); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours on its smallest one, then itself and its smaller neighbours.
    The number of links never grows, and a few rounds suffice for the shallow
    groups that near duplicates form.
    """
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while (now := _summary(edges)) != before:
        before = now
        own = Window.partitionBy("u")
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.withColumn("_root", F.least(F.col("u"), F.min("v").over(own))).where("v > u").select(F.col("v").alias("u"), F.col("_root").alias("v"))
        small = large.where("u <> v").distinct().withColumn("_root", F.min("v").over(own))
        hung = small.select(F.explode(F.array(F.struct("u", F.col("_root").alias("v")), F.struct(F.col("v").alias("u"), F.col("_root").alias("v")))).alias("e"))
        edges = stored(hung.select("e.*").where("u <> v").distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
