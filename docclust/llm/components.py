"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected links ``a, b``; ``root`` is the component's smallest node.

    Each round points every neighbour of a node to the smallest one around it,
    first among its larger neighbours, then among its smaller ones. Links stay
    at most as many as they were, and the rounds grow with the logarithm of
    the number of nodes. A round ends in a written table. Links that are
    missing an end or join a node to itself are ignored.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    def stars(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        return small.union(least).distinct()

    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = saved(stars(edges), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.union(edges.select("root", "root")).distinct()
