"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node of the edges `a`, `b`.

    Alternates two rewritings until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest node it sees. Rounds grow
    with the logarithm of the longest path. The smallest neighbour is aggregated
    before it is joined back, so a node with very many neighbours can be split.
    No edges give an empty table.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Edges to a smaller neighbour of a local minimum are gone; each node keeps one to its smallest.
        larger = larger.filter("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b")).distinct()
