"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.sources.sinks import materialize


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each left node with the lowest of its right nodes (itself included)."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every higher neighbour of a node to the node's lowest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_to_lowest(both), "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its lower neighbours to the lowest of them."""
    low = _to_lowest(edges)
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Lowest reachable node of every linked node.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    loops do not matter. Returns ``node, component`` for nodes that have a link
    to another node. Alternates large-star and small-star steps until the edges
    are stars around their lowest node, which takes a logarithmic number of
    rounds also on long chains. Each round is written to the shared work folder,
    so a lost executor never costs more than one round.
    """
    spark = links.sparkSession
    edges = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = materialize(spark, edges, "component-edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = seen
        edges = _small_star(_large_star(edges))
