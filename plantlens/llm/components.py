"""Connected components of an edge list that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    ``edges`` point from the larger to the smaller node.  With ``both_ways`` only the larger
    neighbours move, without it the smaller ones do.
    """
    if both_ways:
        near = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("to"))
    moved = near.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("to").alias("b")).union(
            least.select("a", F.col("to").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its least node) for every node of the links ``a, b``.

    Each round shortens all paths, so their number grows with the logarithm of the longest one.
    Every round is checkpointed.  Nodes with a NULL or only links to themselves are left out.
    """
    links = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = _linked_to_least(_linked_to_least(links, True), False).checkpoint()
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()
