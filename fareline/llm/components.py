"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_lowest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node, and the node itself, to the lowest id among them."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = edges.join(lowest, "a")
    moved = joined.where("b > a" if larger_only else "b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest id of its component, for every node of ``edges`` (``a``, ``b``).

    Edges are replaced by ones to lower ids until each component is a star.
    Loops (``a`` equal to ``b``) keep single nodes; repeated edges change nothing.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_lowest(_to_lowest(both, larger_only=True), larger_only=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
