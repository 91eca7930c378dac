"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its smallest node.

    Every round links each node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, so paths shrink fast. Edges stay
    in a table throughout; only their number and a checksum reach the driver. An
    empty table gives no nodes.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = edges.checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _link(both, "b > a")
        edges = _link(edges, "true").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    # In the end every node but the smallest has one edge, to the smallest.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _link(edges: DataFrame, which: str) -> DataFrame:
    """Link each node ``a``, and those of its neighbours ``b`` for which ``which`` holds, to the smallest of them all."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.union(own).where("a > b") if which == "true" else moved.where("a > b")
