"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.storage import saved


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` to the smallest node seen around ``a`` (sums up map-side, so hubs are harmless)."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(lowest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a``, ``b``; direction ignored) its component.

    Returns ``node``, ``component`` (the smallest node reachable).  Nodes are
    relinked in alternation to the smallest of their larger and of their
    smaller neighbours until nothing moves, which takes about log(n) steps;
    each step is joins and grouped minima only.  Self-loops and null ends are
    ignored; no edges give no rows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        near = _towards_smallest(large)
        small = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(near.select("a", "low"))
        edges = saved(small.where("a <> b").distinct(), "edges")
