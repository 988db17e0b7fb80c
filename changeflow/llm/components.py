"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or smaller) neighbours of each node to the least of its neighbourhood."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = around.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its least reachable id, of every node of the edges ``a``-``b`` but the least ones.

    Each round joins neighbourhoods to their least node, from the larger and then
    from the smaller side, until nothing changes. A node's neighbours are only
    aggregated and joined, never gathered.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        edges = cut_lineage(_stars(_stars(edges, larger=True), larger=False))
