"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraroute.llm.common import materialise


def _contract(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    With ``larger_only`` only neighbours above the node move (the large star);
    otherwise the node and its smaller neighbours do (the small star).
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = around.join(lowest, "a")
    if larger_only:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    A component is named by its smallest node. Each pass is two grouped minima
    and two equi-joins, whose crowded nodes adaptive execution can split; the
    passes needed grow with the logarithm of the longest chain of links. Links
    from a node to itself and repeated links change nothing, and an empty table
    gives an empty result.
    """
    edges = materialise(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        edges = materialise(_contract(_contract(edges, True), False), "stars")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
