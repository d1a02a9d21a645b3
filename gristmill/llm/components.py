"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.storage import stored


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node of ``edges`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``, a row for each node that has an edge to
    another. Alternates two steps until nothing changes: link every greater
    neighbour of a node to its least neighbour, then every node's smaller
    neighbours to the least of them. The number of edges never grows, each
    round is stored in the shared folder, and only a count and a checksum reach
    the planning process.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    seen = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbours(both).select("a", F.least("a", "least").alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        large = stored(large, "edges")
        least = _least_neighbours(large)
        small = (large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        now = stored(small, "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
