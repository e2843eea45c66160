"""Connected components of a large graph, as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.storage import stored


def _with_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges (a, b) with the least neighbour of ``a`` or ``a`` itself as ``least``."""
    if both_ways:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(least, "a")


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node ``root``, for every node of ``edges`` (longs ``a``, ``b``).

    Each pass ties the larger neighbours of a node, then the smaller ones, to
    the smallest (large-star and small-star).  The number of edges never grows,
    and after a few passes every component is a star around its smallest node.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "graph-edges")
    before = _state(edges)
    while True:
        large = _with_least(edges, both_ways=True).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = _with_least(large.where("a != b").distinct(), both_ways=False)
        small = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            tied.select("a", F.col("least").alias("b")))
        edges = stored(small.where("a != b").distinct(), "graph-edges")
        before, last = _state(edges), before
        if before == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
