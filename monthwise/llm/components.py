"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; ``component`` is its smallest node.

    Alternates the large-star and small-star steps: every node first hangs its larger
    neighbours, then itself and its smaller ones, below its smallest neighbour.  The edges
    turn into one star per component in a number of rounds that grows with the logarithm
    of the longest path.  Each round is a minimum combined before the shuffle and a join
    whose hot keys Spark can split, and is written to the shared folder.
    """
    current = stored(_clean(edges.select("a", "b")), "edges")
    before = _digest(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _clean(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # _clean leaves the larger node in a, so the smallest b is the node's smallest neighbour
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stored(_clean(small.union(lowest)), "edges")
        after = _digest(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _clean(edges: DataFrame) -> DataFrame:
    """Each edge once, larger node first, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Tells whether a round changed the edges: their number and an order-free hash sum."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first())
