"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for each node of the links (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Smallest neighbours are aggregated before the shuffle and joined back, so a
    node with very many links is never gathered in one task.  The number of
    rounds grows with the logarithm of the graph's diameter.  Links with a
    null end and links of a node to itself are ignored.
    """
    edges = checkpoint(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _digest(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = checkpoint(large.where("a != b").distinct())
        small = _to_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            small.select("a", F.col("least").alias("b"))
        )
        edges = checkpoint(small.where("a != b").distinct())
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        roots.select("node", F.col("node").alias("root"))
    )


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each link with the smallest node among ``a`` and all its neighbours in these links."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
