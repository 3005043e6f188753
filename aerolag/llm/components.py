"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node in ``links``.

    ``links`` has columns ``a`` and ``b`` of one integer type; direction, repeats and links
    to itself don't matter. Every step sends a node's neighbours to the smallest one among
    them, so even a chain shrinks fast. Neighbours of a node are never gathered: a grouped
    minimum is joined back to the links.
    """
    edges = staged(_downward(links.select("a", "b")), "links")
    state = _state(edges)
    while True:
        edges = staged(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    # Each remaining link leads from a node to the smallest one of its component.
    smallest = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(smallest)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node move to the smallest neighbour."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    down = _downward(edges)
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(moved.union(lowest.select("a", F.col("low").alias("b"))))
