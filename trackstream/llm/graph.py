"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstream.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round hangs every node under the smallest node seen next to its
    parent, and then under its smallest parent, until the links are stars.
    Long chains shrink by a constant factor a round.  Minima are aggregated
    before the shuffle and joined back, so a node with very many neighbours
    is never gathered in one group.  Links with a null end, and loops, join
    nothing; a node that has only such links is not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct()
        .checkpoint()
    )
    before = _digest(links)
    while before[0]:
        links = _under_smallest_parent(_past_parents(links)).checkpoint()
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).union(roots)


def _past_parents(links: DataFrame) -> DataFrame:
    """Replace each link's parent by the smallest neighbour of that parent, or the parent itself."""
    neighbours = links.select(F.col("parent").alias("via"), F.col("node").alias("near")).union(
        links.select(F.col("node").alias("via"), F.col("parent").alias("near"))
    )
    lowest = neighbours.groupBy("via").agg(F.least(F.min("near"), F.col("via")).alias("low"))
    return links.join(lowest, links.parent == lowest.via).select("node", F.col("low").alias("parent")).distinct()


def _under_smallest_parent(links: DataFrame) -> DataFrame:
    """Hang each node, and its other parents, under its smallest parent."""
    lowest = links.groupBy("node").agg(F.min("parent").alias("low"))
    others = (
        links.join(lowest, "node")
        .where("parent != low")
        .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    )
    return lowest.select("node", F.col("low").alias("parent")).union(others).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first())
