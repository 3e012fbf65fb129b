"""Connected components of a large undirected graph, with no adjacency list in any task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of every node's component.

    ``edges`` has columns ``a`` and ``b``; direction, repeats, self-links and NULLs don't matter.
    Returns (node, root) for every node that is linked to another one; an empty graph gives no rows.

    Alternates two contractions until nothing changes: every larger neighbour of a node is moved to the
    smallest neighbour, then every smaller one. Each is an aggregate (combined before the shuffle) and a
    join, so a node with very many neighbours is never gathered in one place. The number of rounds grows
    with the logarithm of the longest path.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = cut_lineage(links.distinct())
    state = _summary(links)
    while state[0]:
        links = cut_lineage(_move_smaller(_move_larger(links)))
        state, before = _summary(links), state
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _move_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _move_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
