"""Connected components of links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.session import checkpoint_root


def smallest_members(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has a link: the smallest node it is connected with.

    ``links`` has the columns ``a`` and ``b``.  Each round links every larger
    neighbour of a node to the node's smallest neighbour, then every smaller
    neighbour likewise; chains shrink by a constant factor a round until each
    component is a star around its smallest node.  Minima are aggregated before
    they are joined back, so a node with very many links is never gathered in
    one task.  Each round is written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = _ordered(links).checkpoint()
    state = _summary(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = _ordered(links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a")
                         .select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .union(smallest.select("a", F.col("low").alias("b"))))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = _ordered(large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .union(lowest.select("a", F.col("low").alias("b")))).checkpoint()
        last, state = state, _summary(links)
        if last == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, the larger node in ``a``."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
