"""Connected components by alternating star contraction.

Every node is tied to the smallest node it has seen, first through its larger
neighbours, then through its smaller ones, until each component is a star
around its smallest node. Two steps halve long chains, so few are needed; each
is an aggregation and a join on the links, written to the shared checkpoint
folder. Nothing is collected, and a node with very many links is only a skewed
join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (a, b)."""
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before, now = None, _state(links)
    while now != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))
