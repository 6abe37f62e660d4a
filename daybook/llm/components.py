"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.saved import Saved


def _star(edges: DataFrame) -> DataFrame:
    """Point every node's larger neighbours, and the node itself, at its smallest neighbour."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of steps.

    ``links`` has two integer columns, ``a`` and ``b``. Nodes without a link to
    another node do not appear. Each pass rewires every edge towards the
    smallest neighbour, from both ends in turn, so long chains shrink by a
    constant factor a pass; hot nodes are aggregated before they are shuffled.
    """
    edges = Saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.df.unionByName(edges.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        after = Saved(small.where("a <> b").distinct(), "links")
        edges.drop()
        edges = after
        before, state = state, edges.df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.df.select(F.col("a").alias("node"), F.col("b").alias("root"))
