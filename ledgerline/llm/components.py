"""Connected components of large graphs, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def _largest_apart(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _smallest_together(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b")))


def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component: (node, root).

    ``links`` has two long columns, ``a`` and ``b``; loops and repeated links do
    no harm, and nodes that only link to themselves are left out.  Each round
    replaces links by links to smaller nodes until every component is a star,
    which takes a number of rounds that grows with the logarithm of its size.
    Nothing gathers a node's neighbours, so hubs may have any number of them.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, state(edges)
    while now != before and now[0]:
        apart = _largest_apart(edges).distinct()
        edges = stored(_smallest_together(apart).distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
