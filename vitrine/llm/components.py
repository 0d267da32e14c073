"""Connected components of links, by repeatedly pointing nodes at smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it can reach.

    Each round links a node's neighbours to the smallest among them, first those greater than the node, then
    those smaller, until every link leads to its component's smallest node.  Minima combine before they are
    shuffled, so a node with very many neighbours is no burden; every round is written to the shared folder."""
    edges = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smaller, "u")
        following = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(smaller.withColumnRenamed("m", "v"))
        following = cut_lineage(following.where("u != v").distinct(), "links")
        # At the end every node has one link, and none leads to a node with a link of its own.
        total = following.agg(F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest")).first()
        before = edges.agg(F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest")).first()
        edges = following
        if total == before:
            break
    labels = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return labels.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
