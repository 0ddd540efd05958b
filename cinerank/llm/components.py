"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import reliable_checkpoint


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """Rows (node, component) for every node of ``edges``; the component is its smallest node.

    Each step replaces a node's edges by edges to its smallest neighbour, so the number of edges
    never grows and a node with very many neighbours is one row per task before the shuffle.
    Steps are logarithmic in the longest path.  Only counts and checksums reach the driver.
    """
    stars = reliable_checkpoint(
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where("u != v").distinct())
    seen = None
    while True:
        stars = _small_star(_large_star(stars))
        stars = reliable_checkpoint(stars)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))).distinct())
