"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.staging import staged


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which itself has none."""
    several = edges.groupBy("u").count().where("count > 1").select("u")
    chained = edges.join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi").select("u")
    return several.unionByName(chained).isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, root) for every node of ``links`` that is not the smallest of its component.

    ``root`` is the component's smallest node. Nodes without a row are their own root. Links with a
    null end and links from a node to itself say nothing and are left out.

    Each round links the larger neighbours of a node, then the smaller ones, to the smallest node
    in reach. The number of links never grows and the rounds are logarithmic in the component's
    size. Each round is staged, so a lost executor costs one round at most.
    """
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
    )
    edges = staged(edges)
    while not _is_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = staged(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
            .where("u > v")
            .distinct()
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
