"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b: numbers or texts) with the smallest node that it can reach: node, component.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours too. The links of a node are reduced to a minimum
    before they move, so a node with very many links is no bottleneck. Links with a null end or from
    a node to itself are ignored.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least.withColumn("least", F.least("a", "least")), "a")

    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        # Larger neighbours: each of them is linked to the smallest node around instead.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = cut_lineage(smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Smaller neighbours, and the node itself.
        near = smallest(links)
        links = cut_lineage(near.select("a", F.col("least").alias("b"))
                            .unionByName(near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
