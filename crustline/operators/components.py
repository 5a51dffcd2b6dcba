"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has two columns of one orderable type; their order, repeated
    links and links of a node to itself do not matter.  Rounds of the
    large-star and small-star steps (Kiveris et al., 2014) replace links by
    links to ever smaller nodes until each component is one star, which takes
    a number of rounds that grows with the logarithm of its size.  Minima are
    combined before each shuffle, so a node with very many links is no hot
    spot.  Every round ends with a checkpoint.
    """
    a, b = links.columns
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    links = links.where(F.col(a) != F.col(b)).select(low, high).distinct().checkpoint()
    state = None
    while True:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        # Large star: every larger neighbour of a node is linked to the node's smallest neighbour.
        large = links.join(least, links.low == least.node).select(F.col("root").alias("low"), "high").distinct()
        # Small star: a node's smaller neighbours and the node itself are linked to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        joined = large.join(least, "high")
        star = joined.select(F.col("root").alias("low"), F.col("low").alias("high")).unionByName(
            least.select(F.col("root").alias("low"), "high")
        )
        links = star.where("low != high").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
