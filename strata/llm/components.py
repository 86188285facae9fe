"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b: bigint).

    Each pass links every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones. The passes end when only links to the smallest
    node of each component are left; their number grows with the logarithm of a
    component's width. Nodes without links don't occur. Links with a null are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = materialize(links, "links")
    while True:
        both = links.union(links.select(F.col("v"), F.col("u"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u")
        after = (
            smaller.select("u", F.col("m").alias("v"))
            .union(smaller.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
        after = materialize(after, "links")
        # Done when every node has one link and no node that others link to has a link itself.
        state = after.groupBy("u").agg(F.count("*").alias("n"))
        unsettled = state.where("n > 1").limit(1).count() or after.join(
            after.select(F.col("v").alias("u")).distinct(), "u", "left_semi"
        ).limit(1).count()
        links = after
        if not unsettled:
            roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
