"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``links``; the root is the smallest node of its component.

    Each round hangs every node's larger neighbours, then its smaller ones, under its
    smallest neighbour, until all components are stars (a logarithmic number of rounds in
    practice). Each round writes its links once, so a lost executor costs one round.
    """
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    pairs, before = cut_lineage(pairs.distinct()), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select("low", "low").distinct()
            )
        before = state
        ends = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = cut_lineage(ends.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m")))
        large = pairs.join(least, pairs.low == least.node).select("high", F.col("m").alias("low"))
        large = cut_lineage(large.distinct())
        least = cut_lineage(large.groupBy("high").agg(F.min("low").alias("m")))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low")).where("high > low")
        pairs = cut_lineage(small.union(least).distinct())
