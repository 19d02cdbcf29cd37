"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrafoot.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for links ``(a, b)`` with a < b: the smallest
    node reachable. The smallest node of each component has no row of its own.

    Alternates two steps until nothing changes, which takes a logarithmic
    number of rounds: every node hangs its larger neighbours on the smallest
    node it knows, then its smaller ones. Links only ever point to smaller
    nodes, so the end state is one star per component. Minima are aggregated
    before the shuffle and joined back, so a node with very many links is no
    single task's work.
    """
    links, state = cut_lineage(links.select("a", "b").distinct()), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct()

        low = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(low, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        links = cut_lineage(smaller.union(low.select(F.col("low").alias("a"), "b")).distinct())

        before, state = state, links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
