"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Every step links each node's larger neighbours, then its smaller ones, to the smallest node it
    knows, which halves the distances until each component is a star. Only edges move; nothing is collected but
    a checksum that shows when they stop changing.
    """
    stars, before = saved(edges.select("a", "b").where("a <> b").distinct(), "edges"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        stars = saved(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .unionByName(least.select("a", F.col("least").alias("b")))
            .distinct(),
            "edges",
        )
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("double"))).first()
        if now == before:
            break
        before = now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
