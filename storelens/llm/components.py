"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Every edge ``u, v`` with ``m``, the smallest of ``u`` and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(smallest, "u")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``links`` (``a, b``, whole numbers).

    The component is the smallest node that can be reached. Stars are drawn to ever
    smaller centres (Kiveris and others, 2014): larger neighbours move to the
    smallest one, then smaller neighbours do, until each component is one star. The
    number of rounds grows with the logarithm of the longest path, and each round is
    written to shared storage.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours of each node now hang on its smallest neighbour.
        large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Each node and its smaller neighbours do the same.
        small = _smallest_neighbour(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u != v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
