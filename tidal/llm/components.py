"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidal.llm.store import land


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    Alternates two steps until the links stop changing: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  That takes a number
    of steps logarithmic in the longest path.  Neighbours are never gathered: a node with
    millions of links is a running minimum and a join that Spark may split.  Null ends are
    ignored.
    """
    edges = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct()
    edges, before = land(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        edges = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())

        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        handed = edges.join(least, "node")
        edges = (handed.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least.select("node", F.col("least").alias("root"))).distinct())
        edges = land(edges, "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select("node", F.col("root").alias("component")).union(
        edges.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())
