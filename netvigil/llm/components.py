"""Connected components of links between documents, found with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.session import materialize


def smallest_members(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id of its component, for each end of the links a - b.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then keeps only its smallest neighbour. Rows
    never outnumber the links, and a node with very many links is spread by
    partial aggregation and by the join.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        handed = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = handed.groupBy("u").agg(F.min("v").alias("m"))
        joined = handed.join(lowest, "u")
        edges = materialize(joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
