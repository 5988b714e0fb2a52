"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import stored


def _hung_lower(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its other) neighbours to the least node among the node and its neighbours."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the least node that it is linked to over any number of links, for all nodes but the roots.

    Links are hung to lower and lower nodes until every component is a star around its least node. The number of
    rounds grows with the logarithm of the longest path, and no node's links are gathered in one place. Repeated
    links and links of a node to itself don't matter; rows with nulls are no links.
    """
    known = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")

    def state(df: DataFrame) -> tuple:
        total: Column = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        return tuple(df.agg(F.count("*"), total).first())

    before, now = None, state(known)
    while now != before:
        known = stored(_hung_lower(_hung_lower(known, True), False), "links")
        before, now = now, state(known)
    return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
