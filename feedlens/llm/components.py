"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long); root is the smallest node.

    Alternates two steps on the edge list until it is stable: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node it knows.  The
    result is a star around each component's smallest node.  Both steps are a
    combinable minimum and a join, so a node with very many neighbours is not gathered
    in one place, and the number of edges never grows.
    """
    links = saved(edges.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _fingerprint(links)
    while mark[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = saved(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(low.select("a", F.col("low").alias("b")))
                      .where(F.col("a") != F.col("b")).distinct())
        before, mark = mark, _fingerprint(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell when the edge list is stable."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
