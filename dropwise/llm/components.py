"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settled


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `links` (a, b).

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The links turn into stars within a number of
    rounds that grows with the logarithm of a component's size; hubs are only ever aggregated.
    """
    edges = settled(ordered(links), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = ordered(both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(F.col("a").alias("x"), F.col("m")).union(least.select(F.col("b").alias("x"), F.col("m")))
        edges = settled(ordered(small.select(F.col("x").alias("a"), F.col("m").alias("b"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def ordered(links: DataFrame) -> DataFrame:
    """Each link once, its smaller node first, without loops."""
    a, b = links.columns
    return links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
