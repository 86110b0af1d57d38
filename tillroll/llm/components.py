"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stage


def _hang_on_lowest(links: DataFrame, low: DataFrame) -> DataFrame:
    return links.join(low, "a").select("a", "b", "low")


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on its component's smallest one: then none with a smaller neighbour has another."""
    nodes = _both_ways(links).groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    return nodes.where("low < a AND n > 1").isEmpty()


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step; every row of the result has a > b."""
    both = _both_ways(links)
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = (_hang_on_lowest(both, low).where("b > a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    moved = _hang_on_lowest(large, low).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return low.select("a", F.col("low").alias("b")).unionAll(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it reaches, for every node in ``links``.

    ``links`` holds one undirected link per row in its first two columns. Nodes
    with a null, and links from a node to itself, take no part. Each round keeps
    one row per node at most plus the links still being moved, so a hub with
    many neighbours is aggregated, never collected; rounds grow with the
    logarithm of the longest chain. Every round is written to the shared folder,
    so a lost executor repeats one round at most.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = stage(links, "components")
    while not _settled(links):
        links = stage(_round(links), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
