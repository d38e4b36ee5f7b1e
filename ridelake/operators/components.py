"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.steps import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); component is the smallest node that can be reached.

    Each pass links every node's larger neighbours to its smallest neighbour, then each node's smaller neighbours to
    the smallest of them, until only stars remain. A pass never makes more links than it was given. The smallest
    neighbours are saved before they are joined, so both sides of a join are shuffled for it and Spark can split a hub.
    Links stay on the cluster.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    before, now = None, _state(links)
    while now[0] and now != before:  # a pass that leaves the links as they were is the last
        near = _both_ways(links)
        least = saved(near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.where("a <> b").distinct(), "links")
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = saved(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, _state(links)
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(centres)
