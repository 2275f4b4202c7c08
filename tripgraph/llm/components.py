"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``edges`` that is
    not a root itself. ``edges`` has two columns of one orderable type, in any order and direction.

    Each round hangs the larger neighbours of every node, then the smaller ones, on its smallest
    neighbour, until each component is a star. Rounds grow with the logarithm of the components'
    diameter. Minima are taken before rows move, and no node's neighbours are gathered in one task.
    Nothing is broadcast, as links may be many though their files are small.
    """
    first, second = edges.columns
    links = materialize(edges.filter(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("root")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.filter("root > node").join(least.hint("merge"), "node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest.hint("merge"), "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link"))
        links = materialize(small.select("link.*").filter("node != root").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes: equal when a round has changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
