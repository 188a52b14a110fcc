"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.session import freeze

#: Links that one task reads between rounds, so that small graphs take few tasks.
LINKS_PER_TASK = 10_000


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``a`` has one link, and no smaller end ``b`` is linked with a smaller one."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.agg(F.bool_or(F.expr("up > 1 OR up = 1 AND down = 1"))).first()[0]


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id reachable) for both ends of every link ``a``, ``b``.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest it knows. Components become stars in a few rounds, even long chains,
    and no node gathers its neighbours in one place. Links of a node with itself
    and repeated links change nothing.
    """
    edges = freeze(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = 1 + edges.count() // LINKS_PER_TASK
    edges = edges.coalesce(tasks)
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b")).distinct()
        edges = freeze(small).coalesce(tasks)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
