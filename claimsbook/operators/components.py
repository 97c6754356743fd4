"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsbook.session import scratch_path


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The least node that each linked node can reach: ``node``, ``component``.

    ``links`` are undirected; nulls in either end are ignored, and a node
    linked only to itself is its own component. Every step replaces links by
    links to the least neighbour, first for larger and then for smaller
    neighbours, until only stars are left. Steps grow with the logarithm of
    the longest chain. Each step is stored in the shared checkpoint folder.
    """
    spark = links.sparkSession
    def store(frame: DataFrame) -> DataFrame:
        path = scratch_path(spark, "links")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def least_of(pairs: DataFrame, least: Column) -> DataFrame:
        # Stored, so that the join below shuffles both sides and a node with
        # very many neighbours can be split.
        return store(pairs.groupBy("a").agg(F.min(least).alias("least")))

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    # Stored, as it is read several times and may be costly to find.
    ends = store(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL"))
    nodes = store(ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct())
    now = store(ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while before != (before := state(now)):
        both = now.union(now.select("b", "a"))
        least = least_of(both, F.least("a", "b"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = store(larger.where("a <> b").distinct())
        least = least_of(now, F.col("b"))
        linked = now.join(least, "a")
        smaller = linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = store(smaller.union(least.select("a", "least")).distinct())
    return nodes.join(now, nodes.node == now.a, "left").select("node", F.coalesce("b", "node").alias("component"))
