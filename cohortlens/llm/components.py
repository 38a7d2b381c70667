"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.skew import join_spread
from cohortlens.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge: ``node, component``.

    ``edges`` holds ids ``a, b`` in any order, repeats and loops allowed; loops
    and rows with a null are ignored. Every step hangs neighbours onto smaller
    ids and is written to the shared folder, so lineage stays short. The number
    of steps grows with the logarithm of the longest chain. The edges of a node
    with very many are dealt to several tasks.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    edges, before = stage(edges, "edges"), None
    while (now := _signature(edges)) != before:
        before = now
        edges = stage(_towards_smallest_lower(_towards_smallest(edges)), "edges")
    hubs = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour ``m`` and number of edges ``n`` of every ``a``."""
    return edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both)
    return (join_spread(both.where("b > a"), low.select("a", F.least("a", "m").alias("m")), "a", "b", low)
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _towards_smallest_lower(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    others = join_spread(edges, low.select("a", "m"), "a", "b", low).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return low.select("a", F.col("m").alias("b")).unionByName(others).distinct()
