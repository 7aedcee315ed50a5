"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.store import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, root) for every node that has an edge to another node.
    Alternates large-star and small-star steps, which re-hang neighbours on
    the smallest node in sight until every tree is a star. Each step groups
    with combinable minima only and is stored before the next, so neither a
    node with very many edges nor a lost executor stops it.
    """
    edges = settled(_downward(edges), "links")
    while True:
        hung = settled(_small_star(_large_star(edges)), "links")
        if _same_rows(edges, hung):
            return hung.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = hung


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    hung = edges.withColumnsRenamed({"a": "up", "b": "a"}).join(least, "a", "left")
    return hung.select(F.col("up").alias("a"), F.coalesce("low", "a").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.unionByName(least.withColumnRenamed("low", "b")).where("a != b").distinct()


def _same_rows(left: DataFrame, right: DataFrame) -> bool:
    summary = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return left.agg(*summary).first() == right.agg(*summary).first()
