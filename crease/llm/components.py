"""Connected components of a graph that is stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import materialize


def shrink(edges: DataFrame, larger: bool) -> DataFrame:
    """Points a node's neighbours, those above it or the others with itself, to its smallest neighbour."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = near.join(least, "a")
    if larger:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.select("a", F.col("root").alias("b")))
    return pairs.where("a <> b").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """member, root for every node of ``edges`` (a, b) but the roots: the smallest node of its component.

    Alternates two star contractions, each a grouping and a join, until the
    edges no longer change; the number of rounds grows with the logarithm of the
    longest path. A node with very many neighbours is pre-aggregated and its
    join split, so it never meets in one task.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    mark = None
    while True:
        edges = materialize(shrink(shrink(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
        mark = now
