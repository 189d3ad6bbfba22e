"""Connected components of a large graph by alternating stars (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.session import materialize


def _to_smallest(edges: DataFrame, extended: bool) -> DataFrame:
    """Link neighbours (larger ones if ``extended``, else smaller ones) to each node's smallest neighbour.

    The smallest neighbour comes from an aggregation and is joined back, so
    that a node with very many edges is spread over tasks.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if extended else \
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    linked = both.join(smallest, "a")
    if extended:
        linked = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b")))
    return linked.where(F.col("a") != F.col("b")).distinct()


def component_roots(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """(node, root) for every node that has an edge and isn't the smallest of its component."""
    edges, before = materialize(edges.select(a.alias("a"), b.alias("b")).where(a != b), "edges"), None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = materialize(_to_smallest(_to_smallest(edges, extended=True), extended=False), "edges")
