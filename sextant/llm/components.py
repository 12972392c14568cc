"""Connected components of a link table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node it can reach.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest neighbour, then its smaller neighbours likewise. The number of passes grows with
    the logarithm of the longest chain; the table never grows beyond its first size.
    """
    edges = saved(_ordered(links.select("a", "b")), "components")
    seen = None
    while (state := _digest(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = _ordered(both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b"))
        larger = saved(larger, "components")
        least = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(least, "b")
        edges = saved(_ordered(smaller.select(F.col("m").alias("a"), "b").unionByName(
            smaller.select(F.col("m").alias("a"), F.col("a").alias("b")))), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
                             ).distinct()


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links between different nodes, smaller node first."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        "a < b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                           ).first())
