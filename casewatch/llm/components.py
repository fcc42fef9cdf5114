"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its least node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least node it knows.  The number of
    steps grows with the logarithm of the graph.  Both are joins with one row per
    node, so adaptive execution can split a node with many neighbours.  Edges
    from a node to itself are ignored.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        links = written(_link_smaller(_link_larger(links)), "components")
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()
