"""Connected components of a link table, computed by contracting the graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest reachable node.

    Each round points every node at the neighbour, or itself, that comes first
    in an order drawn anew for the round, and replaces the nodes of the links
    by what they point at. That leaves a fraction of the nodes whatever the
    shape of the graph, so the rounds grow with the logarithm of its size. A
    node with very many links is combined on the map side before any shuffle.
    Links with a null end are ignored. Without links the result is empty.
    """
    pointers: list[DataFrame] = []
    left = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(pointers)), F.col(c)).alias("rank"), F.col(c).alias("node"))
        both = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b")).alias("other"))
        pointer = first.select(F.col("a").alias("node"), F.least(order("a"), "other")["node"].alias("next"))
        pointers.append(stored(pointer, "pointers"))
        ends = pointers[-1]
        left = left.join(ends.select(F.col("node").alias("a"), F.col("next").alias("c")), "a").drop("a")
        left = left.join(ends.select(F.col("node").alias("b"), F.col("next").alias("d")), "b")
        left = stored(left.select(F.col("c").alias("a"), F.col("d").alias("b")).where("a <> b").distinct(), "links")
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)

    def follow(nodes: DataFrame, pointer: DataFrame) -> DataFrame:
        there = pointer.select(F.col("node").alias("root"), F.col("next"))
        return nodes.join(there, "root", "left").select("node", F.coalesce("next", "root").alias("root"))

    roots = stored(reduce(follow, pointers[1:], pointers[0].withColumnRenamed("next", "root")), "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
