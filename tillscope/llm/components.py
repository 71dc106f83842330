"""Connected components of a graph of ids, with the smallest id as label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import stored


def _to_smallest(edges: DataFrame, from_larger: bool) -> DataFrame:
    """Point each node's neighbours (and the node) at the smallest of them.

    `from_larger`: only neighbours above the node are moved (the "large star");
    otherwise only those below it count (the "small star").
    """
    if from_larger:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): the smallest id it can reach.

    Alternates large and small stars until the edges stay the same, which takes a
    number of steps that grows with the logarithm of the longest chain. Each step
    is written, so lost executors cost one step. Edges from a node to itself are
    ignored.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before, now = None, state(edges)
    while now != before:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
