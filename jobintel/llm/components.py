"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.llm.common import staged


def _towards_minimum(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node around it.

    Either the larger neighbours move, or the smaller ones together with the node itself.
    """
    if not only_smaller:
        edges = edges.union(edges.select("low", "high"))
    least = (edges.groupBy("high").agg(F.min("low").alias("least"))
             .select(F.col("high").alias("node"), F.least("high", "least").alias("least")))
    moved = edges.join(least, F.col("high") == F.col("node"))
    if only_smaller:
        pairs = moved.select(F.col("low").alias("a"), F.col("least").alias("b")).union(
            moved.select("high", "least"))
    else:
        pairs = moved.where(F.col("low") > F.col("high")).select(
            F.col("low").alias("a"), F.col("least").alias("b"))
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                        F.least("a", "b").alias("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of longs, no NULLs).

    The component is named after its smallest node. Edges are rewired in alternating rounds until
    each node hangs on that one directly; a node's neighbours are never gathered, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    first, second = edges.columns
    edges = staged(edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct(),
        "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = staged(_towards_minimum(_towards_minimum(edges, False), True), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
