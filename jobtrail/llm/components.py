"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.tables import stored


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node, on one side of it, to the smallest of them all."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    if not upward:
        both = both.filter("other < node")
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    linked = both.join(smallest, "node")
    if upward:
        pairs = linked.filter("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
        return pairs.filter("a != b").distinct()
    pairs = linked.select(F.col("least").alias("a"), F.col("other").alias("b"))
    return pairs.union(smallest.select(F.col("least").alias("a"), F.col("node").alias("b"))).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for nodes with an edge.

    ``edges`` holds ``a`` and ``b``. Edges are re-hung below smaller nodes, first those to
    larger neighbours and then those to smaller ones, until every component is a star.
    The number of rounds grows with the logarithm of the component size; no component is
    ever gathered in one task.
    """
    edges = stored(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(edges.select("a", "a").distinct())
        before = state
        edges = stored(_to_smallest(_to_smallest(edges, upward=True), upward=False), "links")
