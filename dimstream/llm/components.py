"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstream.llm.storage import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Tie each node's neighbours, and the node, to the least of them all.

    The least ones are stored first: Spark splits a node with very many edges
    in a join of stored tables, but not in a join with an aggregate."""
    both = edges.unionAll(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = both.join(stored(least, "least"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return tied.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's least node, for every node
    of the edges (columns ``a`` and ``b``); edges with a null are ignored.

    Each round ties nodes to the least node they can see, which about doubles
    how far they see, until every component is a star around its least node.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while True:
        edges = stored(_to_least(edges), "edges")
        # In a star, no node is both an end and a centre, nor has two centres.
        centres = edges.select(F.col("b").alias("a")).distinct().withColumn("n", F.lit(1))
        ends = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        if not ends.unionAll(centres).groupBy("a").agg(F.sum("n").alias("n")).where("n > 1").head(1):
            break
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(centres)
