"""Connected components of a large graph, given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhunt.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as (node, component).

    ``edges`` has the columns a and b, of one orderable type; direction, repeats and
    loops don't matter. Nodes without an edge to another node are left out. Each pass
    ties every node's larger neighbours, then its smaller ones, to the smallest of them
    and writes the edges anew, until none changes. The number of passes grows with the
    logarithm of the longest chain.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        edges = stored(small.where("a <> b").distinct(), "edges")
        new = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = new
