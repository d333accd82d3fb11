"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``edges`` has two columns of 64-bit ids. Each pass links every node's larger neighbours, then its
    smaller ones, to its smallest neighbour; the passes, whose number grows with the logarithm of a
    component's length, end when every node hangs on the smallest of its component. Minima are taken
    before the join, so that a node with very many edges is no group of its own. Loops and null ends
    are ignored.
    """
    u, v = edges.columns
    now = saved(edges.where(F.col(u) != F.col(v)).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "edges")
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large, "edges")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = saved(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "edges")
        if _mark(after) == _mark(now):
            return after.select(F.col("u").alias("node"), F.col("v").alias("component"))
        now = after


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
