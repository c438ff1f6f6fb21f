"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import staged


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that has an edge.

    ``edges`` has numbers ``a`` and ``b``.  Alternately connects each node's
    larger neighbours, then its smaller ones, to its smallest neighbour, until
    only stars are left.  That takes a few rounds even for long chains, and a
    round never holds more than about the edges of the one before.
    """
    edges, before = staged(_downward(edges), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        around = edges.union(edges.select("b", "a")).toDF("a", "b")
        # Written, so that Spark knows its size and can split the edges of a hub when it joins.
        least = staged(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(_downward(large), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.toDF("a", "b"))
        edges = staged(_downward(small), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
