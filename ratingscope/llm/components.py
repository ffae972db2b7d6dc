"""Connected components of a graph that only the cluster can hold.

Alternating stars: every node's larger neighbours are linked to the smallest node it knows,
then its smaller ones are, until nothing changes. The number of passes grows with the
logarithm of the graph's size, the number of edges never grows, and no pass gathers a
node's neighbours: it takes their minimum and joins it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.storage import store


def _with_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(smallest, "a").withColumn("low", F.least("a", "low"))


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    linked = _with_smallest(edges)
    ends = F.explode(F.array("a", "b")).alias("a")
    return linked.select(ends, F.col("low").alias("b")).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``, except roots themselves.

    ``root`` is the smallest node reachable. Node ids are longs and never null; edges may
    repeat, point either way or join a node to itself. No edges give no rows.
    """
    current, before = store(edges.select("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        current = store(_link_smaller(_link_larger(current)), "edges")
