"""Connected components of a graph given as edges, in distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import written


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the least of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """Tie every node closer to the least node that it can see; components stay as they are."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = both.filter("v > u").join(_lowest(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.distinct()
    small = large.join(_lowest(large), "u")
    moved = small.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(small.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (columns u, v).

    Each round links the larger neighbours of a node to its least neighbour,
    then the smaller ones, until every component is a star around its least
    node.  Neighbour lists are never gathered: each step is a minimum per node
    and a join.  Loops and repeated edges are fine; a node that has only a loop
    is left out.
    """
    edges = written(
        edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, edges = now, written(_round(edges), "edges")
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
