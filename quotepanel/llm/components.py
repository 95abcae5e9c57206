"""Connected components of a graph held as a table of edges.

Alternates two star operations until nothing changes: every node links its
larger neighbours to its smallest one, then links its smaller neighbours
(and itself) to the smallest.  Edges only ever move towards the smallest
node, so the table never outgrows the input, and the number of passes grows
with the logarithm of the longest path.  Smallest neighbours come from a
``min`` that Spark combines before its shuffle, so a node with very many
links costs one row per task there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.shared import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """(u, v, smallest of u and its listed neighbours) for every edge (u, v).

    The minima are stored, so that the join deals out both sides anew and
    Spark can divide a node with very many links among tasks.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(stored(least, "smallest-neighbours"), "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns u, v; any one orderable type).

    The component is its smallest node.  Loops and edges with a null end are
    ignored, repeated edges count once; an empty table gives an empty result.
    """
    edges = (edges.where(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    edges = stored(edges, "component-edges")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        small = _to_smallest(large)
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v")))
                 .where(F.col("u") != F.col("v")).distinct())
        edges = stored(small, "component-edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
