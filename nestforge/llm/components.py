"""Connected components of an edge table, computed by Spark joins.

Alternating star steps: every vertex first connects its larger neighbours
to its smallest one, then its smaller neighbours to the smallest.  Each step
keeps all components whole, and a few steps turn each into a star around its
smallest id.  A hub with very many edges is only ever aggregated and joined,
never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestforge.llm.common import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(least, "u").where("v != m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges run from the larger vertex u to the smaller v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex with an edge to the smallest vertex it can reach.

    ``edges`` holds whole numbers ``u`` and ``v``; direction does not matter.
    Loops, repeats and edges with a null end are ignored.  The result has one
    row (node, component) per vertex that has an edge to another one, except
    that the smallest vertex of a component is left out: it is its own.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, before = materialize(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = materialize(_small_star(_large_star(edges)), "components")
