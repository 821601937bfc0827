"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction: every vertex hands its larger neighbours to the
smallest vertex it knows, then links its smaller neighbours to each other the
same way.  Each step is a grouped minimum (combined map-side) and a join, so
no vertex's neighbours are gathered in one task however many it has.  Edges
never outgrow the input, chains halve in length with every round, and the
loop runs until the edges are stars around the smallest vertices.  Each round
is checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.session import checkpoint_root


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them.

    Edges run from the larger vertex ``a`` to the smaller ``b``.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) where component is the smallest vertex of its
    component; only vertices with an edge to another vertex appear."""
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
             .where("a <> b").distinct().checkpoint())

    def mark(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = mark(links)
    while before[0]:
        links = _link_smaller(_link_larger(links)).checkpoint()
        after = mark(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()))
