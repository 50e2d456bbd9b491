"""Connected components of an undirected graph given as an edge DataFrame.

Edges are rewired until every component is a star around its smallest vertex: a "large
star" step links the larger neighbours of each vertex to the smallest vertex around it, a
"small star" step does the same for the smaller neighbours. The number of steps grows with
the logarithm of the component sizes, so long chains need no round limit. Each step is a
partially aggregated minimum and a plain join, which adaptive execution splits when one
vertex has very many edges; its result is written to the shared folder, so that lineage
stays short and a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeclean.session import written


def star_edges(members: DataFrame, group_cols: list[str], vertex: str = "id") -> DataFrame:
    """Connect every member of a group to the group's smallest vertex.

    This links a group with n members by n - 1 edges instead of all n(n-1)/2 pairs, which
    keeps the edge count linear even when one group holds a large share of all vertices.
    """
    anchors = members.groupBy(*group_cols).agg(F.min(vertex).alias("_anchor"))
    return (members.join(anchors, group_cols)
            .where(F.col(vertex) != F.col("_anchor"))
            .select(F.col(vertex).alias("src"), F.col("_anchor").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    centre = both.groupBy("src").agg(F.min("dst").alias("_low"))
    return (both.join(centre, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "_low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    own = F.col("dst") == F.col("_low")
    return (edges.join(centre, "src")
            .select(F.when(own, F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("_low").alias("dst"))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex that has an edge with the smallest vertex id of its component.

    ``edges`` has columns ``src`` and ``dst`` (same comparable type); edges with a NULL end
    or equal ends are ignored. Returns ``id`` and ``component``.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    current = written(edges.where(F.col("src") != F.col("dst"))
                      .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                      .distinct(), "component-edges")
    before = fingerprint(current)
    while True:
        current = written(_small_star(_large_star(current)), "component-edges")
        after = fingerprint(current)
        if after == before:
            break
        before = after
    return (current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
            .unionByName(current.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()))
