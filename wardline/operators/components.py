"""Connected components of an undirected graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import scratch_root


def _rows(names: tuple[str, str], *pairs: tuple[str, str]) -> Column:
    """Each row of an edge list as several, with the given columns under new names."""
    return F.inline(F.array(*(F.struct(F.col(x).alias(names[0]), F.col(y).alias(names[1])) for x, y in pairs)))


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """(node, other, least): each edge seen from ``node``, with the least of node and its neighbours."""
    return edges.withColumn("least", F.least("node", F.min("other").over(Window.partitionBy("node"))))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has only one, and is no other node's smaller neighbour."""
    ends = edges.withColumns({"up": F.lit(1), "down": F.lit(0)}).select(F.inline(F.array(
        F.struct(F.col("node").alias("id"), "up", "down"), F.struct(F.col("other").alias("id"), F.col("down").alias("up"), F.col("up").alias("down")))))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 AND up + down > 1").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component: (node, label).

    Alternates two steps on the edge list until only stars are left. Large-star
    links every larger neighbour of a node to the node's least neighbour;
    small-star does so for the node and its smaller neighbours. Both keep
    components whole, the number of edges never grows, and the number of rounds
    grows with the square of the logarithm of the node count at most, also for long
    chains. Edges with a missing end are ignored. Each round is checkpointed to
    the shared scratch folder, so the plan stays short and survives lost executors.
    """
    scratch_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    now = (edges.where(a.isNotNull() & b.isNotNull())
           .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint())
    loops = now.where("node = other")
    now = now.where("node <> other")
    while not _all_stars(now):
        both = now.select(_rows(("node", "other"), ("node", "other"), ("other", "node")))
        large = _with_least_neighbour(both).where("other > node AND other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        now = (_with_least_neighbour(large).select(_rows(("node", "other"), ("other", "least"), ("node", "least")))
               .where("node <> other").distinct().checkpoint())
    return now.unionByName(loops).select(_rows(("node", "label"), ("node", "other"), ("other", "other"))).groupBy("node").agg(
        F.min("label").alias("label"))
