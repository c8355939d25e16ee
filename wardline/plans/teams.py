"""Supervision teams: connected components of resident-preceptor links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.components import connected_components


def supervision_teams(encounter: DataFrame, roster: DataFrame) -> DataFrame:
    """Per staff id: team_id (smallest id of its component) and team_size.

    Edges are the distinct (resident, preceptor) pairs of encounters and
    roster rows, pre-aggregated before the iterative labelling.
    """
    edges = (encounter.select(F.col("resident_id").alias("src"), F.col("preceptor_id").alias("dst")).distinct()
             .unionByName(roster.select(F.col("resident_id").alias("src"), F.col("preceptor_id").alias("dst")))
             .distinct())
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("team_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("person_id"), F.col("label").alias("team_id"),
                                              "team_size")
