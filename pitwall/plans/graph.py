"""Connected components of drivers linked by shared constructors in races."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components
from pitwall.plans.season import Season


def group_components(membership: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(vertex, label)``: every vertex with the smallest vertex linked to it.

    ``membership`` holds ``(group, vertex)``: all vertices of a group are linked. A
    group becomes a star around its smallest vertex, so no pair of members is formed.
    """
    centres = membership.groupBy("group").agg(F.min("vertex").alias("centre"))
    found = connected_components(membership.join(centres, "group"), "vertex", "centre")
    return vertices.join(found.withColumnRenamed("node", "vertex"), "vertex", "left") \
        .select("vertex", F.coalesce("component", "vertex").alias("label"))


def teammate_graph_components(season: Season) -> DataFrame:
    """Networks of drivers who shared a constructor in some race, across seasons."""
    race = season.entries.where(F.col("session") == "race")
    vertices = race.select(F.col("driver_id").alias("vertex")).distinct()
    membership = race.where(F.col("constructor_id").isNotNull()).select(
        F.struct("year", "race_id", "constructor_id").alias("group"), F.col("driver_id").alias("vertex")).distinct()
    labels = group_components(membership, vertices)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label", "inner").select(
        F.col("vertex").alias("driver_id"), F.col("label").alias("component"), "size")
