"""The championship points table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Points for finishing places 1 to 10; every other place scores 0.
POINTS_BY_POSITION = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def points_for(position: str | Column, scale: tuple[int, ...] = POINTS_BY_POSITION) -> Column:
    """Points of a finishing place as a bigint; 0 outside the scale or for null.

    The scale is a literal array, so the lookup is a single codegen'd
    expression instead of a join.
    """
    pos = F.col(position) if isinstance(position, str) else position
    table = F.array(*[F.lit(p).cast("bigint") for p in scale])
    in_scale = (pos >= 1) & (pos <= len(scale))
    return F.coalesce(F.when(in_scale, F.element_at(table, pos.cast("int"))), F.lit(0).cast("bigint"))


def points_table(spark: SparkSession, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """The scale as a ``(position bigint, points bigint)`` relation."""
    rows = [(i + 1, p) for i, p in enumerate(scale)]
    return spark.createDataFrame(rows, "position bigint, points bigint")
