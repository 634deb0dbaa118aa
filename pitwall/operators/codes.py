"""Name-to-code maps: resolution and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import code_or_unknown

# Each code map: landed table, the column holding names, and the dimension it feeds.
CODE_MAPS = {
    "constructors": ("team_code_map", "constructor_name"),
    "drivers": ("driver_code_map", "driver_name"),
    "tracks": ("track_code_map", "track_name"),
}


def resolve_code_map(code_map: DataFrame, name_col: str) -> DataFrame:
    """One row per distinct non-null name: ``name, code, first_line_no, last_line_no``.

    The code is the one on the name's highest ``line_no`` line, kept as stored
    (null or empty included). Names compare exactly.
    """
    named = code_map.where(F.col(name_col).isNotNull())
    return named.groupBy(F.col(name_col).alias("name")).agg(
        F.max_by("unique_code", "line_no").alias("code"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def lookup_code(df: DataFrame, cell_col: str, resolved: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the resolved code of ``cell_col``, or ``UNKNOWN``.

    A left equi-join on the exact cell text, so the row count is preserved
    (resolved names are unique). Null cells never match. The resolved map is
    small; the planner broadcasts it when its size is under the broadcast
    threshold and shuffles otherwise.
    """
    right = resolved.select(F.col("name").alias(f"_{out_col}_name"), F.col("code").alias(f"_{out_col}_code"))
    joined = df.join(right, F.col(cell_col) == F.col(f"_{out_col}_name"), "left")
    return joined.withColumn(out_col, code_or_unknown(F.col(f"_{out_col}_code"))) \
        .drop(f"_{out_col}_name", f"_{out_col}_code")


def dimension_pairs(resolved: DataFrame) -> DataFrame:
    """Turn a resolved map into dimension rows ``(id, name)``.

    Pairs are taken in order of each name's first line; per code the first pair
    is kept. Pairs with a null or empty code cannot form a row (see
    :func:`rejected_map_lines`).
    """
    valid = resolved.where(F.col("code").isNotNull() & (F.col("code") != ""))
    return valid.groupBy(F.col("code").alias("id")).agg(F.min_by("name", "first_line_no").alias("name"))


def rejected_map_lines(code_map: DataFrame, name_col: str, source: str) -> DataFrame:
    """Map lines a dimension load refuses, after each name keeps its last line.

    ``null_key``: that line's code is null or empty. ``null_name``: the name is
    null (all null-name lines form one group, as in a grouped load).
    """
    last = code_map.groupBy(F.col(name_col).alias("_name")).agg(
        F.max_by(F.struct("line_no", "unique_code"), "line_no").alias("_line"))
    code = F.col("_line.unique_code")
    reason = F.when(code.isNull() | (code == ""), F.lit("null_key")) \
        .when(F.col("_name").isNull(), F.lit("null_name"))
    value = F.when(code.isNull() | (code == ""), code).otherwise(F.col("_name"))
    return last.select(
        F.lit(source).alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.col("_line.line_no").cast("bigint").alias("line_no"),
        reason.alias("reason"),
        value.alias("value"),
    ).where(F.col("reason").isNotNull())
