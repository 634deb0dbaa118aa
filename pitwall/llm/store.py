"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps then start from files that survive lost executors, and Spark plans
    their joins from the table's true size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
