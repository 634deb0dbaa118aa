"""Delivery of loaded tables to a relational database over JDBC.

Dimensions are inserted only for keys the database does not hold yet (the
stored row wins); facts are appended. Spark writes through executor-side JDBC
batches, one connection per partition, so ``num_partitions`` bounds the load
on the database.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import checkpoint_root


def _read_keys(spark: SparkSession, url: str, table: str, keys: Sequence[str],
               properties: Mapping[str, str]) -> DataFrame | None:
    try:
        return spark.read.jdbc(url, table, properties=dict(properties)).select(*keys)
    except Exception as err:  # the table does not exist yet
        if "not exist" in str(err).lower() or "not found" in str(err).lower():
            return None
        raise


def deliver_new_keys(spark: SparkSession, rows: DataFrame, url: str, table: str, keys: Sequence[str],
                     properties: Mapping[str, str], num_partitions: int = 8) -> DataFrame:
    """Insert rows whose key the database table lacks. Returns the rows sent."""
    stored = _read_keys(spark, url, table, keys, properties)
    fresh = rows if stored is None else rows.join(stored, list(keys), "left_anti")
    checkpoint_root(spark)
    fresh = fresh.checkpoint(eager=True)
    fresh.coalesce(num_partitions).write.jdbc(url, table, mode="append", properties=dict(properties))
    return fresh


def deliver_facts(rows: DataFrame, url: str, table: str, properties: Mapping[str, str],
                  num_partitions: int = 8) -> None:
    """Append fact rows in JDBC batches."""
    rows.coalesce(num_partitions).write.jdbc(url, table, mode="append", properties=dict(properties))
