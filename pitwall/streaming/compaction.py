"""Folding changelog batches into a compact current table.

An update-mode stream writes, per batch, the new value of every key that
changed. Taking the latest row per key over all batches costs more with
every batch. Instead, each refresh folds only the batches it has not seen
into a current table that holds one row per key:

* keys hash into ``buckets``; only buckets touched by the new batches are
  rewritten, into a new folder of their own,
* a manifest (one small appended row per rewritten bucket) names the folder
  that holds each bucket's current rows and the last batch folded in.

Nothing is overwritten or deleted. A refresh that dies before appending its
manifest rows leaves an unreferenced folder, and the next refresh folds the
same batches again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sinks.tables import has_data
from pitwall.streaming.common import BATCH_COL, latest_rows, read_batches

MANIFEST_SCHEMA = "bucket int, path string, through bigint"


def _manifest(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/manifest"
    if has_data(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def _bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def read_current(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """The current table: for each bucket, its rows in the folder the manifest
    names last."""
    latest = _manifest(spark, state_dir).groupBy("bucket").agg(F.max_by("path", "through").alias("path")).collect()
    empty = spark.createDataFrame([], T.DataType.fromDDL(schema))
    by_path: dict[str, list[int]] = {}
    for row in latest:
        by_path.setdefault(row.path, []).append(row.bucket)
    parts = [spark.read.option("basePath", path).parquet(path).where(F.col("bucket").isin(bs)).drop("bucket")
             for path, bs in by_path.items()]
    out = empty
    for part in parts:
        out = out.unionByName(part.select(*empty.columns))
    return out


def fold_changes(spark: SparkSession, changes_dir: str, state_dir: str, keys: Sequence[str], schema: str,
                 buckets: int = 64) -> DataFrame:
    """Fold unseen changelog batches into the current table; return the table."""
    manifest = _manifest(spark, state_dir)
    through = manifest.agg(F.max("through")).head()[0]
    through = -1 if through is None else through
    new = read_batches(spark, changes_dir, schema).where(F.col(BATCH_COL) > through)
    newest = new.agg(F.max(BATCH_COL)).head()[0]
    if newest is None:
        return read_current(spark, state_dir, schema)
    fresh = latest_rows(new, keys).withColumn("bucket", _bucket(keys, buckets))
    touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
    stored = read_current(spark, state_dir, schema).withColumn("bucket", _bucket(keys, buckets)) \
        .where(F.col("bucket").isin(touched))
    kept = stored.join(fresh.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(fresh.select(*kept.columns))
    folder = f"{state_dir}/current/v{newest}-{uuid.uuid4().hex[:8]}"
    merged.write.partitionBy("bucket").parquet(folder)
    spark.createDataFrame([(b, folder, newest) for b in touched], MANIFEST_SCHEMA) \
        .write.mode("append").parquet(f"{state_dir}/manifest")
    return read_current(spark, state_dir, schema)
