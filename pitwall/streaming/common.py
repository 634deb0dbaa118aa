"""File-stream sources and the batch-keyed changelog sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.sinks.tables import path_exists
from pitwall.sources.tables import TABLES

BATCH_COL = "batch_id"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table: ``<source>/<name>.parquet`` as a folder or a single
    file, else ``source`` itself as the table's folder of Parquet files. New
    files in a folder become new micro-batches."""
    reader = spark.readStream.schema(T.DataType.fromDDL(TABLES[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    candidate = f"{path}/{name}.parquet"
    if _is_dir(spark, candidate):
        return reader.parquet(candidate)
    if path_exists(spark, candidate):
        # A single landed file: a glob pattern that matches exactly that file
        # lets the file source list it (a plain file path is refused as a root).
        return reader.parquet(f"{path}/{name}.parque[t]")
    return reader.parquet(path)


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch into ``target/batch_id=<id>``, replacing an earlier
    attempt of the same batch.

    The overwrite is static: the whole batch folder is replaced, including
    partitions a failed attempt wrote and this attempt does not.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All stored batches of a changelog, with their ``batch_id``.

    A folder that is missing, or that an interrupted or empty batch left without
    data files, is an empty changelog.
    """
    declared = T.DataType.fromDDL(f"{schema}, {BATCH_COL} bigint")
    if not path_exists(spark, target):
        return spark.createDataFrame([], declared)
    return spark.read.schema(declared).option("basePath", target).parquet(target)


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest batch per key: the current value of an
    update-mode aggregation stored as a changelog."""
    values = [c for c in changes.columns if c not in (*keys, BATCH_COL)]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v")) \
        .select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def start_available_now(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                        output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    """Start a query that processes everything available, then stops."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(handler).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()
