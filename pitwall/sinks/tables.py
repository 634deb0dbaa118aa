"""Parquet table sinks.

Parquet tables have no keys, identity columns or MERGE, so each sink reads
what is stored and appends only what the rule allows. These sinks assume a
single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.ordering import sequential_ids
from pitwall.session import checkpoint_root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists with at least one data file (an empty or
    missing folder is an empty table)."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hpath).isDirectory():
        return True
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The stored table, or an empty one of the given schema when none exists."""
    if has_data(spark, path):
        return spark.read.parquet(path)
    struct = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame([], struct)


def stored_max_id(spark: SparkSession, target: str, id_col: str = "id") -> int:
    """The highest stored id, 0 in a missing or empty table."""
    if not has_data(spark, target):
        return 0
    return spark.read.parquet(target).agg(F.max(id_col)).head()[0] or 0


def append_with_ids(spark: SparkSession, rows: DataFrame, target: str, file_col: str, line_col: str,
                    id_col: str = "id", partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows with ids continuing after the stored maximum.

    Ids are dense, in order of (``file_col`` bytewise, ``line_col``); rows equal
    in both take consecutive ids. An empty load stores nothing. Returns the
    appended rows as written.
    """
    stored_max = stored_max_id(spark, target, id_col)
    numbered = sequential_ids(rows, file_col, line_col, start=F.lit(stored_max), id_col=id_col)
    writer = numbered.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return numbered


def append_with_unique_ids(spark: SparkSession, rows: DataFrame, target: str, id_col: str = "id",
                           partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows with ids that are unique and above the stored maximum.

    The id is ``stored max + 1 + monotonically_increasing_id()``: the partition
    index in the high bits and the row's index inside it in the low bits, so
    ids never repeat and no shuffle or global order is needed. Use
    :func:`append_with_ids` when ids must be dense and follow file order.
    """
    stored_max = stored_max_id(spark, target, id_col)
    numbered = rows.select((F.lit(stored_max + 1).cast("bigint") + F.monotonically_increasing_id()).alias(id_col),
                           *rows.columns)
    writer = numbered.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return numbered


def insert_new_keys(spark: SparkSession, rows: DataFrame, target: str, keys: Sequence[str],
                    order: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Insert rows whose key is not stored yet; stored rows win.

    Within the batch the row with the lowest ``order`` wins per key (the batch
    must already be unique per key when ``order`` is None). A left anti-join
    against the stored keys makes a repeated run change nothing. Returns the
    rows inserted.
    """
    batch = rows
    if order is not None:
        others = [c for c in rows.columns if c not in keys]
        batch = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_r")) \
            .select(*keys, *[F.col("_r")[c].alias(c) for c in others])
    fresh = batch.select(*rows.columns)
    if has_data(spark, target):
        stored = spark.read.parquet(target).select(*keys)
        # Materialise the new rows before writing into the folder the anti-join reads.
        checkpoint_root(spark)
        fresh = fresh.join(stored, list(keys), "left_anti").checkpoint(eager=True)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return fresh


def replace_partition(rows: DataFrame, target: str, column: str, value: int) -> None:
    """Overwrite the whole folder of one partition with ``rows``, which may be none; others stay untouched."""
    rows.drop(column).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{column}={value}")
