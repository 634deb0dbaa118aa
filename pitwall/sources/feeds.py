"""Timing feeds stored as JSON -> feed tables.

Records are read with a declared schema, never inferred. Each record carries
``seq``, its arrival number; for files that hold one JSON array without it,
the arrival number is the file's rank in the path list and the element's
index, read with ``posexplode`` so the order inside a file survives.
Equality parameters filter like request parameters: ``None`` values are
skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.tables import TABLES

FEEDS = {
    "drivers": "feed_drivers",
    "meetings": "feed_meetings",
    "sessions": "feed_sessions",
    "position": "position_samples",
}


def _schema(feed: str, with_seq: bool = True) -> T.StructType:
    struct = T.DataType.fromDDL(TABLES[FEEDS[feed]])
    if with_seq:
        return struct
    return T.StructType([f for f in struct.fields if f.name != "seq"])


def _filter(df: DataFrame, params: dict[str, object]) -> DataFrame:
    for key, value in params.items():
        if value is not None:
            df = df.where(F.col(key) == F.lit(value))
    return df


def read_feed(spark: SparkSession, paths: Sequence[str] | str, feed: str, **params: object) -> DataFrame:
    """Read JSON-lines records of one feed (each record holds ``seq``)."""
    df = spark.read.schema(_schema(feed)).option("mode", "FAILFAST").json(paths)
    return _filter(df, params)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())


def read_feed_arrays(spark: SparkSession, paths: Sequence[str], feed: str, **params: object) -> DataFrame:
    """Read files that each hold one JSON array of records without ``seq``.

    ``seq`` becomes (rank of the file in ``paths``) * 2^32 + index in the array.
    Malformed JSON fails the read.
    """
    qualified = F.array(*[F.lit(_qualified(spark, p)) for p in paths])
    rank = F.array_position(qualified, F.url_decode(F.col("_metadata.file_path"))) - 1
    fields = _schema(feed, with_seq=False)
    parsed = spark.read.text(list(paths), wholetext=True).select(
        rank.alias("_rank"),
        F.posexplode(F.from_json("value", T.ArrayType(fields), {"mode": "FAILFAST"})).alias("_pos", "_rec"))
    seq = (F.col("_rank") * F.lit(1 << 32) + F.col("_pos")).cast("bigint")
    out = parsed.select(seq.alias("seq"), *[F.col("_rec")[f.name].alias(f.name) for f in fields.fields])
    return _filter(out.select(*[f.name for f in _schema(feed).fields]), params)
