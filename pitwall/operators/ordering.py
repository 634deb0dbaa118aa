"""Order-sensitive reductions and numbering over an explicit order column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root, work_dir


def latest_by(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
              first_col: str = "first_order", last_col: str = "last_order") -> DataFrame:
    """One row per key: each value taken from the row with the highest ``order``,
    plus the key's lowest and highest ``order``.

    A hash aggregate with ``max_by``: partial aggregation runs before the
    shuffle, so a hot key costs one partial row per input partition.
    """
    packed = F.struct(*[F.col(v) for v in values])
    out = df.groupBy(*keys).agg(
        F.max_by(packed, F.col(order)).alias("_latest"),
        F.min(order).alias(first_col),
        F.max(order).alias(last_col),
    )
    return out.select(*keys, *[F.col("_latest")[v].alias(v) for v in values], first_col, last_col)


def number_by_first(df: DataFrame, partition: Sequence[str], order: str, out: str,
                    block_rows: int = 1 << 16) -> DataFrame:
    """Number rows 1.. within each partition by a numeric order column.

    ``order`` must be unique within a partition (an arrival number). The
    numbering is two-level, so no task holds a whole partition (a season):
    rows are cut into blocks of ``block_rows`` order values, block sizes are
    counted and summed over earlier blocks on the small block table, and a
    window bounded by one block adds the row's place inside it.
    """
    keyed = df.withColumn("_nblk", F.floor(F.col(order) / F.lit(block_rows)))
    blocks = keyed.groupBy(*partition, "_nblk").agg(F.count(F.lit(1)).alias("_nrows"))
    before = Window.partitionBy(*partition).orderBy("_nblk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_noff", F.coalesce(F.sum("_nrows").over(before), F.lit(0))).drop("_nrows")
    inside = Window.partitionBy(*partition, "_nblk").orderBy(F.col(order).asc())
    keyed = keyed.withColumn("_nin", F.row_number().over(inside))
    # Null-safe keys: a row whose partition value is null is numbered among its peers.
    keys = [*partition, "_nblk"]
    right = blocks.select(*[F.col(c).alias(f"_b{c}") for c in keys], "_noff")
    cond = F.col(keys[0]).eqNullSafe(F.col(f"_b{keys[0]}"))
    for c in keys[1:]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_b{c}"))
    joined = keyed.join(right, cond, "inner")
    return joined.withColumn(out, (F.col("_noff") + F.col("_nin")).cast("int")) \
        .drop("_nin", "_noff", *keys[-1:], *[f"_b{c}" for c in keys])


def rank_desc(df: DataFrame, partition: Sequence[str], value: str, out: str) -> DataFrame:
    """``1 +`` the number of rows of the same partition with a larger ``value``
    (ties share a rank), without a window over the whole partition.

    Rows are counted per distinct value first; the running count runs over the
    distinct values of a partition only (for points totals, a few hundred),
    then joins back.
    """
    hist = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_rcount"))
    above = Window.partitionBy(*partition).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn(out, (F.coalesce(F.sum("_rcount").over(above), F.lit(0)) + 1).cast("int")) \
        .drop("_rcount")
    return df.join(hist, [*partition, value], "inner")


def sequential_ids(df: DataFrame, file_col: str, line_col: str, start: Column | int = 0,
                   id_col: str = "id", block_lines: int = 1 << 16) -> DataFrame:
    """Dense ids ``start + 1 ..`` in order of (``file_col`` bytewise, ``line_col``).

    Rows equal in (file, line) are copies and take consecutive ids in any order.
    The numbering is a prefix sum on three levels, so no task sees all lines or all files:

    1. copies collapse to one row with a count (partial aggregation),
    2. lines are grouped into blocks of ``block_lines`` per file, and the blocks into
       ranges by file and place; a running sum over the ranges (one row each) and one
       inside every range give each block's offset,
    3. inside a block, a window bounded by the block adds the running count,
    4. copies expand again with consecutive ids.

    The ranges go through a checkpoint, so every later step sees the same ones.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    others = [c for c in cols if c not in (file_col, line_col)]
    collapsed = df.groupBy(file_col, line_col).agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("_copies")
    ).withColumn("_block", F.floor(F.col(line_col) / F.lit(block_lines)))

    in_order = [F.col(file_col).asc_nulls_first(), F.col("_block").asc_nulls_first()]
    blocks = df.groupBy(file_col, F.floor(F.col(line_col) / F.lit(block_lines)).alias("_block")) \
        .agg(F.count(F.lit(1)).alias("_block_rows")) \
        .repartitionByRange(*in_order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = blocks.groupBy("_range").agg(F.sum("_block_rows").alias("_range_rows")) \
        .select("_range", F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_range_offset"))
    in_range = Window.partitionBy("_range").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_block_rows").over(in_range), F.lit(0))) \
        .join(ranges, "_range").withColumn("_block_offset", F.col("_range_offset") + F.col("_before"))

    inner = Window.partitionBy(file_col, "_block").orderBy(F.col(line_col).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    numbered = collapsed.withColumn("_line_offset", F.coalesce(F.sum("_copies").over(inner), F.lit(0)))
    # Null-safe keys: a null file name or line number is still a row to number.
    offsets = blocks.select(F.col(file_col).alias("_bf"), F.col("_block").alias("_bb"), "_block_offset")
    numbered = numbered.join(
        offsets,
        on=F.col(file_col).eqNullSafe(F.col("_bf")) & F.col("_block").eqNullSafe(F.col("_bb")),
        how="inner").drop("_bf", "_bb")
    start_col = start if isinstance(start, Column) else F.lit(start)
    first_id = start_col.cast("bigint") + F.col("_block_offset") + F.col("_line_offset") + F.lit(1)
    expanded = numbered.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                              F.col("_copies") - 1)))
    return expanded.withColumn(id_col, (first_id + F.col("_k")).cast("bigint")).select(id_col, *cols)


def running_max_before(df: DataFrame, partition: str, order: str, value: str, out: str,
                       block_rows: int = 1 << 20) -> DataFrame:
    """For each row, the largest ``value`` among rows of the same partition with a
    lower ``order`` (null when there are none).

    A plain window over the partition would put a hot partition (one session
    may hold a third of all rows) into a single task. Rows are instead cut into
    blocks by ``order // block_rows``: each block's maximum is taken by
    aggregation, blocks get a running maximum of earlier blocks over the small
    block table, and a window bounded by one block finishes the job.
    """
    with_block = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_rows)))
    block_max = with_block.groupBy(partition, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.withColumn("_before_block", F.max("_bmax").over(earlier)).drop("_bmax")
    inside = Window.partitionBy(partition, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = with_block.withColumn("_before_in_block", F.max(value).over(inside)) \
        .join(block_max, on=[partition, "_blk"], how="left")
    return joined.withColumn(out, F.greatest("_before_block", "_before_in_block")) \
        .drop("_blk", "_before_block", "_before_in_block")


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position",
             unkept: Sequence[str] = ()) -> DataFrame:
    """Add each row's place, from 0, within its group in ascending ``order`` (nulls first), and its ``file``.

    Rows are stored sorted over ranges of group and order, so a row's place follows from
    its line in its file and from the rows of the group in earlier files. A large group
    spans many files, so no task sees all of it. Rows equal in ``order`` stand in any
    order, each with a place of its own; null is a group like any other. ``file`` grows
    with the place. Columns in ``unkept`` only order the rows and are not stored.
    """
    spark = rows.sparkSession
    keys, path = [*group, *order], work_dir(spark, f"by-{name}")
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*unkept)
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path).select(
        "*", F.struct(F.lit(0), *group).alias("_group"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("_row"))
    earlier = Window.partitionBy("_group").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("_group", "file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")) \
        .select("_group", "file", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # Stored, so that Spark knows how small it is and need not shuffle the rows again.
    parts.write.parquet(f"{path}-files")
    shifts = spark.read.schema(parts.schema).parquet(f"{path}-files")
    return stored.join(shifts, ["_group", "file"]).select(*placed.columns, "file", (F.col("_row") + F.col("_shift")).alias(name))
