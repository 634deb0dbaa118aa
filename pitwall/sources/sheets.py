"""Result sheets as CSV files -> landed sheet rows.

Sheets have a header line, commas, CR LF line ends and (so far) no quoting; the
season is only in the file name, and the last two race columns were renamed
between seasons. Files with different headers are read in one text scan:
each line is split by Spark's CSV parser (quoted fields allowed) and its
cells are picked by the header of its own file, so columns never bind by
position across files.

Line numbers are restored without a per-file window: within one file split
the scan yields lines in order, so a line's number is the count of lines in
earlier splits of its file plus its offset inside its split. Only the small
per-split table is ever ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import work_dir

# Sheet header cells and the landed column each one fills.
SHEET_COLUMNS = {
    "Track": "track",
    "Position": "position",
    "No": "car_no",
    "Driver": "driver",
    "Team": "team",
    "Q1": "q1",
    "Q2": "q2",
    "Q3": "q3",
    "Laps": "laps",
    "Starting Grid": "starting_grid",
    "Time/Retired": "time_retired",
    "Points": "points",
    "+1 Pt": "plus_one_pt",
    "Fastest Lap": "fastest_lap",
    "Set Fastest Lap": "set_fastest_lap",
    "Fastest Lap Time": "fastest_lap_time",
}

QUALIFYING_COLUMNS = ["track", "position", "car_no", "driver", "team", "q1", "q2", "q3", "laps"]
RACE_COLUMNS = ["track", "position", "car_no", "driver", "team", "starting_grid", "laps", "time_retired", "points",
                "plus_one_pt", "fastest_lap", "set_fastest_lap", "fastest_lap_time"]


def decoded(path: str) -> Column:
    """A path or file name as given, from Spark's escaped form of it."""
    return F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))


# Settings that decide how Spark cuts files into splits and deals these to tasks.
_CUTTING = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every line of the files with the split it is in, and an id that grows within the split.

    However often the frame is read, splits and ids stay the same: a session of its own
    holds the number of splits to aim for, which would else follow the cluster's current size.
    """
    reader = spark.newSession()
    for name in _CUTTING:
        reader.conf.set(name, spark.conf.get(name))
    reader.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return reader.read.text(list(paths)).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        decoded("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    )


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every line of the files with ``file_path``, ``file_name`` and 1-based ``line_no``.

    The files are read twice, first to count the lines of every split. Only these counts
    are stored; the text stays where it is.
    """
    raw = scan_lines(spark, paths)
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")) \
        .select("file_path", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    stored = work_dir(spark, "sheet-splits")
    splits.write.parquet(stored)
    lines = spark.read.schema(splits.schema).parquet(stored).join(raw, ["file_path", "_split"])
    return lines.select("file_path", "file_name", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "value")


def split_line(line: str | Column, width: int) -> Column:
    """The first ``width`` cells of one CSV line as an array, honouring double-quoted fields."""
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(F.col(line) if isinstance(line, str) else line, schema,
                        {"mode": "PERMISSIVE", "nullValue": "", "emptyValue": "", "escape": '"', "maxColumns": str(width + 20_480)})
    return F.array(*[parsed[f"_c{i}"] for i in range(width)])


def _cell(cells: Column, header: Column, name: str) -> Column:
    pos = F.array_position(F.transform(header, lambda h: F.trim(h)), F.lit(name)).cast("int")
    value = F.when(pos > 0, F.try_element_at(cells, pos))
    return F.when(value != "", value)


def read_sheets(spark: SparkSession, paths: Sequence[str], kind: str, blank_rows: bool = True) -> DataFrame:
    """Landed rows of qualifying (``kind='qualifying'``) or race sheets.

    Blank cells are null; other cells keep their text exactly. Lines are split into as
    many cells as the widest header has. Lines with only empty cells give a row if ``blank_rows``.
    """
    columns = QUALIFYING_COLUMNS if kind == "qualifying" else RACE_COLUMNS
    lines = numbered_lines(spark, paths)
    first = lines.where(F.col("line_no") == 1)
    width = (first.agg(F.max(F.size(F.split("value", ",")))).head()[0] or 1)
    headers = first.select("file_path", split_line(F.regexp_replace("value", "^﻿", ""), width).alias("_header"))
    empty = F.col("value") if blank_rows else F.translate("value", ',"', "")
    rows = lines.where((F.col("line_no") > 1) & (empty != "")) \
        .join(headers, "file_path", "inner") \
        .withColumn("_cells", split_line("value", width))
    by_column = {col: header for header, col in SHEET_COLUMNS.items()}
    return rows.select("file_name", "line_no",
                       *[_cell(F.col("_cells"), F.col("_header"), by_column[c]).alias(c) for c in columns])
