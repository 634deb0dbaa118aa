"""CSV files -> rows with every cell as written, whatever is quoted.

A file with line breaks inside quoted cells cannot be split, so one task parses it
whole. Sheets without any are read line by line, and a large one by many tasks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.sheets import QUALIFYING_COLUMNS, RACE_COLUMNS, SHEET_COLUMNS, decoded, read_sheets


def read_csv_files(spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """``file_name``, ``line_no`` and the columns named by header cells, wherever these stand.

    ``columns`` maps header cells to column names; a column that a file lacks is null
    there, and so is an empty cell. ``line_no`` is the record's place in its file, the
    header being 1. A record with only empty cells, or an empty file, gives no row.
    """
    names = ["file_name", "line_no", *dict.fromkeys(columns.values())]
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), *[(n, pa.string()) for n in names[2:]]])

    def parse(batches):
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"].to_pylist()):
                records = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
                header = [columns.get(cell.strip()) for cell in next(records, [])]
                rows = ({"file_name": name, "line_no": n} | {c: cell or None for c, cell in zip(header, record) if c}
                        for n, record in enumerate(records, 2) if any(record))
                while part := list(islice(rows, 10_000)):
                    yield pa.RecordBatch.from_pylist(part, schema)

    files = spark.read.format("binaryFile").load(list(paths)).select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    return files.mapInArrow(parse, "file_name string, line_no int, " + ", ".join(f"{n} string" for n in names[2:]))


def read_code_map(spark: SparkSession, path: str, name_header: str, name_col: str) -> DataFrame:
    """A code-map file as ``line_no, unique_code`` and its name column."""
    rows = read_csv_files(spark, [path], {"Unique Code": "unique_code", name_header: name_col})
    return rows.select(F.col("line_no").cast("bigint").alias("line_no"), "unique_code", name_col)


def read_sheet_files(spark: SparkSession, paths: Sequence[str], kind: str) -> DataFrame:
    """Qualifying (``kind='qualifying'``) or race sheets as landed sheet rows.

    A line with an odd number of quotes begins or ends a cell with line breaks. Files that
    have one are parsed whole, all others by splits.
    """
    wanted = QUALIFYING_COLUMNS if kind == "qualifying" else RACE_COLUMNS
    columns = ["file_name", "line_no", *wanted]
    if not paths:
        return spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in columns))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = spark.read.text(list(paths)).groupBy(decoded("_metadata.file_path").alias("path")).agg(F.max(quotes % 2).alias("broken")).collect()
    whole, lines = ([f.path for f in files if f.broken == b] for b in (1, 0))
    parts = []
    if whole:
        parts.append(read_csv_files(spark, whole, {h: c for h, c in SHEET_COLUMNS.items() if c in wanted}).select(*columns))
    if lines or not whole:
        parts.append(read_sheets(spark, lines or paths, kind, blank_rows=False).select(*columns))
    return reduce(DataFrame.unionByName, parts)
