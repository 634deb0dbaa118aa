"""Incremental sheet loading: files are loaded as they land, each line once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.loader import FACT_COLUMNS, Sheets, loadable_facts, rejected_rows
from pitwall.streaming.common import (
    BATCH_COL,
    read_batches,
    run_to_end,
    start_available_now,
    table_stream,
    write_batch,
)

_SHEETS = {"qualifying": "quali_sheet_rows", "race": "race_sheet_rows"}

FACT_SCHEMA = ("year int, track_code string, driver_code string, constructor_code string, position string, "
               "starting_grid int, file_name string, line_no int")

REJECTED_SCHEMA = "source string, file_name string, line_no bigint, reason string, value string"

# Hash buckets of file names in the stored facts.
FILE_BUCKETS = 64


def run_incremental_load(spark: SparkSession, source: str, maps: Sheets, target: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream both sheet tables into coded facts; return all stored facts.

    Per micro-batch: rows repeated in the batch collapse on (file, line); lines
    already stored by an earlier batch are dropped with an anti-join that reads
    only the stored buckets of the batch's own files; the rest are coded against
    the static maps and written under the batch id, with the batch's rejected
    rows and the list of files it touched. ``maps`` supplies the code maps; its
    sheet frames are replaced by each batch.
    """
    queries = []
    for session, table in _SHEETS.items():
        stream = table_stream(spark, source, table, max_files_per_trigger)
        queries.append(start_available_now(
            stream, f"{target}/checkpoint/{session}", _batch_handler(spark, maps, target, session),
            output_mode="append", name=None))
    run_to_end(queries)
    return stored_incremental_facts(spark, target)


def _batch_handler(spark: SparkSession, maps: Sheets, target: str, session: str):
    facts_dir = f"{target}/{session}_facts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        others = [c for c in batch.columns if c not in ("file_name", "line_no")]
        lines = batch.groupBy("file_name", "line_no").agg(*[F.any_value(c).alias(c) for c in others])
        files = lines.select("file_name").distinct().withColumn("file_bucket", _file_bucket())
        buckets = [r.file_bucket for r in files.select("file_bucket").distinct().collect()]
        # Only the stored buckets of this batch's files are read (partition pruning).
        stored = read_batches(spark, facts_dir, f"{FACT_SCHEMA}, file_bucket int") \
            .where((F.col(BATCH_COL) != batch_id) & F.col("file_bucket").isin(buckets)) \
            .select("file_name", "line_no").join(files.select("file_name"), "file_name", "left_semi")
        refused = read_batches(spark, f"{target}/{session}_rejected", REJECTED_SCHEMA) \
            .where(F.col(BATCH_COL) != batch_id).select("file_name", F.col("line_no").cast("int").alias("line_no"))
        fresh = lines.join(stored.unionByName(refused), ["file_name", "line_no"], "left_anti").cache()
        empty_quali = spark.createDataFrame([], maps.quali_rows.schema)
        empty_race = spark.createDataFrame([], maps.race_rows.schema)
        if session == "qualifying":
            view = Sheets(fresh, empty_race, maps.team_map, maps.driver_map, maps.track_map)
            facts = loadable_facts(view)[0]
            rejected = spark.createDataFrame([], REJECTED_SCHEMA)
        else:
            view = Sheets(empty_quali, fresh, maps.team_map, maps.driver_map, maps.track_map)
            facts = loadable_facts(view)[1]
            rejected = rejected_rows(view).where(F.col("source") == "race_sheet_rows")
        write_batch(facts.select(*FACT_COLUMNS).withColumn("file_bucket", _file_bucket()), facts_dir, batch_id,
                    partition_by=["file_bucket"])
        write_batch(rejected, f"{target}/{session}_rejected", batch_id)
        write_batch(files, f"{target}/{session}_files", batch_id)
        fresh.unpersist()

    return handle


def _file_bucket():
    """Hash bucket of a sheet file: stored facts are partitioned by it, so the
    duplicate check of a batch reads only the buckets of its own files."""
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")


def stored_incremental_facts(spark: SparkSession, target: str) -> DataFrame:
    parts = [read_batches(spark, f"{target}/{s}_facts", f"{FACT_SCHEMA}, file_bucket int")
             .select(F.lit(s).alias("session"), *FACT_COLUMNS)
             for s in _SHEETS]
    return parts[0].unionByName(parts[1])
