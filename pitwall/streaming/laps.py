"""Positions at the end of every lap, kept current while laps and position samples stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.progress import lap_positions
from pitwall.session import stored
from pitwall.streaming.common import BATCH_COL, read_batches, run_to_end, start_available_now, table_stream, write_batch
from pitwall.streaming.compaction import fold_changes

CAR = ["session_key", "driver_number"]
# Tasks sort the landed records that they read, so this bounds their memory, however many there are.
SPLIT = "32m"
LANDED_SCHEMA = ("session_key string, driver_number int, lap struct<lap_number: int, seq: bigint, date_start: timestamp>, "
                 "sample struct<position: int, seq: bigint, date: timestamp>, bucket int")
CARS_SCHEMA = ("session_key string, driver_number int, "
               "laps array<struct<lap_number: int, position: int, places_gained: int>>")


def run_lap_positions(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None,
                      buckets: int = 16) -> DataFrame:
    """Run (or resume) one stream over both feeds; return the current positions.

    Either feed may be ahead, and a late sample or a corrected lap can change laps that were
    reported long ago, so no record may expire. Each batch lands its records by
    session, then works out anew the sessions that it touches, from all of their records so far, and
    writes the laps of each car that it touches as one row that replaces the earlier one. Other
    sessions are not shuffled, and ``buckets`` folders keep the sessions apart. A batch that runs again after a stop
    replaces its own files, and ignores those of later batches.
    """
    laps = table_stream(spark, source, "feed_laps", max_files_per_trigger) \
        .select(*CAR, F.struct("lap_number", "seq", "date_start").alias("lap"))
    samples = table_stream(spark, source, "position_samples", max_files_per_trigger) \
        .where(F.col("driver_number").isNotNull() & (F.col("position") >= 1)) \
        .select(*CAR, F.struct("position", "seq", "date").alias("sample"))
    records = laps.unionByName(samples, allowMissingColumns=True) \
        .withColumn("bucket", F.pmod(F.xxhash64("session_key"), F.lit(buckets)).cast("int"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        own.conf.set("spark.sql.files.maxPartitionBytes", SPLIT)
        # With a file open for every bucket, a batch is landed without a sort.
        own.conf.set("spark.sql.maxConcurrentOutputFileWriters", buckets)
        write_batch(batch, f"{target}/landed", batch_id, partition_by=["bucket"])
        landed = read_batches(own, f"{target}/landed", LANDED_SCHEMA)
        cars = landed.where(F.col(BATCH_COL) == batch_id).select("bucket", *CAR).distinct()
        touched = [r.bucket for r in cars.select("bucket").distinct().collect()]
        known = landed.where((F.col(BATCH_COL) <= batch_id) & F.col("bucket").isin(touched)) \
            .join(stored(cars.select("session_key").distinct(), "touched-sessions"), "session_key", "left_semi")
        found = lap_positions(known.where("lap is not null").select(*CAR, "lap.*"),
                              known.where("sample is not null").select(*CAR, "sample.*"))
        laps_of = found.groupBy(*CAR).agg(F.collect_list(F.struct("lap_number", "position", "places_gained")).alias("laps"))
        write_batch(cars.select(*CAR).join(laps_of, CAR, "left"), f"{target}/changes", batch_id)

    run_to_end([start_available_now(records, f"{target}/checkpoint", handle, output_mode="append")])
    cars = fold_changes(spark, f"{target}/changes", f"{target}/state", CAR, CARS_SCHEMA)
    return cars.select(*CAR, F.inline("laps"))
