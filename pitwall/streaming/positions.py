"""Streaming jobs over the position feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.streaming.common import (
    BATCH_COL,
    read_batches,
    run_to_end,
    start_available_now,
    table_stream,
    write_batch,
)
from pitwall.streaming.compaction import fold_changes

FINALS_SCHEMA = ("session_key string, driver_number int, position int, last_seq bigint, first_seq bigint, "
                 "samples bigint")


def final_positions_stream(samples: DataFrame) -> DataFrame:
    """Streaming aggregation of each driver's final per session.

    The state is one small row per (session, driver): the position of the
    highest-seq sample so far, the seq range and the sample count. Arrival
    order (``seq``), not measurement time, decides, so late samples need no
    watermark.
    """
    return samples.where(F.col("driver_number").isNotNull()).groupBy("session_key", "driver_number").agg(
        F.max_by("position", "seq").alias("position"),
        F.max("seq").alias("last_seq"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("samples"),
    )


def run_final_positions(spark: SparkSession, source: str, target: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream over everything available; return current finals."""
    stream = final_positions_stream(table_stream(spark, source, "position_samples", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/changes", batch_id)

    run_to_end([start_available_now(stream, f"{target}/checkpoint", handle)])
    return current_final_positions(spark, target)


def current_final_positions(spark: SparkSession, target: str) -> DataFrame:
    """Current finals: unseen batches folded into the compact current table."""
    return fold_changes(spark, f"{target}/changes", f"{target}/state", ["session_key", "driver_number"],
                        FINALS_SCHEMA)


def sample_rate_stream(samples: DataFrame) -> DataFrame:
    """Samples and the set of drivers per (session, UTC minute of measurement).

    No watermark: every window stays open until the stream ends, so late and
    re-delivered rows all count. The driver set per window is bounded by the
    field of one session.
    """
    return samples.groupBy("session_key", F.date_trunc("minute", "date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.collect_set("driver_number").alias("driver_set"),
    )


def run_sample_rate(spark: SparkSession, source: str, target: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the per-minute sample count stream; return current counts."""
    stream = sample_rate_stream(table_stream(spark, source, "position_samples", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/changes", batch_id)

    run_to_end([start_available_now(stream, f"{target}/checkpoint", handle)])
    current = fold_changes(spark, f"{target}/changes", f"{target}/state", ["session_key", "window_start"],
                           "session_key string, window_start timestamp, samples bigint, driver_set array<int>")
    return current.select("session_key", "window_start", "samples",
                          F.size("driver_set").cast("bigint").alias("drivers"))


WATERMARK_SCHEMA = "max_event timestamp"


def run_late_arrival_windows(spark: SparkSession, source: str, target: str, lateness_seconds: int = 120,
                             window_seconds: int = 60, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute sample counts with a lateness allowance; late samples are diverted.

    The watermark of batch N is the latest measurement time seen in batches
    before N minus the allowance (the rule Structured Streaming applies). A
    sample whose window ended at or before that watermark arrives after its
    window closed: it goes to ``diverted`` instead of being counted. Each
    batch stores its partial counts, its diverted rows and its own maximum
    measurement time under its batch id, so a replayed batch reproduces the
    same decision.

    Returns one row per window: on-time samples, diverted samples, and whether
    the window is closed under the final watermark.
    """
    stream = table_stream(spark, source, "position_samples", max_files_per_trigger) \
        .select("seq", "session_key", "driver_number", "date")
    width = F.expr(f"INTERVAL {window_seconds} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = read_batches(spark, f"{target}/watermarks", WATERMARK_SCHEMA) \
            .where(F.col(BATCH_COL) < batch_id).agg(F.max("max_event").alias("m")).head()["m"]
        rows = batch.withColumn("window_start", F.window("date", f"{window_seconds} seconds")["start"])
        if marks is not None:
            cutoff = F.lit(marks) - F.expr(f"INTERVAL {lateness_seconds} SECONDS")
            late = (F.col("window_start") + width) <= cutoff
        else:
            late = F.lit(False)
        rows = rows.withColumn("late", late).cache()
        write_batch(rows.where(~F.col("late")).groupBy("session_key", "window_start")
                    .agg(F.count(F.lit(1)).alias("samples")), f"{target}/counts", batch_id)
        write_batch(rows.where(F.col("late")).drop("late"), f"{target}/diverted", batch_id)
        write_batch(rows.agg(F.max("date").alias("max_event")), f"{target}/watermarks", batch_id)
        rows.unpersist()

    run_to_end([start_available_now(stream, f"{target}/checkpoint", handle, output_mode="append")])
    counts = read_batches(spark, f"{target}/counts", "session_key string, window_start timestamp, samples bigint") \
        .groupBy("session_key", "window_start").agg(F.sum("samples").cast("bigint").alias("samples"))
    diverted = read_batches(spark, f"{target}/diverted",
                            "seq bigint, session_key string, driver_number int, date timestamp, "
                            "window_start timestamp") \
        .groupBy("session_key", "window_start").agg(F.count(F.lit(1)).alias("diverted"))
    final_mark = read_batches(spark, f"{target}/watermarks", WATERMARK_SCHEMA).agg(F.max("max_event")).scalar()
    closed = (F.col("window_start") + width) <= (final_mark - F.expr(f"INTERVAL {lateness_seconds} SECONDS"))
    return counts.join(diverted, ["session_key", "window_start"], "full").select(
        "session_key", "window_start",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        F.coalesce("diverted", F.lit(0)).cast("bigint").alias("diverted"),
        F.coalesce(closed, F.lit(False)).alias("closed"))
