"""Race documents kept current while all four feeds stream in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.season import DOCUMENT_SCHEMA, race_documents
from pitwall.session import checkpoint_root
from pitwall.sinks.tables import has_data, path_exists
from pitwall.sources.tables import TABLES
from pitwall.streaming.common import (
    BATCH_COL,
    read_batches,
    run_to_end,
    start_available_now,
    table_stream,
    write_batch,
)
from pitwall.streaming.positions import FINALS_SCHEMA, current_final_positions, final_positions_stream

DOCUMENT_COLUMNS = [field.split()[0] for field in DOCUMENT_SCHEMA.split(", ")]

SMALL_FEEDS = ("feed_meetings", "feed_sessions", "feed_drivers")
REFRESHED_SCHEMA = "feed string, through bigint"


def run_document_stream(spark: SparkSession, source: str, target: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the feed streams, then bring the stored documents up to date.

    * The position feed reduces to one final per (session, driver) in streaming
      state; only changed finals are written, per batch.
    * The meetings, sessions and drivers feeds land unchanged, per batch.
    * Documents are assembled from the current finals and the landed feeds,
      so a record may arrive before the meeting it refers to. Only seasons that
      new records touch are assembled and rewritten (one ``year`` partition
      each); the others are neither read nor compared. Race ids renumber
      within a season when an earlier meeting arrives, which is why the
      season is the unit of the upsert.
    """
    queries = []
    for feed in SMALL_FEEDS:
        stream = table_stream(spark, source, feed, max_files_per_trigger)
        queries.append(start_available_now(stream, f"{target}/checkpoint/{feed}",
                                           _land(f"{target}/landed/{feed}"), output_mode="append"))
    samples = final_positions_stream(table_stream(spark, source, "position_samples", max_files_per_trigger))
    queries.append(start_available_now(samples, f"{target}/checkpoint/finals", _land(f"{target}/finals/changes")))
    run_to_end(queries)
    return refresh_documents(spark, target)


def _land(folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id)
    return handle


def refresh_documents(spark: SparkSession, target: str) -> DataFrame:
    """Rebuild the seasons that new batches touch; return all stored documents.

    ``refreshed`` names the last batch of each feed that the documents include. It
    is appended once they are written, so a refresh that dies is done again.
    """
    changelogs = {f: read_batches(spark, f"{target}/landed/{f}", TABLES[f]) for f in SMALL_FEEDS}
    changelogs["finals"] = read_batches(spark, f"{target}/finals/changes", FINALS_SCHEMA)
    store, log = f"{target}/documents", f"{target}/refreshed"
    included = {}
    if has_data(spark, log):
        included = {r["feed"]: r["through"] for r in
                    spark.read.schema(REFRESHED_SCHEMA).parquet(log).groupBy("feed").agg(F.max("through").alias("through")).collect()}
    new = {name: rows.where(F.col(BATCH_COL) > included.get(name, -1)) for name, rows in changelogs.items()}
    newest = reduce(DataFrame.unionAll, [rows.select(F.lit(name).alias("feed"), BATCH_COL) for name, rows in new.items()]) \
        .groupBy("feed").agg(F.max(BATCH_COL).alias("through")).collect()
    if newest or not path_exists(spark, store):
        checkpoint_root(spark)
        touched = _touched_seasons(changelogs, new).checkpoint(eager=True)
        finals = current_final_positions(spark, f"{target}/finals").withColumnRenamed("position", "final")
        meetings, drivers = (changelogs[f].join(touched, F.col("year").eqNullSafe(F.col("season")), "left_semi")
                             for f in ("feed_meetings", "feed_drivers"))
        race_documents(meetings, changelogs["feed_sessions"], drivers, None, finals=finals).select(*DOCUMENT_COLUMNS) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(store)
        spark.createDataFrame(newest, REFRESHED_SCHEMA).write.mode("append").parquet(log)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(store).select(*DOCUMENT_COLUMNS)


def _touched_seasons(changelogs: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Each ``season`` with a new meeting or driver record, or a meeting with a new session or final."""
    sessions = changelogs["feed_sessions"].join(new["finals"], "session_key", "left_semi").select("meeting_key") \
        .unionAll(new["feed_sessions"].select("meeting_key"))
    # A record may name another year than earlier ones of its meeting; both seasons count.
    keys = sessions.unionAll(new["feed_meetings"].select("meeting_key"))
    return changelogs["feed_meetings"].join(keys, "meeting_key", "left_semi").select("year") \
        .unionAll(new["feed_meetings"].select("year")).unionAll(new["feed_drivers"].select("year")) \
        .select(F.col("year").alias("season")).distinct()
