"""Pipelines that end in stored tables.

Each pipeline is one lazy plan per target table; executors write the files.
Targets are folders passed in by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.text import year_from_file_name
from pitwall.plans.loader import (
    FACT_COLUMNS,
    Sheets,
    dimensions,
    entries_from_facts,
    loadable_facts,
    normalize_qualifying,
    rejected_rows,
)
from pitwall.plans.season import (
    SEASON_TABLES,
    Season,
    StoredSeason,
    entries_from_documents,
)
from pitwall.operators.codes import rejected_map_lines
from pitwall.sinks.tables import (
    append_with_ids,
    append_with_unique_ids,
    insert_new_keys,
    path_exists,
    replace_partition,
    stored_max_id,
)
from pitwall.session import conform, work_dir
from pitwall.sources.csv_files import read_code_map, read_sheet_files

# Stored facts, as both result tables hold them.
FACT_SCHEMA = ("id bigint, track_code string, driver_code string, constructor_code string, position string, "
               "starting_grid int, file_name string, line_no int, year int")
REJECTED_SCHEMA = "source string, file_name string, line_no bigint, reason string, value string"

DIMENSIONS = ("constructors", "drivers", "tracks")


def require_inputs(spark: SparkSession, paths: list[str]) -> None:
    """Raise before anything is written when a listed input is missing."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing inputs: {missing}")


def load_dimensions(spark: SparkSession, sheets: Sheets, target: str) -> DataFrame:
    """Write the constructor, driver and track dimensions, inserting only ids not
    stored yet, and report rejected map lines. Returns all stored rows."""
    dims = dimensions(sheets)
    for dim in DIMENSIONS:
        insert_new_keys(spark, dims.where(F.col("dimension") == dim).select("id", "name"),
                        f"{target}/{dim}", ["id"])
    rejected = None
    for _, source, m, col in sheets.maps():
        part = rejected_map_lines(m, col, source)
        rejected = part if rejected is None else rejected.unionByName(part)
    rejected.write.mode("overwrite").parquet(f"{target}/rejected_map_lines")
    return stored_dimensions(spark, target)


def stored_dimensions(spark: SparkSession, target: str) -> DataFrame:
    parts = [spark.read.parquet(f"{target}/{dim}").select(F.lit(dim).alias("dimension"), "id", "name")
             for dim in DIMENSIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_results(spark: SparkSession, sheets: Sheets, target: str) -> DataFrame:
    """Load both sheets as coded facts with unique generated ids, partitioned by year.

    Rejected rows of this load go to ``rejected_rows`` with their reason, per-source
    counts of the rows it loaded and rejected to ``load_counts``, and the code maps to the
    dimension tables. Returns the stored facts of both sessions.
    """
    quali, race = loadable_facts(sheets)
    loaded = spark.createDataFrame([], "source string")
    for session, source, facts in (("qualifying", "quali_sheet_rows", quali), ("race", "race_sheet_rows", race)):
        folder = f"{target}/{session}_results"
        before = stored_max_id(spark, folder)
        append_with_unique_ids(spark, facts.select(*FACT_COLUMNS), folder, partition_by=("year",))
        loaded = loaded.unionByName(read_facts(spark, folder).where(F.col("id") > before)
                                    .select(F.lit(source).alias("source")))
    rejected = rejected_rows(sheets)
    rejected.write.mode("overwrite").parquet(f"{target}/rejected_rows")
    counts = loaded.groupBy("source").agg(F.count(F.lit(1)).alias("loaded")) \
        .join(spark.read.schema(REJECTED_SCHEMA).parquet(f"{target}/rejected_rows").groupBy("source")
              .agg(F.count(F.lit(1)).alias("rejected")), "source", "full") \
        .na.fill(0, ["loaded", "rejected"])
    counts.write.mode("overwrite").parquet(f"{target}/load_counts")
    load_dimensions(spark, sheets, f"{target}/dimensions")
    return stored_facts(spark, target)


def load_from_files(spark: SparkSession, qualifying: Sequence[str], race: Sequence[str], team_map: str, driver_map: str,
                    track_map: str, target: str) -> DataFrame:
    """Load results straight from raw CSV files: lists of sheets and the three code maps.

    Nothing is written if any listed file is missing.
    """
    require_inputs(spark, [*qualifying, *race, team_map, driver_map, track_map])
    sheets = Sheets(read_sheet_files(spark, qualifying, "qualifying"), read_sheet_files(spark, race, "race"),
                    read_code_map(spark, team_map, "Constructor Name", "constructor_name"),
                    read_code_map(spark, driver_map, "Driver Name", "driver_name"),
                    read_code_map(spark, track_map, "Track Name", "track_name"))
    return load_results(spark, sheets, target)


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One stored result table; empty if no row of its sheets could be loaded."""
    return spark.read.schema(FACT_SCHEMA).parquet(folder)


def stored_facts(spark: SparkSession, target: str) -> DataFrame:
    parts = [read_facts(spark, f"{target}/{s}_results").select(F.lit(s).alias("session"), "id", *FACT_COLUMNS)
             for s in ("qualifying", "race")]
    return parts[0].unionByName(parts[1])


def distinct_facts(sheets: Sheets) -> DataFrame:
    """Loadable facts of both sessions with exact repeated (file, line) rows removed."""
    quali, race = loadable_facts(sheets)
    both = quali.select(F.lit("qualifying").alias("session"), *FACT_COLUMNS) \
        .unionByName(race.select(F.lit("race").alias("session"), *FACT_COLUMNS))
    others = [c for c in FACT_COLUMNS if c not in ("file_name", "line_no")]
    return both.groupBy("session", "file_name", "line_no") \
        .agg(*[F.any_value(c).alias(c) for c in others]) \
        .select("session", *FACT_COLUMNS)


def replace_season(spark: SparkSession, sheets: Sheets, target: str, year: int) -> DataFrame:
    """Replace the stored facts of one season; other seasons stay untouched.

    The season's own folder is overwritten as a whole, also by no rows at all, so
    running it again gives the same stored rows. Sheet rows of other seasons are
    dropped before any code is looked up. Rows without a year are never written here.
    """
    in_season = year_from_file_name("file_name") == F.lit(year)
    own = replace(sheets, quali_rows=sheets.quali_rows.where(in_season), race_rows=sheets.race_rows.where(in_season))
    replace_partition(distinct_facts(own), target, "year", year)
    return spark.read.schema(FACT_SCHEMA.replace("id bigint", "session string")).parquet(target) \
        .where(F.col("year") == F.lit(year))


CODES = ("track_code", "driver_code", "constructor_code")


def recode_facts(spark: SparkSession, sheets: Sheets, target: str) -> DataFrame:
    """Correct the codes of facts that :func:`load_results` stored, after the code maps have changed.

    A fact finds its names again through its file and line. Only years with a changed fact are
    written anew; every fact keeps its id, and one whose line is gone keeps its codes. New
    codes also enter the dimensions. Returns the changed facts with old and new codes,
    none if nothing was out of date.
    """
    changes = []
    for session, facts in zip(("qualifying", "race"), loadable_facts(sheets)):
        folder, scratch = f"{target}/{session}_results", work_dir(spark, f"recoded-{session}")
        codes = facts.groupBy("file_name", "line_no").agg(*[F.any_value(c).alias(f"new_{c}") for c in CODES])
        recoded = read_facts(spark, folder).join(codes, ["file_name", "line_no"], "left") \
            .withColumns({f"new_{c}": F.coalesce(f"new_{c}", c) for c in CODES}) \
            .withColumn("season", F.struct("year"))
        recoded.write.parquet(f"{scratch}/all")
        recoded = spark.read.schema(recoded.schema).parquet(f"{scratch}/all")
        differs = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in CODES])
        changed = recoded.where(differs)
        recoded.join(changed.select("season").distinct(), "season", "left_semi") \
            .select("id", *[F.col(f"new_{c}").alias(c) if c in CODES else F.col(c) for c in FACT_COLUMNS]) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(folder)
        changes.append(changed.select(F.lit(session).alias("session"), "file_name", "line_no", "year",
                                      *[F.col(c).alias(f"old_{c}") for c in CODES],
                                      *[F.col(f"new_{c}").alias(c) for c in CODES]))
    load_dimensions(spark, sheets, f"{target}/dimensions")
    return changes[0].unionByName(changes[1])


def load_all_seasons(sheets: Sheets, target: str) -> None:
    """A full load of every season with a year into a season-partitioned table."""
    distinct_facts(sheets).where(F.col("year").isNotNull()) \
        .write.mode("append").partitionBy("year").parquet(target)


def append_qualifying_twice(spark: SparkSession, sheets: Sheets, target: str) -> DataFrame:
    """Append all coded qualifying facts two times; ids continue across loads."""
    rows = normalize_qualifying(sheets)
    for load in (1, 2):
        append_with_ids(spark, rows.withColumn("load", F.lit(load)), target, "file_name", "line_no")
    return spark.read.parquet(target)


def _season_tables(season: Season) -> dict[str, DataFrame]:
    """The rows of every stored season table, with the columns that the store declares."""
    rows = {"race_documents": season.documents, "season_constructors": season.constructors,
            "season_drivers": season.drivers, "season_tracks": season.tracks}
    return {name: conform(rows[name], schema) for name, schema in SEASON_TABLES.items()}


def build_season(spark: SparkSession, season: Season, target: str) -> DataFrame:
    """Write race documents, season constructors, drivers (last record each) and
    tracks (first meeting per circuit), each partitioned by year. Returns the stored documents.

    The whole store is replaced: a season that the feeds no longer hold is gone.
    """
    for name, rows in _season_tables(season).items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year") \
            .parquet(f"{target}/{name}")
    return StoredSeason(spark, target).documents


def build_one_season(spark: SparkSession, season: Season, target: str, year: int) -> DataFrame:
    """Rebuild one season in a new store or in one that :func:`build_season` wrote.

    Only records of that year are read, and each table's folder of that year is
    replaced as a whole, also by no rows; other seasons stay as they were. Returns
    the season's stored documents.
    """
    own = Season(season.feed_meetings.where(F.col("year") == year), season.feed_sessions,
                 season.feed_drivers.where(F.col("year") == year), season.position_samples)
    for name, rows in _season_tables(own).items():
        replace_partition(rows, f"{target}/{name}", "year", year)
    return StoredSeason(spark, target).documents.where(F.col("year") == year)


def store_season(spark: SparkSession, season: Season, target: str) -> StoredSeason:
    """Write every season table, the documents and the slot table flattened from
    the stored documents, and return the stored season for reports."""
    docs = build_season(spark, season, target)
    write_entries(spark, entries_from_documents(docs), f"{target}/entries")
    return StoredSeason(spark, target)


def write_entries(spark: SparkSession, entries: DataFrame, target: str) -> DataFrame:
    """Store the long table of slots partitioned by year and return it."""
    entries.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(target)
    return spark.read.schema(entries.schema).parquet(target)


def entries_from_sheets(spark: SparkSession, sheets: Sheets, target: str) -> DataFrame:
    """Load the sheets, then derive and store the slot table from the stored facts."""
    load_results(spark, sheets, f"{target}/facts")
    quali = read_facts(spark, f"{target}/facts/qualifying_results")
    race = read_facts(spark, f"{target}/facts/race_results")
    return write_entries(spark, entries_from_facts(quali, race), f"{target}/entries")
