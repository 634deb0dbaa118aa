"""Sheet loader: landed result-sheet rows + code maps -> coded facts and dimensions.

Sheet cells stay text until a rule reads them: positions keep ``NC``/``DQ``,
the starting grid is an integer only when the cell is one, and names turn
into codes through exact-text lookups against resolved maps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.points import POINTS_BY_POSITION, points_for
from pitwall.functions.text import (
    UNKNOWN,
    ascii_int,
    counting_position,
    is_signed_int,
    signed_int,
    year_from_file_name,
)
from pitwall.operators.codes import (
    dimension_pairs,
    lookup_code,
    rejected_map_lines,
    resolve_code_map,
)


@dataclass
class Sheets:
    """Landed sheet rows and the three code maps."""

    quali_rows: DataFrame
    race_rows: DataFrame
    team_map: DataFrame
    driver_map: DataFrame
    track_map: DataFrame

    @cached_property
    def resolved_teams(self) -> DataFrame:
        return resolve_code_map(self.team_map, "constructor_name")

    @cached_property
    def resolved_drivers(self) -> DataFrame:
        return resolve_code_map(self.driver_map, "driver_name")

    @cached_property
    def resolved_tracks(self) -> DataFrame:
        return resolve_code_map(self.track_map, "track_name")

    def maps(self) -> list[tuple[str, str, DataFrame, str]]:
        """(dimension, source table, map, name column) for each map."""
        return [
            ("constructors", "team_code_map", self.team_map, "constructor_name"),
            ("drivers", "driver_code_map", self.driver_map, "driver_name"),
            ("tracks", "track_code_map", self.track_map, "track_name"),
        ]


def _coded(rows: DataFrame, sheets: Sheets) -> DataFrame:
    out = lookup_code(rows, "track", sheets.resolved_tracks, "track_code")
    out = lookup_code(out, "driver", sheets.resolved_drivers, "driver_code")
    return lookup_code(out, "team", sheets.resolved_teams, "constructor_code")


def season_sheet_rows(sheets: Sheets) -> DataFrame:
    """Both sheets as one row set, tagged with sheet kind and season; cells as text."""
    quali = sheets.quali_rows.select(
        F.lit("qualifying").alias("sheet"), "file_name", "line_no", "track", "position", "driver", "team",
        F.lit(None).cast("string").alias("starting_grid"),
        F.lit(None).cast("string").alias("fastest_lap_time"))
    race = sheets.race_rows.select(
        F.lit("race").alias("sheet"), "file_name", "line_no", "track", "position", "driver", "team",
        "starting_grid", F.coalesce("fastest_lap", "fastest_lap_time").alias("fastest_lap_time"))
    both = quali.unionByName(race)
    return both.select("sheet", "file_name", "line_no", year_from_file_name("file_name").alias("year"),
                       "track", "position", "driver", "team", "starting_grid", "fastest_lap_time")


def year_from_file_names(sheets: Sheets) -> DataFrame:
    """Season year and row count of every sheet file name."""
    names = sheets.quali_rows.select("file_name").unionByName(sheets.race_rows.select("file_name"))
    return names.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")) \
        .select("file_name", year_from_file_name("file_name").alias("year"), "rows")


def resolve_code_maps(sheets: Sheets) -> DataFrame:
    """Per map and distinct name: the last-listed code and first/last line numbers."""
    parts = [resolve_code_map(m, col).select(F.lit(dim).alias("map"), "*")
             for dim, _, m, col in sheets.maps()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def code_lookup_or_unknown(sheets: Sheets) -> DataFrame:
    """Code and usage count of every distinct track, driver and team cell."""
    def cells(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(F.array(
            F.struct(F.lit("track").alias("kind"), F.col("track").alias("name")),
            F.struct(F.lit("driver").alias("kind"), F.col("driver").alias("name")),
            F.struct(F.lit("team").alias("kind"), F.col("team").alias("name")),
        )).alias("_c")).select("_c.kind", "_c.name")

    used = cells(sheets.quali_rows).unionByName(cells(sheets.race_rows)) \
        .where(F.col("name").isNotNull()) \
        .groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows"))
    resolved = sheets.resolved_tracks.select(F.lit("track").alias("kind"), "name", "code") \
        .unionByName(sheets.resolved_drivers.select(F.lit("driver").alias("kind"), "name", "code")) \
        .unionByName(sheets.resolved_teams.select(F.lit("team").alias("kind"), "name", "code"))
    joined = used.join(resolved, ["kind", "name"], "left")
    code = F.when(F.col("code").isNull() | (F.col("code") == ""), F.lit(UNKNOWN)).otherwise(F.col("code"))
    return joined.select("kind", "name", code.alias("code"), "rows")


def normalize_qualifying(sheets: Sheets) -> DataFrame:
    """One coded qualifying fact per sheet row, repeats included."""
    rows = sheets.quali_rows.withColumn("year", year_from_file_name("file_name"))
    return _coded(rows, sheets).select(
        "file_name", "line_no", "year", "track_code", "driver_code", "constructor_code", "position")


def normalize_race(sheets: Sheets) -> DataFrame:
    """One coded race fact per sheet row; the grid as an integer when it is one."""
    rows = sheets.race_rows.withColumn("year", year_from_file_name("file_name"))
    grid_valid = F.col("starting_grid").isNull() | is_signed_int("starting_grid")
    return _coded(rows, sheets).select(
        "file_name", "line_no", "year", "track_code", "driver_code", "constructor_code", "position",
        signed_int("starting_grid").alias("starting_grid"), grid_valid.alias("grid_valid"),
        "points")


def rejected_rows(sheets: Sheets) -> DataFrame:
    """Every input row a load refuses, with its rule; qualifying rows never are."""
    bad_grid = sheets.race_rows.where(F.col("starting_grid").isNotNull() & ~is_signed_int("starting_grid")) \
        .select(F.lit("race_sheet_rows").alias("source"), "file_name",
                F.col("line_no").cast("bigint").alias("line_no"),
                F.lit("starting_grid").alias("reason"), F.col("starting_grid").alias("value"))
    out = bad_grid
    for _, source, m, col in sheets.maps():
        out = out.unionByName(rejected_map_lines(m, col, source))
    return out


def loadable_facts(sheets: Sheets) -> tuple[DataFrame, DataFrame]:
    """(qualifying facts, race facts) that a load accepts, repeats included."""
    quali = normalize_qualifying(sheets).withColumn("starting_grid", F.lit(None).cast("int"))
    race = normalize_race(sheets).where("grid_valid").drop("grid_valid", "points")
    return quali, race


FACT_COLUMNS = ["year", "track_code", "driver_code", "constructor_code", "position", "starting_grid",
                "file_name", "line_no"]


def dimensions(sheets: Sheets) -> DataFrame:
    """``(dimension, id, name)`` rows from the three maps, before any stored rows."""
    parts = [dimension_pairs(resolve_code_map(m, col)).select(F.lit(dim).alias("dimension"), "id", "name")
             for dim, _, m, col in sheets.maps()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def code_map_conflicts(sheets: Sheets) -> DataFrame:
    """Codes shared by several names, and names listed under several codes."""
    parts = []
    for dim, _, m, col in sheets.maps():
        resolved = resolve_code_map(m, col)
        shared = resolved.where(F.col("code").isNotNull() & (F.col("code") != "")) \
            .groupBy(F.col("code").alias("value")) \
            .agg(F.array_sort(F.collect_set("name")).alias("members")) \
            .select(F.lit(dim).alias("map"), F.lit("shared_code").alias("kind"), "value", "members")
        rebound = m.where(F.col(col).isNotNull() & F.col("unique_code").isNotNull()) \
            .groupBy(F.col(col).alias("value")) \
            .agg(F.array_sort(F.collect_set("unique_code")).alias("members")) \
            .select(F.lit(dim).alias("map"), F.lit("rebound_name").alias("kind"), "value", "members")
        parts.extend([shared, rebound])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("n", F.size("members").cast("bigint"))
    return out.where(F.col("n") >= 2)


def duplicate_sheet_files(sheets: Sheets) -> DataFrame:
    """Sheet files with a line that landed more than once."""
    def per_file(rows: DataFrame, sheet: str) -> DataFrame:
        lines = rows.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_n"))
        return lines.groupBy("file_name").agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.max("_n").alias("landings"),
        ).select(F.lit(sheet).alias("sheet"), "*")

    both = per_file(sheets.quali_rows, "qualifying").unionByName(per_file(sheets.race_rows, "race"))
    return both.where(F.col("landings") > 1)


def sheet_race_coverage(sheets: Sheets) -> DataFrame:
    """Per sheet race (year, track): drivers in qualifying, in the race, in both,
    and in the race only."""
    def drivers(rows: DataFrame, flag: str) -> DataFrame:
        return rows.select(year_from_file_name("file_name").alias("year"), "track", "driver") \
            .where(F.col("year").isNotNull() & F.col("track").isNotNull()) \
            .withColumn("_q", F.lit(flag == "q")).withColumn("_r", F.lit(flag == "r"))

    both = drivers(sheets.quali_rows, "q").unionByName(drivers(sheets.race_rows, "r"))
    per_driver = both.groupBy("year", "track", "driver").agg(
        F.max(F.col("_q").cast("int")).alias("_q"), F.max(F.col("_r").cast("int")).alias("_r"))
    named = F.col("driver").isNotNull()
    return per_driver.groupBy("year", "track").agg(
        F.count_if(named & (F.col("_q") == 1)).alias("quali_drivers"),
        F.count_if(named & (F.col("_r") == 1)).alias("race_drivers"),
        F.count_if(named & (F.col("_q") == 1) & (F.col("_r") == 1)).alias("common"),
        F.count_if(named & (F.col("_q") == 0) & (F.col("_r") == 1)).alias("only_race"),
    )


def entries_from_facts(quali_facts: DataFrame, race_facts: DataFrame) -> DataFrame:
    """The long table of classified slots from sheet facts.

    A race is (year, track_code). Only classified places with a known track and
    driver form slots; per (race, session, driver) the smallest place wins, then
    the smallest known constructor code.
    """
    both = quali_facts.select(F.lit("qualifying").alias("session"), *FACT_COLUMNS) \
        .unionByName(race_facts.select(F.lit("race").alias("session"), *FACT_COLUMNS))
    place = counting_position("position")
    usable = both.where(place.isNotNull() & F.col("year").isNotNull()
                        & (F.col("track_code") != UNKNOWN) & (F.col("driver_code") != UNKNOWN))
    constructor = F.when(F.col("constructor_code") != UNKNOWN, F.col("constructor_code"))
    slots = usable.select("year", F.col("track_code").alias("race_id"), "session",
                          F.col("driver_code").alias("driver_id"),
                          place.alias("position"), constructor.alias("constructor_id"))
    best = slots.groupBy("year", "race_id", "session", "driver_id").agg(
        F.min(F.struct("position", F.col("constructor_id").isNull().alias("_none"), "constructor_id"))
        .alias("_b"))
    return best.select("year", "race_id", "session", "driver_id",
                       F.col("_b.constructor_id").alias("constructor_id"),
                       F.col("_b.position").alias("position"))


def sheet_driver_standings(entries: DataFrame, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Points and races per (year, driver code, constructor code) from sheet entries."""
    race = entries.where(F.col("session") == "race").withColumn("points", points_for("position", scale))
    return race.groupBy("year", "driver_id", "constructor_id").agg(
        F.sum("points").cast("bigint").alias("total_points"), F.count(F.lit(1)).alias("races"))


def grid_vs_finish(race_facts: DataFrame) -> DataFrame:
    """Places gained from grid to finish per (year, driver code)."""
    place = counting_position("position")
    rows = race_facts.where(F.col("year").isNotNull() & place.isNotNull() & F.col("starting_grid").isNotNull())
    gained = F.col("starting_grid").cast("bigint") - place
    return rows.groupBy("year", "driver_code").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(gained).cast("bigint").alias("places_gained"),
    ).withColumn("avg_places_gained", (F.col("places_gained") / F.col("races")).cast("double"))


def official_points_audit(race_rows_coded: DataFrame, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Official sheet points against table points per (year, driver code)."""
    rows = race_rows_coded.where(F.col("year").isNotNull())
    official = F.coalesce(ascii_int("points", "bigint"), F.lit(0).cast("bigint"))
    table = points_for(counting_position("position"), scale)
    return rows.groupBy("year", "driver_code").agg(
        F.sum(official).cast("bigint").alias("official_points"),
        F.sum(table).cast("bigint").alias("table_points"),
    ).withColumn("difference", F.col("official_points") - F.col("table_points"))


def retirement_counts(race_facts: DataFrame) -> DataFrame:
    """Starts, classified finishes, ``NC`` and ``DQ`` per (year, driver code)."""
    rows = race_facts.where(F.col("year").isNotNull())
    return rows.groupBy("year", "driver_code").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(counting_position("position").isNotNull()).alias("classified"),
        F.count_if(F.col("position") == "NC").alias("not_classified"),
        F.count_if(F.col("position") == "DQ").alias("disqualified"),
    )
