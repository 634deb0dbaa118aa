"""Where the official result sheets and the timing feeds tell different stories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import counting_position, year_from_file_name
from pitwall.operators.codes import lookup_code
from pitwall.plans.loader import Sheets
from pitwall.plans.season import Season


def _name(column: str) -> Column:
    """A name to compare by: lower case, no outer spaces, null when nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def sheet_finishes(race_rows: DataFrame) -> DataFrame:
    """``year, track, driver, sheet_position``: best classified place, null for retirements."""
    return race_rows.select(year_from_file_name("file_name").alias("year"), _name("track").alias("track"),
                            _name("driver").alias("driver"), counting_position("position").alias("place")) \
        .dropna(subset=["year", "track", "driver"]) \
        .groupBy("year", "track", "driver").agg(F.min("place").alias("sheet_position"))


def feed_finishes(season: Season) -> DataFrame:
    """``year, track, driver, feed_position`` of the first classified race at each track of a season."""
    race = season.entries.where(F.col("session") == "race").select("year", "race_id", "driver_id", "position")
    tracks = season.feed_meetings.groupBy("year", "meeting_key") \
        .agg(F.min_by("circuit_short_name", "seq").alias("circuit"))
    located = season.races.join(tracks, ["year", "meeting_key"]).select("year", "race_id", _name("circuit").alias("track"))
    classified = located.join(race.select("year", "race_id").distinct(), ["year", "race_id"])
    first = classified.where(F.col("track").isNotNull()).groupBy("year", "track").agg(F.min("race_id").alias("race_id"))
    names = season.drivers.select("year", "driver_id", _name("driver_name").alias("driver"))
    return race.join(first, ["year", "race_id"]).join(names, ["year", "driver_id"]).where(F.col("driver").isNotNull()) \
        .groupBy("year", "track", "driver").agg(F.min("position").alias("feed_position"))


def reconcile_sheets_with_feeds(race_rows: DataFrame, season: Season) -> DataFrame:
    """One row per season, track and driver known to either source, with both places and how they compare."""
    sheet = sheet_finishes(race_rows).withColumn("in_sheet", F.lit(True))
    feed = feed_finishes(season).withColumn("in_feed", F.lit(True))
    status = F.when(F.col("in_feed").isNull(), "sheet_only").when(F.col("in_sheet").isNull(), "feed_only") \
        .when(F.col("sheet_position") == F.col("feed_position"), "equal").otherwise("different")
    return sheet.join(feed, ["year", "track", "driver"], "full") \
        .select("year", "track", "driver", "sheet_position", "feed_position", status.alias("status"))


def sheet_results(sheets: Sheets) -> DataFrame:
    """``year, track, session, driver, team, position`` of every classified line of both sheets."""
    lines = [rows.select(year_from_file_name("file_name").alias("year"), _name("track").alias("track"),
                         F.lit(session).alias("session"), _name("driver").alias("driver"), "team",
                         counting_position("position").alias("position"))
             for session, rows in (("qualifying", sheets.quali_rows), ("race", sheets.race_rows))]
    return lines[0].unionByName(lines[1]).dropna(subset=["year", "track", "driver", "position"])


def feed_results(season: Season) -> DataFrame:
    """The same columns from the feeds: the first classified session of its kind at each track of a season."""
    tracks = season.feed_meetings.groupBy("year", "meeting_key").agg(F.min_by("circuit_short_name", "seq").alias("circuit"))
    located = season.races.join(tracks, ["year", "meeting_key"]).select("year", "race_id", _name("circuit").alias("track"))
    first = season.entries.select("year", "race_id", "session").distinct().join(located, ["year", "race_id"]) \
        .where(F.col("track").isNotNull()).groupBy("year", "track", "session").agg(F.min("race_id").alias("race_id"))
    drivers = season.drivers.select("year", "driver_id", _name("driver_name").alias("driver"), F.col("team_name").alias("team"))
    return season.entries.join(first, ["year", "race_id", "session"]).join(drivers, ["year", "driver_id"]) \
        .where(F.col("driver").isNotNull()).select("year", "track", "session", "driver", "team", "position")


def merge_result_sources(sheets: Sheets, season: Season) -> DataFrame:
    """Results of every session from the sheets, or from the feeds where the sheets have none.

    One row per driver, with the best place and the code of the team it was scored for.
    """
    event = ["year", "track", "session"]
    official = sheet_results(sheets)
    others = feed_results(season).join(official.select(*event).distinct(), event, "left_anti")
    both = official.withColumn("source", F.lit("sheets")).unionByName(others.withColumn("source", F.lit("feeds")))
    return lookup_code(both, "team", sheets.resolved_teams, "constructor_code").groupBy(*event, "driver", "source") \
        .agg(F.min(F.struct("position", "constructor_code")).alias("best")).select(*event, "driver", "best.*", "source")
