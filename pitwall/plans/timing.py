"""Lap and race times from the result sheets.

The loader keeps only codes and positions; these jobs read the time cells
that come with them. A sheet race is (year, track code), as for sheet
entries; repeated landings of a line count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.points import POINTS_BY_POSITION, points_for
from pitwall.functions.text import UNKNOWN, ascii_int, counting_position, is_signed_int, year_from_file_name
from pitwall.functions.times import finish_status, gap_seconds, lap_seconds, laps_down, race_seconds
from pitwall.operators.codes import lookup_code
from pitwall.plans.loader import Sheets


def _distinct_lines(rows: DataFrame) -> DataFrame:
    others = [c for c in rows.columns if c not in ("file_name", "line_no")]
    return rows.groupBy("file_name", "line_no").agg(*[F.any_value(c).alias(c) for c in others])


def _coded(rows: DataFrame, sheets: Sheets) -> DataFrame:
    out = rows.withColumn("year", year_from_file_name("file_name"))
    out = lookup_code(out, "track", sheets.resolved_tracks, "track_code")
    return lookup_code(out, "driver", sheets.resolved_drivers, "driver_code")


def _known_race(df: DataFrame) -> DataFrame:
    return df.where(F.col("year").isNotNull() & (F.col("track_code") != UNKNOWN))


def qualifying_session_times(sheets: Sheets) -> DataFrame:
    """Q1/Q2/Q3 in seconds per qualifying line, the best of them, and the gap to
    the best time of the race (pole)."""
    rows = _coded(_distinct_lines(sheets.quali_rows), sheets).select(
        "file_name", "line_no", "year", "track_code", "driver_code", "position",
        lap_seconds("q1").alias("q1_seconds"), lap_seconds("q2").alias("q2_seconds"),
        lap_seconds("q3").alias("q3_seconds"))
    rows = rows.withColumn("best_seconds", F.least("q1_seconds", "q2_seconds", "q3_seconds"))
    pole = _known_race(rows).groupBy("year", "track_code").agg(F.min("best_seconds").alias("_pole"))
    return rows.join(pole, ["year", "track_code"], "left").select(
        "year", "track_code", "driver_code", "position", "q1_seconds", "q2_seconds", "q3_seconds",
        "best_seconds", (F.col("best_seconds") - F.col("_pole")).alias("gap_to_pole_seconds"),
        "file_name", "line_no")


def race_time_gaps(sheets: Sheets) -> DataFrame:
    """Finish status, gap to the winner and laps down per race line; the race time
    of every car on the lead lap is the winner's time plus its gap."""
    valid = sheets.race_rows.where(F.col("starting_grid").isNull() | is_signed_int("starting_grid"))
    rows = _coded(_distinct_lines(valid), sheets).select(
        "file_name", "line_no", "year", "track_code", "driver_code", "position",
        finish_status("time_retired").alias("status"),
        race_seconds("time_retired").alias("_total"),
        gap_seconds("time_retired").alias("_gap"),
        laps_down("time_retired").alias("laps_down"))
    winners = _known_race(rows).where(F.col("_total").isNotNull()) \
        .groupBy("year", "track_code").agg(F.min("_total").alias("_winner_time"))
    gap = F.when(F.col("_total").isNotNull(), F.col("_total") - F.col("_winner_time")).otherwise(F.col("_gap"))
    return rows.join(winners, ["year", "track_code"], "left").select(
        "year", "track_code", "driver_code", "position", "status", gap.alias("gap_seconds"), "laps_down",
        F.coalesce(F.col("_total"), F.col("_winner_time") + F.col("_gap")).alias("race_seconds"),
        "file_name", "line_no")


def fastest_lap_holders(sheets: Sheets, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Lines credited with the fastest lap (either column pair), with the lap time
    and the points above the points table that the sheet awards."""
    valid = sheets.race_rows.where(F.col("starting_grid").isNull() | is_signed_int("starting_grid"))
    flagged = _distinct_lines(valid).where((F.col("plus_one_pt") == "Yes") | (F.col("set_fastest_lap") == "Yes"))
    rows = _coded(flagged, sheets)
    lap = F.coalesce("fastest_lap", "fastest_lap_time")
    official = F.coalesce(ascii_int("points", "bigint"), F.lit(0).cast("bigint"))
    table = points_for(counting_position("position"), scale)
    return rows.select(
        "year", "track_code", "driver_code", "position", lap.alias("lap_time"), lap_seconds(lap).alias("lap_seconds"),
        official.alias("official_points"), table.alias("table_points"),
        (official - table).alias("bonus_points"), "file_name", "line_no")


def qualifying_stage_counts(sheets: Sheets) -> DataFrame:
    """How far each driver got in the qualifying knockout, per season.

    A line reached Q2 (Q3) when its Q2 (Q3) cell holds anything, a time or a
    ``DNF``/``DNS``; repeated landings of a line count once; lines without a
    season are left out.
    """
    rows = _coded(_distinct_lines(sheets.quali_rows), sheets).where(F.col("year").isNotNull())
    return rows.groupBy("year", "driver_code").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("q2").isNotNull() | F.col("q3").isNotNull()).alias("reached_q2"),
        F.count_if(F.col("q3").isNotNull()).alias("reached_q3"),
        F.count_if(lap_seconds("q3").isNotNull()).alias("timed_q3"),
    )
