"""Quality checks and classifications over the timing feeds.

The position feed is the largest table and one session may hold a large share
of it. Every check here either aggregates with map-side partial aggregation,
or cuts the hot session into bounded blocks before any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.classification import (
    chosen_sessions_long,
    final_positions,
    kept_finals,
    pack_classifications,
    pick_sessions,
)
from pitwall.operators.ordering import running_max_before
from pitwall.session import stored


def pack_position_arrays(samples: DataFrame) -> DataFrame:
    """Per session with a known driver: car numbers packed by final place."""
    finals = final_positions(samples)
    packed = pack_classifications(finals, ["session_key"])
    sessions = finals.select("session_key").distinct()
    empty = F.array().cast("array<int>")
    return sessions.join(packed, "session_key", "left") \
        .select("session_key", F.coalesce("positions", empty).alias("positions"))


def meeting_positions(meetings: DataFrame, sessions: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples and distinct drivers of each meeting's chosen sessions.

    Samples are reduced per (session, driver) before meeting the chosen
    sessions, so the join sees one row per driver per session.
    """
    chosen = chosen_sessions_long(pick_sessions(meetings, sessions))
    per_driver = samples.groupBy("session_key", "driver_number").agg(F.count(F.lit(1)).alias("_n"))
    per_session = per_driver.groupBy("session_key").agg(
        F.sum("_n").cast("bigint").alias("samples"),
        F.count("driver_number").alias("drivers"))
    out = chosen.join(per_session, "session_key", "left")
    return out.select("meeting_key", "kind", "session_key",
                      F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
                      F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers"))


def dedupe_position_samples(samples: DataFrame) -> DataFrame:
    """One row per group of re-delivered copies: the first arrival and the count."""
    content = ["session_key", "meeting_key", "driver_number", "position", "date"]
    return samples.groupBy(*content).agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies")) \
        .select("seq", *content, "copies")


def late_samples(samples: DataFrame, block_rows: int = 1 << 20) -> DataFrame:
    """Samples measured before some earlier-arrived sample of their session."""
    rows = samples.select("seq", "session_key", "driver_number", "date")
    with_before = running_max_before(rows, "session_key", "seq", "date", "_latest_before", block_rows)
    late = with_before.where(F.col("_latest_before") > F.col("date"))
    lateness = F.unix_micros("_latest_before") - F.unix_micros("date")
    return late.select("seq", "session_key", "driver_number", "date", lateness.cast("bigint").alias("lateness_us"))


def position_clashes(samples: DataFrame) -> DataFrame:
    """Places claimed as final by several drivers, with the winner of the clash."""
    kept = kept_finals(final_positions(samples))
    claims = kept.groupBy("session_key", F.col("final").alias("position")).agg(
        F.max_by("driver_number", "first_seq").alias("winner"),
        F.collect_list("driver_number").alias("_all"),
        F.count(F.lit(1)).alias("claimants"),
    ).where(F.col("claimants") >= 2)
    return claims.select("session_key", "position", "winner",
                         F.array_sort(F.array_remove("_all", F.col("winner"))).alias("losers"), "claimants")


def classification_gaps(samples: DataFrame) -> DataFrame:
    """Length, filled places, gaps and unusable finals of each session."""
    finals = final_positions(samples)
    usable = F.col("final").isNotNull() & (F.col("final") >= 1)
    per_place = finals.groupBy("session_key", F.when(usable, F.col("final")).alias("_place")).agg(
        F.count_if(~usable | F.col("final").isNull()).alias("_dropped"))
    out = per_place.groupBy("session_key").agg(
        F.coalesce(F.max("_place"), F.lit(0)).cast("bigint").alias("length"),
        F.count("_place").alias("filled"),
        F.sum("_dropped").cast("bigint").alias("dropped"),
    )
    return out.select("session_key", "length", "filled", (F.col("length") - F.col("filled")).alias("gaps"),
                      "dropped")


def invalid_samples(samples: DataFrame) -> DataFrame:
    """Samples that cannot place a driver, with the first rule each breaks.

    Sizes of the fields are stored as a small table, so samples are judged where they are read.
    """
    field = samples.where(F.col("driver_number").isNotNull()) \
        .select("session_key", "driver_number").distinct() \
        .groupBy("session_key").agg(F.count(F.lit(1)).alias("_field"))
    rows = samples.select("seq", "session_key", "driver_number", "position") \
        .join(stored(field, "field-sizes"), "session_key", "left")
    reason = F.when(F.col("driver_number").isNull(), F.lit("null_driver")) \
        .when(F.col("position").isNull(), F.lit("null_position")) \
        .when(F.col("position") < 1, F.lit("non_positive")) \
        .when(F.col("position") > F.coalesce(F.col("_field"), F.lit(0)), F.lit("above_field"))
    return rows.select("seq", "session_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def driver_team_changes(feed_drivers: DataFrame) -> DataFrame:
    """Drivers whose records of one season name two or more teams."""
    rows = feed_drivers.where(F.col("driver_number").isNotNull())
    named = F.col("team_name").isNotNull() & (F.col("team_name") != "")
    teams = rows.where(named).groupBy("year", "driver_number", "team_name").agg(F.min("seq").alias("_first"))
    team_lists = teams.groupBy("year", "driver_number").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_first", "team_name"))),
                    lambda e: e["team_name"]).alias("teams"))
    summary = rows.groupBy("year", "driver_number").agg(
        F.max_by("team_name", "seq").alias("last_team"), F.count(F.lit(1)).alias("records"))
    return team_lists.where(F.size("teams") >= 2).join(summary, ["year", "driver_number"], "inner") \
        .select("year", "driver_number", "teams", "last_team", "records")


def position_feed_silences(samples: DataFrame, seconds: int = 60) -> DataFrame:
    """Every burst of samples of a session: first and last date, number of samples, and the silence before it.

    A silence is a gap of more than ``seconds``. Samples within one span of that length belong
    together whatever lies between them, so each span is first reduced to one row; only
    these rows, as many as the session's length allows, are put in order.
    """
    gap = seconds * 1_000_000
    at = F.unix_micros("date")
    spans = samples.groupBy("session_key", F.floor(at / F.lit(gap)).alias("span")) \
        .agg(F.min(at).alias("from"), F.max(at).alias("to"), F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy("session_key").orderBy("span")
    silence = F.col("from") - F.lag("to").over(in_time)
    bursts = spans.withColumn("silence", silence) \
        .withColumn("burst", F.count_if(F.col("silence") > gap).over(in_time)) \
        .groupBy("session_key", "burst").agg(F.min("from").alias("from"), F.max("to").alias("to"), F.sum("n").alias("samples"),
                                             F.min_by("silence", "span").alias("silence_us"))
    return bursts.select("session_key", F.timestamp_micros("from").alias("burst_start"),
                         F.timestamp_micros("to").alias("burst_end"), "samples", "silence_us")


def session_samples(samples: DataFrame, size: int = 100, seed: int = 1) -> DataFrame:
    """``size`` random rows of every session, or all of a smaller one, with the session's row count.

    Each row draws a ticket from ``seed`` and its ``seq``; the lowest tickets win, so a draw can be
    repeated and a smaller one is part of a larger. Counts by the tickets' leading zeros and
    next digit tell how low a ticket must be, so only the winners and about as many rows
    around the last of them are shuffled and put in order, not the whole session.
    """
    drawn = samples.withColumn("_ticket", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("seq").cast("string")), 256)) \
        .withColumn("_digits", F.left("_ticket", 65 - F.length(F.ltrim("_ticket", F.lit("0")))))
    counts = drawn.groupBy("session_key", "_digits").agg(F.count(F.lit(1)).alias("rows"))
    so_far = Window.partitionBy("session_key").orderBy("_digits")
    before = F.coalesce(F.sum("rows").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    limits = counts.withColumn("_before", before).groupBy("session_key") \
        .agg(F.max(F.when(F.col("_before") < size, F.col("_digits"))).alias("_limit"), F.sum("rows").alias("session_rows"))
    place = F.row_number().over(Window.partitionBy("session_key").orderBy("_ticket", "seq"))
    return drawn.join(stored(limits, "ticket-limits"), "session_key").where("_digits <= _limit") \
        .repartition("session_key").withColumn("_place", place) \
        .where(F.col("_place") <= size).select(*samples.columns, "session_rows")
