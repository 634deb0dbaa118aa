"""Season builder: timing feeds -> race documents and season dimensions.

Every season is built at once. The per-meeting loop of a client becomes joins
and aggregations over all meetings: sessions are picked per meeting, samples
reduce to one final per (session, driver) with partial aggregation, finals
meet their meeting, season and constructor through equi-joins on small
tables, and each classification packs into an array.

Races, constructors and car numbers are numbered per season, so every join
between season tables also matches ``year``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.classification import (
    chosen_sessions_long,
    final_positions,
    pack_classifications,
    pick_sessions,
    pick_sessions_by,
    resolve_clashes,
)
from pitwall.operators.ordering import latest_by, number_by_first
from pitwall.operators.slots import SLOT_SCHEMA, unnest_positions


DOCUMENT_SCHEMA = ("year int, race_id int, meeting_key string, circuit_key string, date string, "
                   "quali_positions string, race_positions string")

# Tables of a season store, each partitioned by year.
SEASON_TABLES = {
    "race_documents": DOCUMENT_SCHEMA,
    "season_constructors": "year int, constructor_id int, constructor_name string",
    "season_drivers": "year int, driver_id int, driver_name string, team_name string, country_code string",
    "season_tracks": "year int, track_id int, track_name string, circuit_key string, country_name string, location string",
}


def season_driver_records(feed_drivers: DataFrame) -> DataFrame:
    """Every drivers-feed record as a season driver row, flagged ``is_last`` when
    it is the highest-seq record of its (year, driver_number)."""
    w = Window.partitionBy("year", "driver_number")
    is_last = F.when(F.col("driver_number").isNull(), F.lit(True)) \
        .otherwise(F.col("seq") == F.max("seq").over(w))
    return feed_drivers.select(
        "seq", "year",
        F.col("driver_number").alias("driver_id"),
        F.col("full_name").alias("driver_name"),
        "team_name", "country_code",
        is_last.alias("is_last"),
    )


def season_drivers(feed_drivers: DataFrame) -> DataFrame:
    """The season driver table: the last record per (year, driver_number)."""
    last = latest_by(feed_drivers.where(F.col("driver_number").isNotNull()), ["year", "driver_number"], "seq",
                     ["full_name", "team_name", "country_code"])
    return last.select(
        "year",
        F.col("driver_number").alias("driver_id"),
        F.col("full_name").alias("driver_name"),
        "team_name",
        "country_code",
    )


def season_track_records(feed_meetings: DataFrame) -> DataFrame:
    """One track row per meetings-feed record, numbered per year by seq; ``kept``
    marks the lowest-seq record of each (year, circuit_key)."""
    numbered = number_by_first(feed_meetings, ["year"], "seq", "track_id")
    first_at_circuit = F.min("seq").over(Window.partitionBy("year", "circuit_key"))
    return numbered.select(
        "year", "track_id",
        F.col("circuit_short_name").alias("track_name"),
        "circuit_key", "country_name", "location",
        (F.col("seq") == first_at_circuit).alias("kept"),
    )


def season_tracks(feed_meetings: DataFrame) -> DataFrame:
    """The season track table: the first meeting record per (year, circuit_key)."""
    return season_track_records(feed_meetings).where("kept").drop("kept")


def season_constructors(feed_drivers: DataFrame) -> DataFrame:
    """Distinct non-empty team names per season, numbered 1.. by first appearance."""
    teams = feed_drivers.where(F.col("team_name").isNotNull() & (F.col("team_name") != "")) \
        .groupBy("year", "team_name").agg(F.min("seq").alias("first_seq"))
    numbered = number_by_first(teams, ["year"], "first_seq", "constructor_id")
    return numbered.select("year", "constructor_id", F.col("team_name").alias("constructor_name"))


def driver_constructor_ids(feed_drivers: DataFrame, constructors: DataFrame | None = None) -> DataFrame:
    """Per (year, driver_number): the team of the last record and its season
    constructor id (null when the name is null, empty or unknown)."""
    if constructors is None:
        constructors = season_constructors(feed_drivers)
    last = season_drivers(feed_drivers).select("year", F.col("driver_id").alias("driver_number"), "team_name")
    ids = constructors.select("year", F.col("constructor_name").alias("team_name"), "constructor_id")
    return last.join(ids, ["year", "team_name"], "left") \
        .select("year", "driver_number", "team_name", "constructor_id")


def season_meetings(feed_meetings: DataFrame) -> DataFrame:
    """One race per (year, meeting_key), numbered per season by lowest seq, with
    the circuit and start date of that lowest-seq record."""
    first = feed_meetings.groupBy("year", "meeting_key").agg(
        F.min_by(F.struct("circuit_key", "date_start"), "seq").alias("_r"),
        F.min("seq").alias("first_seq"))
    first = first.select("year", "meeting_key", "first_seq",
                         F.col("_r.circuit_key").alias("circuit_key"),
                         F.col("_r.date_start").alias("date"))
    return number_by_first(first, ["year"], "first_seq", "race_id")


def located_finals(feed_meetings: DataFrame, feed_sessions: DataFrame, feed_drivers: DataFrame,
                   position_samples: DataFrame | None, meetings: DataFrame | None = None,
                   finals: DataFrame | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Finals of the chosen sessions with their race and constructor:
    ``year, race_id, kind, driver_number, final, first_seq, constructor_id``.

    Finals are computed for every session first (a partial aggregate over the
    largest table, no shuffle of raw samples), then joined to the chosen
    sessions, which are small. Precomputed ``finals`` (``session_key,
    driver_number, final, first_seq``), such as a stream keeps, skip that step.
    """
    if meetings is None:
        meetings = season_meetings(feed_meetings)
    driver_ids = driver_constructor_ids(feed_drivers)
    if chosen is None:
        chosen = chosen_sessions_long(pick_sessions(feed_meetings, feed_sessions))
    chosen = chosen.where(F.col("session_key").isNotNull())
    if finals is None:
        finals = final_positions(position_samples)
    located = finals.join(chosen, "session_key", "inner") \
        .join(meetings.select("meeting_key", "year", "race_id"), "meeting_key", "inner")
    return located.join(driver_ids.select("year", "driver_number", "constructor_id"),
                        ["year", "driver_number"], "left") \
        .select("year", "race_id", "kind", "driver_number", "final", "first_seq", "constructor_id")


def classified_slots(feed_meetings: DataFrame, feed_sessions: DataFrame, feed_drivers: DataFrame,
                     position_samples: DataFrame | None, finals: DataFrame | None = None) -> DataFrame:
    """One row per held place: ``year, race_id, kind, place, driver_id, constructor_id``."""
    located = located_finals(feed_meetings, feed_sessions, feed_drivers, position_samples, finals=finals)
    placed = resolve_clashes(located, ["year", "race_id", "kind"], carry=["constructor_id"])
    return placed.select("year", "race_id", "kind", "place", F.col("element").alias("driver_id"),
                         "constructor_id")


def race_documents(feed_meetings: DataFrame, feed_sessions: DataFrame, feed_drivers: DataFrame,
                   position_samples: DataFrame | None, finals: DataFrame | None = None) -> DataFrame:
    """One document per (year, meeting): both classifications as compact JSON.

    Every meeting gets a document; a missing session or classification is
    ``[]``. An unresolved constructor id is omitted from its element. Clash
    resolution and packing of both sessions happen in one aggregation per race.
    """
    meetings = season_meetings(feed_meetings)
    located = located_finals(feed_meetings, feed_sessions, feed_drivers, position_samples,
                             meetings=meetings, finals=finals)
    packed = pack_classifications(located, ["year", "race_id"], kinds=["qualifying", "race"],
                                  carry=["constructor_id"])
    empty = F.array().cast(T.ArrayType(SLOT_SCHEMA))
    docs = meetings.join(packed, ["year", "race_id"], "left")
    return docs.select(
        "year", "race_id", "meeting_key", "circuit_key", "date",
        F.to_json(F.coalesce(F.col("qualifying"), empty)).alias("quali_positions"),
        F.to_json(F.coalesce(F.col("race"), empty)).alias("race_positions"),
    )


# Exact session names of a sprint weekend's extra sessions.
SPRINT_SESSIONS = {"sprint_qualifying": "Sprint Qualifying", "sprint": "Sprint"}


def sprint_classifications(feed_meetings: DataFrame, feed_sessions: DataFrame, feed_drivers: DataFrame,
                           position_samples: DataFrame) -> DataFrame:
    """Sprint-qualifying and sprint classifications of every sprint weekend.

    Sessions match by exact name (the meeting's lowest-seq session of each
    name); finals, clash rule, constructor ids and JSON layout are those of
    the race documents. Meetings without either session are left out.
    """
    meetings = season_meetings(feed_meetings)
    rules = {f"{kind}_key": F.col("session_name") == F.lit(name) for kind, name in SPRINT_SESSIONS.items()}
    picked = pick_sessions_by(feed_meetings, feed_sessions, rules)
    chosen = chosen_sessions_long(picked, {kind: f"{kind}_key" for kind in SPRINT_SESSIONS})
    located = located_finals(feed_meetings, feed_sessions, feed_drivers, position_samples,
                             meetings=meetings, chosen=chosen)
    packed = pack_classifications(located, ["year", "race_id"], kinds=list(SPRINT_SESSIONS),
                                  carry=["constructor_id"])
    empty = F.array().cast(T.ArrayType(SLOT_SCHEMA))
    weekends = picked.where(F.col("sprint_qualifying_key").isNotNull() | F.col("sprint_key").isNotNull())
    docs = meetings.join(weekends, "meeting_key", "inner").join(packed, ["year", "race_id"], "left")
    return docs.select(
        "year", "race_id", "meeting_key",
        F.col("sprint_qualifying_key").alias("sprint_quali_session_key"),
        F.col("sprint_key").alias("sprint_session_key"),
        F.to_json(F.coalesce(F.col("sprint_qualifying"), empty)).alias("sprint_quali_positions"),
        F.to_json(F.coalesce(F.col("sprint"), empty)).alias("sprint_positions"),
    )


def entries_from_documents(documents: DataFrame) -> DataFrame:
    """The long table of classified slots: one row per non-null array element."""
    keys = ["year", "race_id"]
    quali = unnest_positions(documents, "quali_positions", "qualifying", keys)
    race = unnest_positions(documents, "race_positions", "race", keys)
    return quali.unionByName(race)


@dataclass
class Season:
    """All season tables built from the four feeds, computed lazily.

    Precomputed ``finals`` take the place of those by order of arrival.
    """

    feed_meetings: DataFrame
    feed_sessions: DataFrame
    feed_drivers: DataFrame
    position_samples: DataFrame
    finals: DataFrame | None = None

    @cached_property
    def documents(self) -> DataFrame:
        return race_documents(self.feed_meetings, self.feed_sessions, self.feed_drivers, self.position_samples, self.finals)

    @cached_property
    def races(self) -> DataFrame:
        """``year, race_id, meeting_key, circuit_key, date`` of every race, classified or not."""
        return season_meetings(self.feed_meetings)

    @cached_property
    def entries(self) -> DataFrame:
        """The long table of held places, as the documents hold them but never packed as JSON."""
        slots = classified_slots(self.feed_meetings, self.feed_sessions, self.feed_drivers, self.position_samples, self.finals)
        return slots.select("year", "race_id", F.col("kind").alias("session"), F.col("driver_id").cast("int"),
                            F.col("constructor_id").cast("int"), F.col("place").cast("bigint").alias("position"))

    @cached_property
    def drivers(self) -> DataFrame:
        return season_drivers(self.feed_drivers)

    @cached_property
    def constructors(self) -> DataFrame:
        return season_constructors(self.feed_drivers)

    @cached_property
    def tracks(self) -> DataFrame:
        return season_tracks(self.feed_meetings)


@dataclass
class StoredSeason:
    """Season tables read back from a folder written by the season pipeline.

    Reports take it in place of :class:`Season`, so the position feed is
    reduced once and every report reads the stored long table, which is
    partitioned by ``year`` (a season filter prunes whole folders).
    """

    spark: object
    folder: str

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(SEASON_TABLES[name]) if name in SEASON_TABLES else self.spark.read
        return reader.parquet(f"{self.folder.rstrip('/')}/{name}")

    @cached_property
    def documents(self) -> DataFrame:
        return self._read("race_documents")

    @cached_property
    def races(self) -> DataFrame:
        return self.documents

    @cached_property
    def entries(self) -> DataFrame:
        return self._read("entries")

    @cached_property
    def drivers(self) -> DataFrame:
        return self._read("season_drivers")

    @cached_property
    def constructors(self) -> DataFrame:
        return self._read("season_constructors")

    @cached_property
    def tracks(self) -> DataFrame:
        return self._read("season_tracks")
