"""Championship reports over the season tables.

All reports read the long ``entries`` table (one row per classified slot)
and the season dimensions; none parses JSON. Dimension joins match ``year``
as well as the id, because races, constructors and car numbers are numbered
per season. Dimensions are small next to entries; the planner broadcasts them
when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.points import POINTS_BY_POSITION, points_for
from pitwall.operators.classification import final_positions
from pitwall.operators.ordering import rank_desc
from pitwall.operators.slots import align_sessions, pair_within
from pitwall.plans.season import Season

DEFAULT_TRACK = "Belmont"


def _race_entries(season: Season) -> DataFrame:
    return season.entries.where(F.col("session") == "race")


def _named(entries: DataFrame, season: Season, need_driver: bool = True) -> DataFrame:
    """Entries with the season driver name and the constructor name of the slot.

    Inner joins: slots whose driver has no season driver row, or whose
    constructor id is not a season constructor, drop out.
    """
    out = entries
    if need_driver:
        drivers = season.drivers.select("year", "driver_id", "driver_name")
        out = out.join(drivers, ["year", "driver_id"], "inner")
    cons = season.constructors.select("year", "constructor_id", "constructor_name")
    return out.join(cons, ["year", "constructor_id"], "inner")


def _with_track(entries: DataFrame, season: Season) -> DataFrame:
    """Attach the season track of each race via the document's circuit_key."""
    races = season.races.select("year", "race_id", "circuit_key")
    tracks = season.tracks.select("year", "circuit_key", "track_name", "country_name")
    return entries.join(races, ["year", "race_id"], "inner").join(tracks, ["year", "circuit_key"], "inner")


def list_constructors(season: Season) -> DataFrame:
    """Every season constructor, including ones no driver ended the season with."""
    return season.constructors.select("year", "constructor_id", "constructor_name")


def drivers_with_teams(season: Season) -> DataFrame:
    """Season drivers whose team name is exactly a constructor name of that season."""
    cons = season.constructors.select("year", F.col("constructor_name").alias("team_name"),
                                      F.col("constructor_name"))
    joined = season.drivers.join(cons, ["year", "team_name"], "inner")
    return joined.select("year", "driver_id", "driver_name", "team_name", "constructor_name") \
        .orderBy("constructor_name", "driver_name")


def list_tracks(season: Season) -> DataFrame:
    """Season tracks ordered by country (nulls last), then track name."""
    return season.tracks.select("year", "track_id", "track_name", "country_name", "location") \
        .orderBy(F.col("country_name").asc_nulls_last(), F.col("track_name").asc_nulls_last())


def race_calendar(season: Season) -> DataFrame:
    """Every race whose circuit has a season track, with empty classifications too."""
    tracks = season.tracks.select("year", "circuit_key", "track_name", "country_name")
    docs = season.races.select("year", "race_id", "circuit_key", "date")
    return docs.join(tracks, ["year", "circuit_key"], "inner") \
        .select("year", "race_id", "track_name", "country_name", "date") \
        .orderBy(F.col("date").asc_nulls_last())


def _gain_candidates(season: Season) -> DataFrame:
    """Aligned qualifying/race pairs with a season driver, a season constructor on
    the qualifying slot, and a season track."""
    pairs = align_sessions(season.entries).withColumnRenamed("quali_constructor_id", "constructor_id")
    named = _named(pairs, season)
    return _with_track(named, season).select(
        "year", "race_id", "driver_id", "track_name", "driver_name", "constructor_name",
        "quali_position", "race_position", "positions_gained")


def quali_vs_race(season: Season, track_name: str = DEFAULT_TRACK) -> DataFrame:
    """Qualifying against race positions of every driver at one named track."""
    return _gain_candidates(season).where(F.col("track_name") == F.lit(track_name)) \
        .orderBy("quali_position", "year", "race_id")


def top_position_gainers(season: Season, k: int = 10) -> DataFrame:
    """The k single-race rows with the most places gained; ties by year, race, driver."""
    order = [F.col("positions_gained").desc(), F.col("year").asc(), F.col("race_id").asc(),
             F.col("driver_id").asc()]
    top = _gain_candidates(season).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "driver_name", "constructor_name", "track_name",
                         "quali_position", "race_position", "positions_gained").orderBy("rank")


def podium_counts(season: Season, cutoff: int = 3) -> DataFrame:
    """Race finishes at or above the cut-off per driver name and constructor name."""
    podiums = _race_entries(season).where(F.col("position") <= cutoff)
    return _named(podiums, season).groupBy("driver_name", "constructor_name") \
        .agg(F.count(F.lit(1)).alias("podium_count")) \
        .orderBy(F.col("podium_count").desc(), "driver_name", "constructor_name")


def driver_standings(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Points per driver name and constructor name over all loaded races."""
    scored = _named(_race_entries(season), season).withColumn("points", points_for("position", scale))
    return scored.groupBy("driver_name", "constructor_name") \
        .agg(F.sum("points").cast("bigint").alias("total_points")) \
        .orderBy(F.col("total_points").desc(), "driver_name", "constructor_name")


def constructor_standings(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Points per constructor name, counting slots of drivers without a driver row."""
    scored = _named(_race_entries(season), season, need_driver=False) \
        .withColumn("points", points_for("position", scale))
    return scored.groupBy("constructor_name") \
        .agg(F.sum("points").cast("bigint").alias("total_points")) \
        .orderBy(F.col("total_points").desc(), "constructor_name")


def best_finish(season: Season) -> DataFrame:
    """Best race finish per driver and constructor name, with every track raced,
    best first (ties by track name)."""
    rows = _with_track(_named(_race_entries(season), season), season)
    tracks = F.transform(
        F.array_sort(F.collect_list(F.struct("position", "track_name"))), lambda e: e["track_name"])
    return rows.groupBy("driver_name", "constructor_name").agg(
        F.min("position").alias("best_finish"), tracks.alias("tracks")) \
        .orderBy("best_finish", "driver_name", "constructor_name")


def teammate_quali_h2h(season: Season) -> DataFrame:
    """Qualifying head-to-heads of drivers whose season team names match.

    Pairs form within (race, team name): at most the cars of one team.
    """
    quali = season.entries.where(F.col("session") == "qualifying") \
        .join(season.drivers.select("year", "driver_id", "driver_name", "team_name"),
              ["year", "driver_id"], "inner")
    pairs = pair_within(quali, ["year", "race_id", "team_name"])
    cons = season.constructors.select(F.col("year").alias("a_year"),
                                      F.col("constructor_id").alias("a_constructor_id"),
                                      F.col("constructor_name").alias("team"))
    labelled = pairs.join(cons, ["a_year", "a_constructor_id"], "inner")
    return labelled.groupBy("team", F.col("a_driver_name").alias("driver1"),
                            F.col("b_driver_name").alias("driver2")).agg(
        F.count_if(F.col("a_position") < F.col("b_position")).alias("driver1_ahead"),
        F.count_if(F.col("b_position") < F.col("a_position")).alias("driver2_ahead"),
    ).orderBy("team", "driver1", "driver2")


def align_quali_race(season: Season) -> DataFrame:
    """Each driver's qualifying and race positions within one race."""
    return align_sessions(season.entries).select(
        "year", "race_id", "driver_id", "quali_position", "race_position", "positions_gained")


def season_driver_standings(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Points, wins, podiums and races per (year, driver) with a shared-on-tie rank."""
    race = _race_entries(season).withColumn("points", points_for("position", scale))
    table = race.groupBy("year", "driver_id").agg(
        F.sum("points").cast("bigint").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.count(F.lit(1)).alias("races"),
    )
    return rank_desc(table, ["year"], "points", "rank") \
        .select("year", "driver_id", "points", "wins", "podiums", "races", "rank")


def season_constructor_standings(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Points and entries per (year, constructor_id) with a shared-on-tie rank."""
    race = _race_entries(season).where(F.col("constructor_id").isNotNull()) \
        .withColumn("points", points_for("position", scale))
    table = race.groupBy("year", "constructor_id").agg(
        F.sum("points").cast("bigint").alias("points"),
        F.count(F.lit(1)).alias("entries"),
    )
    return rank_desc(table, ["year"], "points", "rank").select("year", "constructor_id", "points", "entries", "rank")


def _running_standings(season: Season, entity: str, scale: tuple[int, ...]) -> DataFrame:
    """Running points and rank per (year, race_id, entity) from its first race on.

    Rounds are the season's races, numbered 1..N. Each entity gets a row for
    every round from its first race entry on, generated with ``sequence``
    rather than a join against the race list, so no task pairs entities with
    races of a whole season.
    """
    race = _race_entries(season).where(F.col(entity).isNotNull()) \
        .withColumn("points", points_for("position", scale))
    per_round = race.groupBy("year", "race_id", entity).agg(F.sum("points").alias("points"))
    rounds = season.races.groupBy("year").agg(F.max("race_id").alias("_last_round"))
    first = per_round.groupBy("year", entity).agg(F.min("race_id").alias("_first_round"))
    grid = first.join(rounds, "year", "inner").select(
        "year", entity, F.explode(F.sequence(F.col("_first_round"), F.col("_last_round"))).alias("race_id"))
    scored = grid.join(per_round, ["year", "race_id", entity], "left")
    running = Window.partitionBy("year", entity).orderBy("race_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = scored.withColumn(
        "cumulative_points", F.sum(F.coalesce(F.col("points"), F.lit(0))).over(running).cast("bigint"))
    ranked = rank_desc(cumulative, ["year", "race_id"], "cumulative_points", "rank")
    return ranked.select("year", "race_id", entity, "cumulative_points", "rank")


def standings_after_each_round(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Running points and rank of every driver after each round of a season."""
    return _running_standings(season, "driver_id", scale)


def title_decided(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """The round after which nobody could catch the championship leader, per season with a race entry.

    That is the first round whose leader is further ahead than wins in all rounds left would
    bring; the columns are null while the title stays open, as with equal points at the end.
    """
    standings = standings_after_each_round(season, scale)
    leads = standings.groupBy("year", "race_id").agg(
        F.count_if(F.col("rank") == 1).alias("leaders"),
        F.max_by("driver_id", "cumulative_points").alias("champion_id"),
        (F.max("cumulative_points")
         - F.coalesce(F.max(F.when(F.col("rank") > 1, F.col("cumulative_points"))), F.lit(0))).alias("lead"))
    rounds = season.races.groupBy("year").agg(F.max("race_id").alias("last_round"))
    left = (F.col("last_round") - F.col("race_id")).alias("rounds_left")
    decided = (F.col("leaders") == 1) & (F.col("lead") > max(scale) * left)
    first = F.min(F.when(decided, F.struct("race_id", "champion_id", left, "lead"))).alias("first")
    return leads.join(rounds, "year").groupBy("year").agg(first) \
        .select("year", "first.champion_id", "first.race_id", "first.rounds_left", "first.lead")


def constructor_standings_after_each_round(season: Season,
                                           scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Running points and rank of every constructor id after each round; slots
    without a constructor id count for nobody."""
    return _running_standings(season, "constructor_id", scale)


def teammate_race_h2h(season: Season) -> DataFrame:
    """Race head-to-heads of drivers sharing a constructor id in a race."""
    race = _race_entries(season).where(F.col("constructor_id").isNotNull()) \
        .select("year", "race_id", "constructor_id", "driver_id", "position")
    pairs = pair_within(race, ["year", "race_id", "constructor_id"])
    return pairs.groupBy(
        F.col("a_year").alias("year"), F.col("a_constructor_id").alias("constructor_id"),
        F.col("a_driver_id").alias("driver1_id"), F.col("b_driver_id").alias("driver2_id"),
    ).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a_position") < F.col("b_position")).alias("driver1_ahead"),
        F.count_if(F.col("b_position") < F.col("a_position")).alias("driver2_ahead"),
    )


def driver_season_summary(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Races, qualifyings, best and mean finish, mean qualifying place and points."""
    is_race = F.col("session") == "race"
    is_quali = F.col("session") == "qualifying"
    race_pos = F.when(is_race, F.col("position"))
    return season.entries.groupBy("year", "driver_id").agg(
        F.count_if(is_race).alias("races"),
        F.count_if(is_quali).alias("qualis"),
        F.min(race_pos).alias("best_finish"),
        F.avg(race_pos).alias("avg_finish"),
        F.avg(F.when(is_quali, F.col("position"))).alias("avg_quali"),
        F.sum(F.when(is_race, points_for("position", scale)).otherwise(F.lit(0))).cast("bigint").alias("points"),
    )


def positions_gained_by_driver(season: Season) -> DataFrame:
    """Total, mean, best and worst places gained per (year, driver)."""
    pairs = align_sessions(season.entries)
    return pairs.groupBy("year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("positions_gained").cast("bigint").alias("total_gained"),
        F.avg("positions_gained").alias("avg_gained"),
        F.max("positions_gained").alias("best_gain"),
        F.min("positions_gained").alias("worst_gain"),
    )


def track_position_change(season: Season) -> DataFrame:
    """How much the order changes from qualifying to race per circuit.

    Two-level aggregation: per race first, then per circuit, so no distinct
    aggregate and no task holds more than one circuit's race summaries.
    """
    pairs = align_sessions(season.entries) \
        .join(season.races.select("year", "race_id", "circuit_key"), ["year", "race_id"], "inner")
    per_race = pairs.groupBy("circuit_key", "year", "race_id").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.sum(F.abs("positions_gained")).alias("_abs"),
        F.count_if(F.col("positions_gained") > 0).alias("_gained"),
    )
    return per_race.groupBy("circuit_key").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("_pairs").cast("bigint").alias("pairs"),
        (F.sum("_abs") / F.sum("_pairs")).cast("double").alias("avg_abs_change"),
        (F.sum("_gained") / F.sum("_pairs")).cast("double").alias("share_gained"),
    )


def scoring_streaks(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Each driver's longest run of own races with points, the earliest of equally long ones.

    A run goes on over the end of a season and over races without the driver.
    """
    career = Window.partitionBy("driver_id").orderBy("year", "race_id")
    race = F.struct("year", "race_id")
    runs = _race_entries(season).withColumn("points", points_for("position", scale)) \
        .withColumn("pointless", F.count_if(F.col("points") == 0).over(career)).where("points > 0") \
        .groupBy("driver_id", "pointless").agg(F.count(F.lit(1)).alias("races"), F.min(race).alias("first"), F.max(race).alias("last"))
    best = runs.groupBy("driver_id").agg(
        F.min(F.struct((-F.col("races")).alias("rank"), "first", "last", "races")).alias("run"))
    return best.select("driver_id", "run.races", F.col("run.first.year").alias("first_year"),
                       F.col("run.first.race_id").alias("first_race_id"), F.col("run.last.year").alias("last_year"),
                       F.col("run.last.race_id").alias("last_race_id"))


def points_with_subtotals(season: Season, scale: tuple[int, ...] = POINTS_BY_POSITION) -> DataFrame:
    """Points and races per driver, constructor and season, and over everything, in one pass.

    ``level`` tells a subtotal from a driver whose constructor is unknown: both have a null there.
    """
    scored = _race_entries(season).withColumn("points", points_for("position", scale))
    year, constructor, driver = F.col("year"), F.col("constructor_id"), F.col("driver_id")
    totals = scored.groupingSets([[year, constructor, driver], [year, constructor], [year], []], year, constructor, driver) \
        .agg(F.grouping_id().alias("left_out"), F.sum("points").alias("points"),
             F.count_distinct(F.struct(F.col("year"), F.col("race_id"))).alias("races"))
    # One bit for each column that a level leaves out.
    level = F.when(F.col("left_out") == 0, "driver").when(F.col("left_out") == 1, "constructor") \
        .when(F.col("left_out") == 3, "season").otherwise("all")
    return totals.select(level.alias("level"), "year", "constructor_id", "driver_id", "points", "races")


def late_data_effect(season: Season) -> DataFrame:
    """Championship points and ranks as they stand, and as they would be by time of measurement.

    Classifications take each driver's last sample to arrive. If it was delayed, another one
    may have been measured later.
    """
    by_time = replace(season, finals=final_positions(season.position_samples, F.struct("date", "seq")))
    standing, measured = (season_driver_standings(s).select("year", "driver_id", "points", "rank") for s in (season, by_time))
    return standing.join(measured.withColumnsRenamed({"points": "measured_points", "rank": "measured_rank"}),
                         ["year", "driver_id"], "full")
