"""Small hand-built cases with answers worked out by hand.

All names, teams and tracks below are made up for the tests.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import year_from_file_name
from pitwall.operators.classification import final_positions, pick_sessions
from pitwall.operators.codes import lookup_code, resolve_code_map
from pitwall.plans import feeds, loader, progress, reports
from pitwall.plans.feeds import pack_position_arrays
from pitwall.plans.loader import Sheets, normalize_race
from pitwall.plans.pipelines import load_dimensions
from pitwall.plans.season import (
    driver_constructor_ids,
    entries_from_documents,
    race_documents,
    season_constructors,
)
from pitwall.sinks.tables import append_with_ids, insert_new_keys

YEAR = 2030


def _slots(text: str) -> str:
    """'10/1 20/- null' -> compact JSON slots; '-' is an absent constructor id."""
    out = []
    for tok in text.split():
        if tok == "null":
            out.append(None)
            continue
        d, c = tok.split("/")
        slot = {"driver_id": int(d)}
        if c != "-":
            slot["constructor_id"] = int(c)
        out.append(slot)
    return json.dumps(out, separators=(",", ":"))


@dataclass
class FixedSeason:
    documents: DataFrame
    drivers: DataFrame
    constructors: DataFrame
    tracks: DataFrame

    @property
    def races(self) -> DataFrame:
        return self.documents

    @property
    def entries(self) -> DataFrame:
        return entries_from_documents(self.documents)


def _season(spark) -> FixedSeason:
    constructors = spark.createDataFrame(
        [(YEAR, 1, "Amber"), (YEAR, 2, "Blue"), (YEAR, 3, "Coral")],
        "year int, constructor_id int, constructor_name string")
    drivers = spark.createDataFrame(
        [(YEAR, 10, "Ada", "Amber", "X"), (YEAR, 11, "Ben", "Amber", "X"), (YEAR, 20, "Cy", "Blue", "X"),
         (YEAR, 21, "Di", "Blue", "X"), (YEAR, 30, "Eli", None, "X")],
        "year int, driver_id int, driver_name string, team_name string, country_code string")
    tracks = spark.createDataFrame(
        [(YEAR, 1, "Harbour", "100", "Northland", "H"), (YEAR, 2, "Ridge", "200", "Eastland", "R"),
         (YEAR, 3, "Dune", "300", None, "D")],
        "year int, track_id int, track_name string, circuit_key string, country_name string, location string")
    documents = spark.createDataFrame([
        (YEAR, 1, "m1", "100", "2030-03-01", _slots("10/1 20/2 11/1 21/2 30/-"), _slots("20/2 10/1 null 21/2 30/-")),
        (YEAR, 2, "m2", "200", "2030-03-08", _slots("11/1 10/1 20/2 21/2"), _slots("21/2 11/1 99/1 10/1 20/2")),
        (YEAR, 3, "m3", "300", "2030-02-20", "[]", "[]"),
    ], "year int, race_id int, meeting_key string, circuit_key string, date string, "
       "quali_positions string, race_positions string")
    return FixedSeason(documents, drivers, constructors, tracks)


def _ordered(df: DataFrame, *cols: str) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_reports_on_a_small_season(spark):
    s = _season(spark)
    assert sorted(_ordered(reports.list_constructors(s), "constructor_name")) == [("Amber",), ("Blue",), ("Coral",)]
    assert _ordered(reports.drivers_with_teams(s), "driver_name") == [("Ada",), ("Ben",), ("Cy",), ("Di",)]
    assert _ordered(reports.list_tracks(s), "track_name") == [("Ridge",), ("Harbour",), ("Dune",)]
    assert _ordered(reports.race_calendar(s), "race_id") == [(3,), (1,), (2,)]
    assert _ordered(reports.quali_vs_race(s, "Harbour"), "driver_name", "quali_position", "race_position",
                    "positions_gained") == [("Ada", 1, 2, -1), ("Cy", 2, 1, 1), ("Di", 4, 4, 0)]
    assert _ordered(reports.top_position_gainers(s), "rank", "driver_name", "track_name", "positions_gained") == [
        (1, "Di", "Ridge", 3), (2, "Cy", "Harbour", 1), (3, "Di", "Harbour", 0), (4, "Ada", "Harbour", -1),
        (5, "Ben", "Ridge", -1), (6, "Ada", "Ridge", -2), (7, "Cy", "Ridge", -2)]
    assert sorted(_ordered(reports.podium_counts(s), "driver_name", "podium_count")) == [
        ("Ada", 1), ("Ben", 1), ("Cy", 1), ("Di", 1)]
    assert _ordered(reports.driver_standings(s), "driver_name", "total_points") == [
        ("Di", 37), ("Cy", 35), ("Ada", 30), ("Ben", 18)]
    assert _ordered(reports.constructor_standings(s), "constructor_name", "total_points") == [
        ("Blue", 72), ("Amber", 63)]
    assert _ordered(reports.best_finish(s), "driver_name", "best_finish", "tracks") == [
        ("Cy", 1, ["Harbour", "Ridge"]), ("Di", 1, ["Ridge", "Harbour"]), ("Ada", 2, ["Harbour", "Ridge"]),
        ("Ben", 2, ["Ridge"])]
    assert _ordered(reports.teammate_quali_h2h(s), "team", "driver1", "driver2", "driver1_ahead",
                    "driver2_ahead") == [("Amber", "Ada", "Ben", 1, 1), ("Blue", "Cy", "Di", 2, 0)]


def test_standings_after_each_round_counts_missed_and_empty_rounds(spark):
    s = _season(spark)
    rows = {(r.race_id, r.driver_id): (r.cumulative_points, r.rank)
            for r in reports.standings_after_each_round(s).collect()}
    # Race 3 has no classification but is still a round; race 1 is Cy's first.
    assert rows[(1, 20)] == (25, 1)
    assert rows[(3, 20)] == (35, 2)
    assert rows[(3, 21)] == (37, 1)
    assert (1, 11) not in rows and rows[(2, 11)] == (18, 4)


def _samples(spark, pairs: list[tuple[int | None, int | None]], session: str = "s1") -> DataFrame:
    rows = [(i, session, "m1", d, p) for i, (d, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, "seq bigint, session_key string, meeting_key string, driver_number int, "
                                       "position int").withColumn("date", F.current_timestamp())


def test_final_positions_follow_arrival_order(spark):
    samples = _samples(spark, [(10, 1), (20, 2), (11, 3), (20, 4), (10, 4), (11, 1), (21, 0), (None, 3)])
    finals = {r.driver_number: r.final for r in final_positions(samples).collect()}
    assert finals == {10: 4, 20: 4, 11: 1, 21: 0}


def test_packing_leaves_gaps_and_resolves_clashes(spark):
    samples = _samples(spark, [(10, 1), (20, 2), (11, 3), (20, 4), (10, 4), (11, 1), (21, 0)])
    packed = pack_position_arrays(samples).collect()
    # 20 first appeared after 10, so 20 keeps place 4; 21's final 0 is dropped.
    assert [tuple(r.positions) for r in packed] == [(11, None, None, 20)]


def test_packing_a_session_without_usable_finals_gives_an_empty_array(spark):
    samples = _samples(spark, [(10, None), (11, 0)])
    assert [list(r.positions) for r in pack_position_arrays(samples).collect()] == [[]]


def test_session_picking_uses_substrings_and_arrival_order(spark):
    meetings = spark.createDataFrame([("m1",), ("m2",)], "meeting_key string")
    names = ["Practice 1", "Sprint Qualifying", "Sprint", "Qualifying", "Race"]
    sessions = spark.createDataFrame([(i, "m1", f"k{i}", n) for i, n in enumerate(names)],
                                     "seq bigint, meeting_key string, session_key string, session_name string")
    picked = {r.meeting_key: (r.quali_session_key, r.race_session_key)
              for r in pick_sessions(meetings, sessions).collect()}
    assert picked == {"m1": ("k1", "k4"), "m2": (None, None)}


def test_constructors_number_distinct_non_empty_teams(spark):
    drivers = spark.createDataFrame(
        [(0, YEAR, 1, "A", "Blue", None), (1, YEAR, 2, "B", None, None), (2, YEAR, 3, "C", "Amber", None),
         (3, YEAR, 4, "D", "", None), (4, YEAR, 5, "E", "Blue", None)],
        "seq bigint, year int, driver_number int, full_name string, team_name string, country_code string")
    got = sorted(_ordered(season_constructors(drivers), "constructor_id", "constructor_name"))
    assert got == [(1, "Blue"), (2, "Amber")]


def test_last_record_decides_the_constructor_for_the_season(spark):
    drivers = spark.createDataFrame(
        [(0, YEAR, 10, "A", "Blue", None), (1, YEAR, 11, "B", "Amber", None), (2, YEAR, 10, "A", "Amber", None)],
        "seq bigint, year int, driver_number int, full_name string, team_name string, country_code string")
    ids = {r.driver_number: (r.team_name, r.constructor_id) for r in driver_constructor_ids(drivers).collect()}
    assert ids == {10: ("Amber", 2), 11: ("Amber", 2)}


def test_meeting_without_sessions_gets_empty_documents(spark):
    meetings = spark.createDataFrame([(0, YEAR, "m9", "900", "Nowhere", None, "N", "2030-05-01")],
                                     "seq bigint, year int, meeting_key string, circuit_key string, "
                                     "circuit_short_name string, country_name string, location string, "
                                     "date_start string")
    sessions = spark.createDataFrame([], "seq bigint, meeting_key string, session_key string, session_name string")
    drivers = spark.createDataFrame([], "seq bigint, year int, driver_number int, full_name string, "
                                        "team_name string, country_code string")
    samples = _samples(spark, [(1, 1)], session="other")
    docs = race_documents(meetings, sessions, drivers, samples).collect()
    assert [(d.race_id, d.quali_positions, d.race_positions) for d in docs] == [(1, "[]", "[]")]


def _team_map(spark) -> DataFrame:
    return spark.createDataFrame(
        [(2, "AMB", "Amber Works"), (3, "AMB", "Amber"), (4, "OLD", "Blue"), (5, "BLU", "Blue"), (6, "", "Coral")],
        "line_no bigint, unique_code string, constructor_name string")


def test_code_lookup_is_exact_and_defaults_to_unknown(spark):
    rows = spark.createDataFrame([(n,) for n in ["Amber", "Blue", "amber", "Coral", "Dusk", None]], "team string")
    coded = lookup_code(rows, "team", resolve_code_map(_team_map(spark), "constructor_name"), "code")
    assert coded.count() == 6
    assert {r.team: r.code for r in coded.collect()} == {
        "Amber": "AMB", "Blue": "BLU", "amber": "UNKNOWN", "Coral": "UNKNOWN", "Dusk": "UNKNOWN", None: "UNKNOWN"}


def _sheets_with(spark, team_map: DataFrame, race_rows: DataFrame | None = None) -> Sheets:
    empty_map = spark.createDataFrame([], "line_no bigint, unique_code string, driver_name string")
    empty_tracks = spark.createDataFrame([], "line_no bigint, unique_code string, track_name string")
    quali = spark.createDataFrame([], "file_name string, line_no int, track string, position string, car_no string, "
                                      "driver string, team string, q1 string, q2 string, q3 string, laps string")
    if race_rows is None:
        race_rows = spark.createDataFrame([], "file_name string, line_no int, track string, position string, "
                                              "car_no string, driver string, team string, starting_grid string, "
                                              "laps string, time_retired string, points string, plus_one_pt string, "
                                              "fastest_lap string, set_fastest_lap string, fastest_lap_time string")
    return Sheets(quali, race_rows, team_map, empty_map, empty_tracks)


def test_dimensions_keep_first_name_per_code_and_stored_rows(spark, scratch):
    stored = load_dimensions(spark, _sheets_with(spark, _team_map(spark)), scratch)
    got = sorted(_ordered(stored.where("dimension = 'constructors'"), "id", "name"))
    assert got == [("AMB", "Amber Works"), ("BLU", "Blue")]
    rejected = spark.read.parquet(f"{scratch}/rejected_map_lines").collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(6, "null_key")]
    later = spark.createDataFrame([(2, "AMB", "Amber GP"), (3, "DSK", "Dusk")],
                                  "line_no bigint, unique_code string, constructor_name string")
    again = load_dimensions(spark, _sheets_with(spark, later), scratch)
    got = sorted(_ordered(again.where("dimension = 'constructors'"), "id", "name"))
    assert got == [("AMB", "Amber Works"), ("BLU", "Blue"), ("DSK", "Dusk")]
    twice = load_dimensions(spark, _sheets_with(spark, later), scratch)
    assert twice.count() == again.count()


def test_insert_new_keys_keeps_first_row_of_a_batch(spark, scratch):
    rows = spark.createDataFrame([("a", "first", 1), ("a", "second", 2), ("b", "only", 3)],
                                 "k string, v string, o int")
    insert_new_keys(spark, rows, scratch, ["k"], order="o")
    assert sorted(_ordered(spark.read.parquet(scratch), "k", "v")) == [("a", "first"), ("b", "only")]


def test_race_positions_stay_text_and_bad_grids_are_flagged(spark):
    race = spark.createDataFrame(
        [("Formula1_2030season_race.csv", i + 2, "T", pos, "1", "D", "Amber", grid, "1", "", "0", None, None, None,
          None) for i, (pos, grid) in enumerate([("1", "3"), ("NC", "PL"), ("DQ", None), ("2", "+4")])],
        "file_name string, line_no int, track string, position string, car_no string, driver string, team string, "
        "starting_grid string, laps string, time_retired string, points string, plus_one_pt string, "
        "fastest_lap string, set_fastest_lap string, fastest_lap_time string")
    coded = normalize_race(_sheets_with(spark, _team_map(spark), race)).orderBy("line_no").collect()
    assert [(r.position, r.starting_grid, r.grid_valid) for r in coded] == [
        ("1", 3, True), ("NC", None, False), ("DQ", None, True), ("2", 4, True)]
    assert {r.year for r in coded} == {2030}


def test_year_from_file_name(spark):
    names = ["Formula1_2030Season_x.csv", "formula1_2030.csv", "F1_2030.csv", "a_Formula1_2031_Formula1_2032",
             "Formula1_20x1", None]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    assert [r.y for r in df.select(year_from_file_name("f").alias("y")).collect()] == [
        2030, None, None, 2031, None, None]


def test_appended_ids_continue_across_loads(spark, scratch):
    rows = spark.createDataFrame([("b.csv", 2, "x"), ("a.csv", 3, "y"), ("a.csv", 2, "z")],
                                 "file_name string, line_no int, v string")
    append_with_ids(spark, rows, scratch, "file_name", "line_no")
    append_with_ids(spark, rows, scratch, "file_name", "line_no")
    got = sorted(_ordered(spark.read.parquet(scratch), "id", "file_name", "line_no"))
    assert got == [(1, "a.csv", 2), (2, "a.csv", 3), (3, "b.csv", 2), (4, "a.csv", 2), (5, "a.csv", 3),
                   (6, "b.csv", 2)]


def test_empty_load_stores_nothing_and_uses_no_ids(spark, scratch):
    empty = spark.createDataFrame([], "file_name string, line_no int, v string")
    append_with_ids(spark, empty, scratch, "file_name", "line_no")
    one = spark.createDataFrame([("a.csv", 2, "x")], "file_name string, line_no int, v string")
    append_with_ids(spark, one, scratch, "file_name", "line_no")
    assert _ordered(spark.read.parquet(scratch), "id") == [(1,)]


def test_time_cells_parse_or_give_null(spark):
    from pitwall.functions.times import finish_status, gap_seconds, lap_seconds, laps_down, race_seconds
    cells = ["1:18.512", "01:18.5", "DNF", "", "1:18.512\n", "x1:18.5", "1:21:07.250", "+13.548", "+1 lap",
             "+3 laps", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(lap_seconds("c").alias("lap"), race_seconds("c").alias("total"), gap_seconds("c").alias("gap"),
                    laps_down("c").alias("laps"), finish_status("c").alias("status")).collect()
    assert [r.lap for r in got] == [78.512, 78.5, None, None, None, None, None, None, None, None, None]
    assert got[6].total == 4867.25 and got[7].gap == 13.548 and (got[8].laps, got[9].laps) == (1, 3)
    assert [r.status for r in got] == [None if c is None else s for c, s in zip(cells, [
        "1:18.512", "01:18.5", "DNF", "", "1:18.512\n", "x1:18.5", "winner", "gap", "lapped", "lapped", None])]


def test_unique_ids_stay_unique_across_loads(spark, scratch):
    from pitwall.sinks.tables import append_with_unique_ids
    rows = spark.createDataFrame([(f"f{i % 3}.csv", i) for i in range(50)], "file_name string, line_no int") \
        .repartition(4)
    append_with_unique_ids(spark, rows, scratch)
    append_with_unique_ids(spark, rows, scratch)
    stored = spark.read.parquet(scratch)
    assert stored.count() == 100
    assert stored.select("id").distinct().count() == 100
    assert stored.agg(F.min("id")).head()[0] >= 1


def test_title_is_decided_when_the_lead_exceeds_what_is_left(spark):
    s = _season(spark)
    # Di leads by 2 after race 2 with one round left; the empty last round settles it.
    assert _ordered(reports.title_decided(s), "year", "champion_id", "race_id", "rounds_left", "lead") == [
        (YEAR, 21, 3, 0, 2)]
    tied = s.documents.where("race_id = 1").withColumn("race_positions", F.lit(_slots("null null null null null null "
                                                                                     "null null null null 10/1 20/2")))
    level = FixedSeason(tied, s.drivers, s.constructors, s.tracks)
    assert _ordered(reports.title_decided(level), "champion_id", "race_id", "rounds_left", "lead") == [(None,) * 4]


def test_lap_positions_take_the_latest_sample_before_the_lap_ends(spark):
    laps = spark.createDataFrame([
        (1, "s", 7, 1, "2030-01-01 10:00:00"), (2, "s", 7, 2, "2030-01-01 10:02:00"),
        (3, "s", 7, 3, "2030-01-01 10:02:00"), (4, "s", 7, 4, "2030-01-01 10:30:00"),
        (5, "s", 7, 5, "2030-01-01 10:40:00"), (6, "s", 7, 5, None), (7, "s", 8, 1, "2030-01-01 10:00:00"),
    ], "seq bigint, session_key string, driver_number int, lap_number int, t string") \
        .withColumn("date_start", F.to_timestamp("t"))
    samples = spark.createDataFrame([
        (1, "s", 7, 5, "2030-01-01 09:00:00"), (2, "s", 7, 4, "2030-01-01 10:02:00"),
        (3, "s", 7, 0, "2030-01-01 10:03:00"), (4, "s", 7, 2, "2030-01-01 10:31:00"),
        (5, "s", 7, 3, "2030-01-01 10:31:00"), (6, "x", 8, 1, "2030-01-01 10:01:00"),
    ], "seq bigint, session_key string, driver_number int, position int, t string") \
        .withColumn("date", F.to_timestamp("t"))
    out = progress.lap_positions(laps, samples).orderBy("driver_number", "lap_number")
    # Laps 2 and 3 start together and end at 10:30; a sample at a lap's very end does not count for it.
    assert _ordered(out, "driver_number", "lap_number", "position", "places_gained") == [
        (7, 1, 5, None), (7, 2, 4, 1), (7, 3, 4, 0), (7, 4, 3, 1), (8, 1, None, None)]


def test_weekend_sessions_follow_their_start_times(spark):
    sessions = spark.createDataFrame([(1, "m", "a", "Race"), (2, "m", "b", "Practice"), (3, "m", "c", "Sprint")],
                                     "seq bigint, meeting_key string, session_key string, session_name string")
    times = spark.createDataFrame([(1, "a", "2030-01-03"), (2, "b", "2030-01-09"), (3, "b", "2030-01-01")],
                                  "seq bigint, session_key string, t string") \
        .withColumn("date_start", F.to_timestamp("t"))
    samples = spark.createDataFrame([(1, "a", 7, 2), (2, "b", 7, 6), (3, "c", 7, 1), (4, "a", 9, 3), (5, "b", 9, 0)],
                                    "seq bigint, session_key string, driver_number int, position int")
    out = progress.weekend_progress(sessions, times, samples).orderBy("driver_number", "session_no")
    assert _ordered(out, "driver_number", "session_no", "session_name", "position", "places_gained") == [
        (7, 1, "Practice", 6, None), (7, 2, "Race", 2, 4), (9, 2, "Race", 3, None)]


def test_standings_and_duels_of_a_small_season(spark):
    s = _season(spark)
    assert sorted(_ordered(reports.season_constructor_standings(s), "constructor_id", "points", "entries", "rank")) == [
        (1, 63, 4, 2), (2, 72, 4, 1)]
    assert sorted(_ordered(reports.teammate_race_h2h(s), "constructor_id", "driver1_id", "driver2_id", "races",
                           "driver1_ahead", "driver2_ahead")) == [
        (1, 10, 11, 1, 0, 1), (1, 10, 99, 1, 0, 1), (1, 11, 99, 1, 1, 0), (2, 20, 21, 2, 1, 1)]
    assert sorted(_ordered(reports.track_position_change(s), "circuit_key", "races", "pairs", "avg_abs_change",
                           "share_gained")) == [("100", 1, 4, 0.5, 0.25), ("200", 1, 4, 2.0, 0.25)]


def test_feed_checks_on_a_small_session(spark):
    # Cars 1 and 2 end on place 1, car 3 on 4, car 4 on none.
    samples = _samples(spark, [(1, 9), (2, 1), (1, 1), (3, 4), (4, 0), (None, 2), (4, None)])
    assert _ordered(feeds.position_clashes(samples), "position", "winner", "losers", "claimants") == [(1, 2, [1], 2)]
    assert _ordered(feeds.classification_gaps(samples), "length", "filled", "gaps", "dropped") == [(4, 2, 2, 1)]
    assert sorted(_ordered(feeds.invalid_samples(samples), "seq", "reason")) == [
        (0, "above_field"), (4, "non_positive"), (5, "null_driver"), (6, "null_position")]


def test_conflicting_map_lines_are_listed_from_both_sides(spark):
    teams = spark.createDataFrame([(1, "AA", "Amber"), (2, "BB", "Blue"), (3, "AA", "Blue"), (4, None, "Coral")],
                                  "line_no bigint, unique_code string, constructor_name string")
    found = _ordered(loader.code_map_conflicts(_sheets_with(spark, teams)), "map", "kind", "value", "members", "n")
    assert sorted(found) == [("constructors", "rebound_name", "Blue", ["AA", "BB"], 2),
                             ("constructors", "shared_code", "AA", ["Amber", "Blue"], 2)]


def test_retirements_and_bonus_points_per_driver(spark):
    facts = spark.createDataFrame([(YEAR, "AD", "1"), (YEAR, "AD", "NC"), (YEAR, "AD", "DQ"), (YEAR, "AD", "0"),
                                   (None, "AD", "2")], "year int, driver_code string, position string")
    assert _ordered(loader.retirement_counts(facts), "starts", "classified", "not_classified", "disqualified") == [
        (4, 1, 1, 1)]
    lines = spark.createDataFrame([(YEAR, "AD", "1", "26"), (YEAR, "AD", "11", "x"), (YEAR, "AD", "NC", "3")],
                                  "year int, driver_code string, position string, points string")
    assert _ordered(loader.official_points_audit(lines), "official_points", "table_points", "difference") == [(29, 25, 4)]
