"""Stored tables when input changes between runs, or has no rows at all. All rows are made up for the tests."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from pitwall import jobs
from pitwall.plans import pipelines
from pitwall.plans.graph import group_components
from pitwall.plans.loader import Sheets
from pitwall.plans.model import finish_features
from pitwall.plans.season import Season, StoredSeason
from pitwall.sources.tables import TABLES, Tables
from pitwall.streaming.documents import run_document_stream
from pitwall.streaming.sheets import run_incremental_load
from tests.conftest import data_root

QUALI = "Formula1_2024season_qualifyingResults.csv"
RACE = "Formula1_2024season_raceResults.csv"


def _sheets(spark, quali: list[tuple], race: list[tuple]) -> Sheets:
    """``(file, line, driver)`` and ``(file, line, driver, grid)`` rows at one track."""
    q = spark.createDataFrame([(f, n, "Harbour", str(n - 1), None, d, "Amber", None, None, None, None) for f, n, d in quali],
                              TABLES["quali_sheet_rows"])
    r = spark.createDataFrame([(f, n, "Harbour", str(n - 1), None, d, "Amber", g, *[None] * 7) for f, n, d, g in race],
                              TABLES["race_sheet_rows"])
    maps = [spark.createDataFrame(rows, TABLES[name]) for name, rows in (
        ("team_code_map", [(2, "AMB", "Amber")]), ("driver_code_map", [(2, "AV7", "Ada Vale"), (3, "BR9", "Ben Ro")]),
        ("track_code_map", [(2, "HAR", "Harbour")]))]
    return Sheets(q, r, *maps)


def test_a_load_without_a_loadable_race_row_keeps_qualifying(spark, scratch):
    out = pipelines.load_results(spark, _sheets(spark, [(QUALI, 2, "Ada Vale")], [(RACE, 2, "Ben Ro", "pit")]), scratch)
    assert [(r.session, r.driver_code) for r in out.collect()] == [("qualifying", "AV7")]


def test_counts_of_a_repeated_load_cover_that_load(spark, scratch):
    sheets = _sheets(spark, [(QUALI, 2, "Ada Vale")], [(RACE, 2, "Ada Vale", "3"), (RACE, 3, "Ben Ro", "pit")])
    for _ in range(2):
        pipelines.load_results(spark, sheets, scratch)
        counts = {r.source: (r.loaded, r.rejected) for r in spark.read.parquet(f"{scratch}/load_counts").collect()}
        assert counts["race_sheet_rows"] == (1, 1) and counts["quali_sheet_rows"] == (1, 0)


def test_replacing_a_season_takes_new_rows_and_clears_old_ones(spark, scratch):
    other = QUALI.replace("2024", "2023")
    pipelines.load_all_seasons(_sheets(spark, [(QUALI, 2, "Ada Vale"), (other, 2, "Ada Vale")], []), scratch)
    changed = pipelines.replace_season(spark, _sheets(spark, [(QUALI, 5, "Ben Ro")], []), scratch, 2024)
    assert [(r.line_no, r.driver_code) for r in changed.collect()] == [(5, "BR9")]
    assert pipelines.replace_season(spark, _sheets(spark, [], []), scratch, 2024).count() == 0
    assert [r.year for r in spark.read.parquet(scratch).collect()] == [2023]


def test_new_maps_correct_stored_facts_once(spark, scratch):
    other = RACE.replace("2024", "2023")
    sheets = _sheets(spark, [(QUALI, 2, "Ada Vale"), (QUALI, 2, "Ada Vale"), ("no season.csv", 2, "Ben Ro")],
                     [(RACE, 2, "Ben Ro", "3"), (other, 2, "Ada Vale", "1")])
    pipelines.load_results(spark, replace(sheets, driver_map=sheets.driver_map.where("line_no = 2")), scratch)
    before = {(r.session, r.id) for r in pipelines.stored_facts(spark, scratch).collect()}
    changed = pipelines.recode_facts(spark, sheets, scratch)
    assert sorted((r.session, r.file_name, r.old_driver_code, r.driver_code) for r in changed.collect()) == [
        ("qualifying", "no season.csv", "UNKNOWN", "BR9"), ("race", RACE, "UNKNOWN", "BR9")]
    facts = pipelines.stored_facts(spark, scratch)
    assert {(r.session, r.id) for r in facts.collect()} == before
    fresh = pipelines.load_results(spark, sheets, f"{scratch}/fresh")
    assert sorted(map(str, facts.drop("id").collect())) == sorted(map(str, fresh.drop("id").collect()))
    assert pipelines.recode_facts(spark, sheets, scratch).count() == 0


def _season(spark, meetings: list[tuple[int, str]], drivers: int = 2) -> Season:
    rows = {
        "feed_meetings": [(i, y, m, "c1", "Harbour", None, None, "2030-01-01") for i, (y, m) in enumerate(meetings)],
        "feed_sessions": [(2 * i + k, m, f"{m}{k}", name) for i, (_, m) in enumerate(meetings)
                          for k, name in enumerate(("Qualifying", "Race"))],
        "feed_drivers": [(i, y, i % drivers + 1, f"Driver {i % drivers}", "Amber", None)
                         for i, y in enumerate(sorted({y for y, _ in meetings} or {2024}) * drivers)],
        "position_samples": [],
    }
    return Season(*[spark.createDataFrame(rows[n], TABLES[n]) for n in rows])


def test_a_full_build_drops_seasons_that_are_gone(spark, scratch):
    pipelines.build_season(spark, _season(spark, [(2023, "a"), (2024, "b")]), scratch)
    assert [r.year for r in pipelines.build_season(spark, _season(spark, [(2024, "b")]), scratch).collect()] == [2024]


def test_building_one_season_leaves_the_others(spark, scratch):
    for year, meeting in ((2023, "a"), (2024, "b")):
        pipelines.build_one_season(spark, _season(spark, [(2023, "a"), (2024, "b")]), scratch, year)
    now = pipelines.build_one_season(spark, _season(spark, [(2023, "z"), (2024, "c"), (2024, "d")]), scratch, 2024)
    assert sorted((r.race_id, r.meeting_key) for r in now.collect()) == [(1, "c"), (2, "d")]
    assert pipelines.build_one_season(spark, _season(spark, []), scratch, 2024).count() == 0
    assert [r.meeting_key for r in spark.read.parquet(f"{scratch}/race_documents").collect()] == ["a"]


def test_one_season_is_rebuilt_inside_a_full_store(spark, scratch):
    pipelines.build_season(spark, _season(spark, [(2022, "x"), (2023, "a"), (2024, "b")]), scratch)
    before = _stored(spark, scratch)
    for _ in range(2):
        pipelines.build_one_season(spark, _season(spark, [(2023, "z"), (2024, "c"), (2024, "d")], drivers=3), scratch, 2024)
        after = _stored(spark, scratch)
        for name, rows in after.items():
            assert [r for r in rows if r["year"] != 2024] == [r for r in before[name] if r["year"] != 2024], name
        assert [r["meeting_key"] for r in after["race_documents"] if r["year"] == 2024] == ["c", "d"]
        assert len([r for r in after["season_drivers"] if r["year"] == 2024]) == 3
    pipelines.build_one_season(spark, _season(spark, []), scratch, 2024)
    now = _stored(spark, scratch)
    assert {r["year"] for name in ("race_documents", "season_tracks") for r in now[name]} == {2022, 2023}


def _stored(spark, folder):
    store = StoredSeason(spark, folder)
    tables = {"race_documents": store.documents, "season_constructors": store.constructors,
              "season_drivers": store.drivers, "season_tracks": store.tracks}
    return {name: sorted((r.asDict() for r in t.collect()), key=str) for name, t in tables.items()}


def test_reports_follow_a_replaced_feed_file(spark, scratch):
    base = f"{scratch}/tables"
    shutil.copytree(os.path.join(data_root(), "sf0.001"), base)
    assert jobs.align_quali_race(spark, base).count() > 0
    feed = f"{base}/position_samples.parquet"
    os.chmod(base, 0o755)
    pq.write_table(pq.read_table(feed).slice(0, 0), f"{scratch}/new.parquet")
    os.replace(f"{scratch}/new.parquet", feed)
    assert jobs.align_quali_race(spark, base).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, v) for i in range(300) for v in (i, i + 1)], "group int, vertex int")
    labels = group_components(links, spark.range(302).selectExpr("int(id) as vertex"))
    assert {r.label for r in labels.where("vertex <= 300").collect()} == {0}
    assert [r.label for r in labels.where("vertex = 301").collect()] == [301]


def test_features_do_not_see_the_race_itself(spark):
    schema = "year int, race_id int, session string, driver_id int, constructor_id int, position bigint"
    quali = [(2030, 1, "qualifying", d, c, d) for d, c in ((1, 1), (2, 1), (3, None))]
    features = ["driver_id", "quali_position", "driver_form", "team_form", "races_before", "field"]

    def of(places: dict[int, int]) -> list:
        race = [(2030, 1, "race", d, None, p) for d, p in places.items()]
        rows = finish_features(spark.createDataFrame(quali + race, schema)).select(features)
        return sorted(map(tuple, rows.where("driver_id = 1").collect()))

    assert of({1: 1, 2: 2, 3: 3}) == of({1: 2}) == [(1, 1.0, 1.0, 1.0, 0.0, 3.0)]


def test_samples_may_land_before_any_meeting(spark, scratch):
    source, target = f"{scratch}/in", f"{scratch}/out"
    full = _season(spark, [(2024, "a")])
    for name in ("feed_meetings", "feed_sessions", "feed_drivers", "position_samples"):
        getattr(full, name).limit(0).write.parquet(f"{source}/{name}.parquet")
    assert run_document_stream(spark, source, target).count() == 0
    full.feed_meetings.write.mode("append").parquet(f"{source}/feed_meetings.parquet")
    assert [r.meeting_key for r in run_document_stream(spark, source, target).collect()] == ["a"]


@pytest.mark.parametrize("stopped", [False, True])
def test_a_rejected_line_that_lands_again_is_reported_once(spark, scratch, stopped):
    sheets = _sheets(spark, [(QUALI, 2, "Ada Vale")], [(RACE, 2, "Ada Vale", "pit")])
    source, target = f"{scratch}/in", f"{scratch}/out"
    if stopped:  # what a stop in the first batch leaves behind
        os.makedirs(f"{target}/race_facts/batch_id=0/_temporary")
    for _ in range(2):
        sheets.quali_rows.write.mode("append").parquet(f"{source}/quali_sheet_rows.parquet")
        sheets.race_rows.write.mode("append").parquet(f"{source}/race_sheet_rows.parquet")
        assert run_incremental_load(spark, source, sheets, target).count() == 1
    assert spark.read.parquet(f"{target}/race_rejected").count() == 1
