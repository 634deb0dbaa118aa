"""CSV sheet and JSON feed readers. All file contents here are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from pitwall.plans.loader import Sheets, normalize_race
from pitwall.plans.pipelines import load_from_files
from pitwall.sinks.catalog import create_tables_if_absent
from pitwall.sources.csv_files import read_sheet_files
from pitwall.sources.feeds import read_feed, read_feed_arrays
from pitwall.sources.sheets import read_sheets

RACE_2022_HEADER = "Track,Position,No,Driver,Team,Starting Grid,Laps,Time/Retired,Points,+1 Pt,Fastest Lap"
RACE_2025_HEADER = ("Track,Position,No,Driver,Team,Starting Grid,Laps,Time/Retired,Points,Set Fastest Lap,"
                    "Fastest Lap Time")


def _write(path: str, lines: list[str]) -> str:
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    return path


def test_race_sheets_bind_columns_by_header(spark, scratch):
    old = _write(os.path.join(scratch, "Formula1_2022season_raceResults.csv"), [
        RACE_2022_HEADER,
        "Harbour,1,7,Ada Vale,Amber,5,44,1:21:07.250,31,Yes,1:48.915",
        "Harbour,NC,9,Ben Ro,Amber,,40,DNF,0,No,",
    ])
    new = _write(os.path.join(scratch, "Formula1_2025Season_RaceResults.csv"), [
        RACE_2025_HEADER,
        "Ridge,1,3,Cy Lune,Blue,PL,50,1:30:00.001,25,No,1:20.100",
    ])
    rows = read_sheets(spark, [old, new], "race").orderBy("file_name", "line_no").collect()
    got = [(r.file_name, r.line_no, r.position, r.starting_grid, r.plus_one_pt, r.fastest_lap,
            r.set_fastest_lap, r.fastest_lap_time) for r in rows]
    assert got == [
        ("Formula1_2022season_raceResults.csv", 2, "1", "5", "Yes", "1:48.915", None, None),
        ("Formula1_2022season_raceResults.csv", 3, "NC", None, "No", None, None, None),
        ("Formula1_2025Season_RaceResults.csv", 2, "1", "PL", None, None, "No", "1:20.100"),
    ]


def test_line_numbers_survive_many_splits(spark, scratch):
    header = "Track,Position,No,Driver,Team,Q1,Q2,Q3,Laps"
    lines = [header] + [f"T{i},{i % 20 + 1},{i},Driver {i},Team {i % 7},1:1{i % 10}.000,,,{i}"
                        for i in range(2, 1202)]
    path = _write(os.path.join(scratch, "Formula1_2023season_qualifyingResults.csv"), lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_sheets(spark, [path], "qualifying")
        assert rows.rdd.getNumPartitions() >= 1
        got = sorted((r.line_no, r.track, r.laps) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted((i, f"T{i}", str(i)) for i in range(2, 1202))


def test_sheet_rows_feed_the_loader(spark, scratch):
    path = _write(os.path.join(scratch, "Formula1_2022season_raceResults.csv"), [
        RACE_2022_HEADER, "Harbour,1,7,Ada Vale,Amber,5,44,1:21:07.250,31,Yes,1:48.915"])
    race = read_sheets(spark, [path], "race").withColumn("line_no", F.col("line_no").cast("int"))
    empty_quali = spark.createDataFrame([], "file_name string, line_no int, track string, position string, "
                                            "car_no string, driver string, team string, q1 string, q2 string, "
                                            "q3 string, laps string")
    team = spark.createDataFrame([(2, "AMB", "Amber")], "line_no bigint, unique_code string, constructor_name string")
    driver = spark.createDataFrame([(2, "AV7", "Ada Vale")], "line_no bigint, unique_code string, driver_name string")
    track = spark.createDataFrame([(2, "HAR", "Harbour")], "line_no bigint, unique_code string, track_name string")
    coded = normalize_race(Sheets(empty_quali, race, team, driver, track)).collect()
    assert [(r.year, r.track_code, r.driver_code, r.constructor_code, r.starting_grid) for r in coded] == [
        (2022, "HAR", "AV7", "AMB", 5)]


def test_json_feeds_with_and_without_arrival_numbers(spark, scratch):
    lines_path = os.path.join(scratch, "sessions.jsonl")
    with open(lines_path, "w") as f:
        for rec in [{"seq": 5, "meeting_key": "m1", "session_key": "s1", "session_name": "Race"},
                    {"seq": 3, "meeting_key": "m2", "session_key": "s2", "session_name": "Qualifying"}]:
            f.write(json.dumps(rec) + "\n")
    got = read_feed(spark, lines_path, "sessions", meeting_key="m1", session_name=None).collect()
    assert [(r.seq, r.session_key) for r in got] == [(5, "s1")]

    first = os.path.join(scratch, "pos a.json")
    second = os.path.join(scratch, "pos b.json")
    with open(first, "w") as f:
        json.dump([{"session_key": "s1", "meeting_key": "m1", "driver_number": 4, "position": 2,
                    "date": "2030-01-01T00:00:00Z"},
                   {"session_key": "s1", "meeting_key": "m1", "driver_number": 5, "position": 1,
                    "date": "2030-01-01T00:00:01Z"}], f)
    with open(second, "w") as f:
        json.dump([{"session_key": "s1", "meeting_key": "m1", "driver_number": 4, "position": 1,
                    "date": "2030-01-01T00:00:02Z"}], f)
    rows = read_feed_arrays(spark, [second, first], "position").orderBy("seq").collect()
    assert [(r.seq, r.driver_number, r.position) for r in rows] == [(0, 4, 1), (1 << 32, 4, 2), ((1 << 32) + 1, 5, 1)]


def test_tables_are_created_once(spark, scratch):
    names = create_tables_if_absent(spark, scratch, database="default")
    assert "default.race_documents" in names
    again = create_tables_if_absent(spark, scratch, database="default")
    assert again == names
    assert spark.table("default.race_results").count() == 0


def test_quoted_cells_keep_their_commas(spark, scratch):
    path = _write(os.path.join(scratch, "Formula1_2024season_qualifyingResults.csv"), [
        "Track,Position,No,Driver,Team,Q1,Q2,Q3,Laps",
        'Harbour,1,7,"Vale, Ada",Amber,1:20.000,,,12',
    ])
    rows = read_sheets(spark, [path], "qualifying").collect()
    assert [(r.driver, r.team, r.q2, r.laps) for r in rows] == [("Vale, Ada", "Amber", None, "12")]


def test_columns_far_to_the_right_are_read(spark, scratch):
    spare = [f"Extra {i}" for i in range(40)]
    path = _write(os.path.join(scratch, "Formula1_2024season_qualifyingResults.csv"), [
        ",".join(["Track", *spare, "Position", "Driver"]), ",".join(["Harbour", *["x"] * 40, "4", "Ada Vale"])])
    assert [(r.track, r.position, r.driver) for r in read_sheets(spark, [path], "qualifying").collect()] == [
        ("Harbour", "4", "Ada Vale")]


def test_whole_files_keep_every_cell(spark, scratch):
    path = _write(os.path.join(scratch, "Formula1_2024 season.csv"), [
        "Driver,Track,Spare,Position", '"Vale, ""Ada""\nNorth", Harbour ,x,1', ",,,", "Zoë,Ridge"])
    empty = os.path.join(scratch, "empty.csv")
    open(empty, "w").close()
    rows = read_sheet_files(spark, [path, empty], "qualifying").orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.driver, r.track, r.position, r.team) for r in rows] == [
        ("Formula1_2024 season.csv", 2, 'Vale, "Ada"\nNorth', " Harbour ", "1", None),
        ("Formula1_2024 season.csv", 4, "Zoë", "Ridge", None, None)]


def test_files_read_by_lines_and_whole_agree(spark, scratch):
    head = ' Track ,Position,Driver,Spare\r\n'
    body = 'Harbour,1,"Vale, ""Ada""",x\r\n,,"",\r\n\r\n" Ridge ",NC,Zoë \\ Ro,\r\n'
    paths = []
    for name, end in (("a+b%20 c.csv", ""), ("b.csv", '"Bay\nNorth",2,,\r\n')):
        paths.append(os.path.join(scratch, name))
        with open(paths[-1], "w", newline="", encoding="utf-8-sig") as f:
            f.write(head + body + end)
    rows = [(r.file_name, r.line_no, r.track, r.position, r.driver) for r in read_sheet_files(spark, paths, "race").collect()]
    shared = [(2, "Harbour", "1", 'Vale, "Ada"'), (5, " Ridge ", "NC", "Zoë \\ Ro")]
    assert sorted(rows) == [("a+b%20 c.csv", *r) for r in shared] + [("b.csv", *r) for r in shared] + [("b.csv", 6, "Bay\nNorth", "2", None)]


def test_a_missing_file_stops_a_load_before_it_writes(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_from_files(spark, [f"{scratch}/none.csv"], [], *[f"{scratch}/{n}.csv" for n in "abc"], f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
