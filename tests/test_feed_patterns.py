"""Jobs that look for patterns in feeds, laps and results, against brute force on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans.feeds import invalid_samples, position_feed_silences, session_samples
from pitwall.plans.loader import Sheets
from pitwall.plans.progress import lap_positions, slow_laps
from pitwall.plans.proximity import running_nose_to_tail
from pitwall.plans.ranking import order_scores
from pitwall.plans.suggestions import close_names, suggest_codes
from pitwall.sources.tables import TABLES
from pitwall.streaming.common import write_batch
from pitwall.streaming.laps import run_lap_positions
from tests.conftest import spark_rows

START = datetime(2024, 5, 1, 12)


def at(seconds):
    return START + timedelta(microseconds=round(seconds * 1e6))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_close_names_miss_no_pair(spark, edits):
    r = random.Random(edits)
    word = lambda: "".join(r.choice("abé") for _ in range(r.choice([0, 1, 2, 3, 4, 6, 9])))
    names = {("k", word()) for _ in range(150)} | {("k", "aaaaaaaa"), ("k", "😀x"), ("other", "ab")}
    known = {("k", word()) for _ in range(150)} | {("k", "aaaaaa"), ("k", "x"), ("none", "ab")}
    frames = [spark.createDataFrame(sorted(s), "kind string, plain string") for s in (names, known)]
    got = {(x.kind, x.plain, x.near, x.distance) for x in close_names(*frames, edits).collect()}
    expected = {(k, a, b, edit_distance(a, b)) for k, a in names for j, b in known if k == j and edit_distance(a, b) <= edits}
    assert got == expected and len(expected) > 100


def test_suggestions_ignore_case_and_outer_spaces(spark):
    # Invented drivers and codes. A later line takes Max Ford's code away, so nobody is pointed to him.
    codes = [(1, "A1", "Ana Prost"), (2, "A2", " ANA PROST"), (3, "MF", "Max Ford"), (4, "", "Max Ford"), (5, "B", None)]
    drivers = spark.createDataFrame(codes, TABLES["driver_code_map"])
    other = {n: spark.createDataFrame([], TABLES[n]) for n in TABLES}
    sheets = Sheets(other["quali_sheet_rows"], other["race_sheet_rows"], other["team_code_map"], drivers, other["track_code_map"])
    names = spark.createDataFrame([("driver", n) for n in ("ana post ", "Ana Post", "Ana Prost", "Max Ford", None)],
                                  "kind string, name string")
    got = sorted(tuple(r)[1:] for r in suggest_codes(names.unionAll(names), sheets).na.fill("-").na.fill(-1).collect())
    both = [(" ANA PROST", "A2", 1), ("Ana Prost", "A1", 1)]
    assert got == [("Ana Post", *b) for b in both] + [("Max Ford", "-", "-", -1)] + [("ana post ", *b) for b in both]


def test_time_spent_nose_to_tail(spark):
    r = random.Random(7)
    rows = [(i, s, "m", r.choice([1, 2, 3, 4, 5, None]), r.choice([1, 2, 2, 3, 4, 0, None]), at(r.randrange(200) * r.choice([1, 1, 9])))
            for i, s in enumerate(r.choice(["a", "a", "a", "b"]) for _ in range(700))]
    last = {}
    for seq, session, _, car, place, date in rows:
        if car and place:
            last[session, car, date] = place
    spells, close = defaultdict(list), defaultdict(lambda: START)
    for (session, car, date), place in sorted(last.items()):
        spells[session, car].append((date, place))
        close[session] = max(close[session], date)
    expected = defaultdict(int)
    for (session, a), ours in spells.items():
        for (other, b), theirs in spells.items():
            if session == other and a < b:
                for k, (start, place) in enumerate(ours):
                    end = ours[k + 1][0] if k + 1 < len(ours) else close[session]
                    for j, (start2, place2) in enumerate(theirs):
                        end2 = theirs[j + 1][0] if j + 1 < len(theirs) else close[session]
                        shared = (min(end, end2) - max(start, start2)) // timedelta(microseconds=1)
                        if abs(place - place2) == 1 and shared > 0:
                            expected[session, a, b] += shared
    samples = spark.createDataFrame(rows, TABLES["position_samples"])
    assert {tuple(x)[:3]: x.adjacent_us for x in running_nose_to_tail(samples).collect()} == expected
    assert running_nose_to_tail(samples.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 3, 50])
def test_slices_of_time_do_not_change_who_ran_nose_to_tail(spark, monkeypatch, size):
    r = random.Random(size)
    samples = spark.createDataFrame(
        [(i, r.choice("ab"), "m", r.randrange(1, 7), r.randrange(1, 5), at(r.randrange(60))) for i in range(300)],
        TABLES["position_samples"])
    expected = spark_rows(running_nose_to_tail(samples))
    monkeypatch.setattr("pitwall.plans.proximity.SLICE", size)
    assert spark_rows(running_nose_to_tail(samples)) == expected and len(expected) == 30


def test_held_positions_are_shuffled_once_by_slice(spark):
    samples = spark.createDataFrame([(i, "a", "m", i % 3 + 1, i % 3 + 1, at(i)) for i in range(9)], TABLES["position_samples"])
    plan = running_nose_to_tail(samples)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(session_key#\d+, slice#", plan)) == 1


def test_a_gap_of_exactly_a_minute_is_no_silence(spark):
    seconds = [0, 60, 120.000001, 120.000001, 400, 100_000]
    samples = spark.createDataFrame([(i, "a", "m", None, None, at(s)) for i, s in enumerate(seconds)], TABLES["position_samples"])
    got = sorted(tuple(r)[1:] for r in position_feed_silences(samples.repartition(3)).collect())
    assert got == [(at(0), at(60), 2, None), (at(120.000001), at(120.000001), 2, 60_000_001),
                   (at(400), at(400), 1, 279_999_999), (at(100_000), at(100_000), 1, 99_600_000_000)]


def test_slow_laps_need_a_usual_lap(spark):
    laps = {1: [90, 90, 90, 115, 90.5, 90], 2: [100], 3: [80, 80, 80.001]}
    rows = []
    for car, times in laps.items():
        starts = np.concatenate([[0], np.cumsum(times)])
        rows += [(len(rows) + k, "a", "m", car, k + 1, at(s)) for k, s in enumerate(starts)]
    rows.append((99, "a", "m", 1, 9, at(5000)))
    rows.append((-1, "a", "m", 1, 4, at(1)))
    got = {(r.driver_number, r.lap_number): round(r.lost_us) for r in
           slow_laps(spark.createDataFrame(rows, TABLES["feed_laps"])).collect()}
    assert got == {(1, 4): 25_000_000, (1, 5): 500_000, (3, 3): 1_000}


def test_scores_against_a_dense_solution(spark):
    r = random.Random(2)
    n = 25
    wins = np.zeros((n, n))
    for _ in range(60):
        field = sorted(r.sample(range(1, n), 8), key=lambda d: d * r.random())
        for i, winner in enumerate([0, *field] if r.random() < 0.1 else field):
            for loser in field[i + (winner != 0):]:
                if loser != winner:
                    wins[loser, winner] += 1
    beaten = wins.sum(axis=1)
    step = np.where(beaten[:, None] > 0, wins / np.maximum(beaten, 1)[:, None], 1 / n).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    pairs = spark.createDataFrame([(int(a), int(b), int(wins[a, b])) for a, b in zip(*wins.nonzero())],
                                  "loser int, winner int, races bigint")
    drivers = spark.range(n).select(F.col("id").cast("int").alias("driver_id"))
    got = {x.driver_id: x for x in order_scores(drivers.unionAll(drivers), pairs).collect()}
    assert beaten[0] == 0 and len(got) == n
    assert all(abs(got[d].score / exact[d] - 1) < 1e-3 and got[d].beaten_by == beaten[d] for d in range(n))
    assert order_scores(drivers.limit(0), pairs.limit(0)).count() == 0


def test_samples_do_not_depend_on_partitions_and_nest(spark):
    rows = spark.range(5000).select(F.col("id").alias("seq"), F.when(F.col("id") % 50 > 0, "big").otherwise("small").alias("session_key"))
    once, again, fewer = (session_samples(rows.repartition(p), size) for p, size in ((2, 300), (9, 300), (5, 40)))
    assert spark_rows(once) == spark_rows(again) and set(spark_rows(fewer)) <= set(spark_rows(once))
    assert {(r.session_key, r["count"]) for r in once.groupBy("session_key").count().collect()} == {("big", 300), ("small", 100)}


def test_sampling_shuffles_no_whole_session(spark):
    rows = spark.range(500_000).select(F.col("id").alias("seq"), F.when(F.col("id") > 9, "big").otherwise("small").alias("session_key"))
    drawn = session_samples(rows)
    assert "SortMergeJoin" not in drawn._jdf.queryExecution().executedPlan().toString()
    assert [r.session_rows for r in drawn.collect()] .count(499_990) == 100


def test_checking_samples_sorts_no_whole_session(spark):
    rows = spark.range(1_000_000).select(F.col("id").alias("seq"), F.when(F.col("id") > 6, "big").otherwise("small").alias("session_key"),
                                         (F.col("id") % 20).cast("int").alias("driver_number"),
                                         F.when(F.col("id") == 7, 21).otherwise(20).alias("position"))
    flagged = invalid_samples(rows)
    assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in flagged.collect()) == [*[(i, "small", "above_field") for i in range(7)], (7, "big", "above_field")]


def test_lap_stream_corrects_earlier_laps_after_restarts(spark, scratch):
    r = random.Random(3)
    laps = [(i, s, "m", car, lap, at(90 * lap + car)) for i, (s, car, lap) in
            enumerate((s, car, lap) for lap in range(1, 8) for s in "ab" for car in (1, 2, 3))]
    laps += [(100, "a", "m", 1, 3, at(300)), (101, "b", "m", 2, 7, None)]
    samples = [(i, r.choice("ab"), "m", r.choice([1, 2, 3, None]), r.choice([1, 2, 3, None]), at(r.randrange(900))) for i in range(200)]
    frames = {"feed_laps": (laps, [0, 30, 42, 44]), "position_samples": (samples, [0, 10, 150, 200])}
    whole = {name: spark.createDataFrame(rows, TABLES[name]) for name, (rows, _) in frames.items()}
    for part in range(3):
        for name, (rows, cuts) in frames.items():
            if part or name == "feed_laps":  # the samples' first file lands late
                for p in ([0, 1] if part == 1 and name == "position_samples" else [part]):
                    spark.createDataFrame(rows[cuts[p]:cuts[p + 1]], TABLES[name]).coalesce(1) \
                        .write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
            else:
                spark.createDataFrame([], TABLES[name]).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        got = run_lap_positions(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1, buckets=2)
    assert spark_rows(got.select("session_key", "driver_number", "lap_number", "position", "places_gained")) == \
        spark_rows(lap_positions(whole["feed_laps"], whole["position_samples"])
                   .select("session_key", "driver_number", "lap_number", "position", "places_gained"))


def test_memory_for_laps_does_not_grow_with_the_batch(spark, scratch, monkeypatch):
    settings = []

    def spy(rows, *args, **kwargs):
        get = rows.sparkSession.conf.get
        settings.append((get("spark.sql.maxConcurrentOutputFileWriters"), get("spark.sql.files.maxPartitionBytes")))
        write_batch(rows, *args, **kwargs)

    monkeypatch.setattr("pitwall.streaming.laps.write_batch", spy)
    rows = {"feed_laps": (0, "a", "m", 1, 1, at(0)), "position_samples": (0, "a", "m", 1, 2, at(5))}
    for name, row in rows.items():
        spark.createDataFrame([row], TABLES[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    got = run_lap_positions(spark, f"{scratch}/in", f"{scratch}/out", buckets=3)
    assert [(r.lap_number, r.position) for r in got.collect()] == [(1, 2)]
    assert set(settings) == {("3", "32m")}
