"""Streaming jobs equal their batch counterparts under any batching and restarts."""

from __future__ import annotations

import json
import os
import pathlib
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitwall.jobs import _sheets
from pitwall.operators.classification import final_positions, pick_sessions
from pitwall.plans.pipelines import distinct_facts
from pitwall.plans.season import race_documents
from pitwall.sources.tables import Tables
from pitwall.streaming.documents import run_document_stream
from pitwall.streaming.positions import run_final_positions, run_late_arrival_windows, run_sample_rate
from pitwall.streaming.sheets import run_incremental_load
from tests.conftest import assert_same_rows, data_root, spark_rows

SMALL = "sf0.001"


def _split(table: str, base: str, parts: int) -> list[tuple[str, object]]:
    """Cut one landed table into ``parts`` Arrow chunks in stored row order."""
    tbl = pq.read_table(os.path.join(base, f"{table}.parquet"))
    step = max(1, -(-tbl.num_rows // parts))
    return [(f"{table}-{i:03d}.parquet", tbl.slice(i * step, step)) for i in range(parts)
            if tbl.slice(i * step, step).num_rows]


def _land(chunks, folder: str, names: list[int]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in names:
        name, tbl = chunks[i]
        pq.write_table(tbl, os.path.join(folder, name))


@pytest.fixture(scope="module")
def small_base() -> str:
    return os.path.join(data_root(), SMALL)


def test_final_positions_stream_survives_restart(spark, small_base):
    chunks = _split("position_samples", small_base, 6)
    source = tempfile.mkdtemp(prefix="src-")
    target = tempfile.mkdtemp(prefix="out-")
    _land(chunks, f"{source}/position_samples.parquet", [0, 1, 2])
    run_final_positions(spark, source, target, max_files_per_trigger=1)
    _land(chunks, f"{source}/position_samples.parquet", range(3, len(chunks)))
    streamed = run_final_positions(spark, source, target, max_files_per_trigger=2)
    batch = final_positions(Tables(spark, small_base).position_samples).select(
        "session_key", "driver_number", F.col("final").alias("position"), "last_seq", "first_seq", "samples")
    assert_same_rows(spark_rows(streamed.select(*batch.columns)), spark_rows(batch))


def test_sample_rate_stream_matches_batch(spark, small_base):
    chunks = _split("position_samples", small_base, 4)
    source = tempfile.mkdtemp(prefix="src-")
    target = tempfile.mkdtemp(prefix="out-")
    _land(chunks, f"{source}/position_samples.parquet", [0, 1])
    run_sample_rate(spark, source, target, max_files_per_trigger=1)
    _land(chunks, f"{source}/position_samples.parquet", range(2, len(chunks)))
    streamed = run_sample_rate(spark, source, target)
    samples = Tables(spark, small_base).position_samples
    batch = samples.groupBy("session_key", F.date_trunc("minute", "date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.countDistinct("driver_number").alias("drivers"))
    assert_same_rows(spark_rows(streamed), spark_rows(batch))


def test_late_arrival_windows_account_for_every_sample(spark, small_base):
    chunks = _split("position_samples", small_base, 5)
    source = tempfile.mkdtemp(prefix="src-")
    _land(chunks, f"{source}/position_samples.parquet", range(len(chunks)))
    out = run_late_arrival_windows(spark, source, tempfile.mkdtemp(prefix="out-"), lateness_seconds=60,
                                   max_files_per_trigger=1)
    totals = out.agg(F.sum("samples"), F.sum("diverted")).head()
    assert totals[0] + totals[1] == Tables(spark, small_base).position_samples.count()
    assert out.where(F.col("samples") < 0).count() == 0


def test_incremental_sheet_load_loads_each_line_once(spark, small_base):
    source = tempfile.mkdtemp(prefix="src-")
    target = tempfile.mkdtemp(prefix="out-")
    quali = _split("quali_sheet_rows", small_base, 3)
    race = _split("race_sheet_rows", small_base, 3)
    _land(quali, f"{source}/quali_sheet_rows.parquet", [0])
    _land(race, f"{source}/race_sheet_rows.parquet", [0, 1])
    maps = _sheets(spark, small_base)
    run_incremental_load(spark, source, maps, target, max_files_per_trigger=1)
    _land(quali, f"{source}/quali_sheet_rows.parquet", range(1, len(quali)))
    _land(race, f"{source}/race_sheet_rows.parquet", range(2, len(race)))
    # The first race chunk lands a second time under a new file name: a re-delivered sheet file.
    name, tbl = race[0]
    pq.write_table(tbl, f"{source}/race_sheet_rows.parquet/again-{name}")
    streamed = run_incremental_load(spark, source, maps, target)
    expected = distinct_facts(maps)
    assert_same_rows(spark_rows(streamed.select(*expected.columns)), spark_rows(expected))


def test_race_documents_stream_matches_batch_build(spark, small_base):
    source = tempfile.mkdtemp(prefix="src-")
    target = tempfile.mkdtemp(prefix="out-")
    feeds = ["feed_meetings", "feed_sessions", "feed_drivers", "position_samples"]
    chunks = {f: _split(f, small_base, 3) for f in feeds}
    # Samples and sessions arrive before the meetings they refer to.
    _land(chunks["position_samples"], f"{source}/position_samples.parquet", [0, 1])
    _land(chunks["feed_sessions"], f"{source}/feed_sessions.parquet", [0, 1, 2])
    _land(chunks["feed_meetings"], f"{source}/feed_meetings.parquet", [2])
    _land(chunks["feed_drivers"], f"{source}/feed_drivers.parquet", [0])
    run_document_stream(spark, source, target, max_files_per_trigger=1)
    _land(chunks["position_samples"], f"{source}/position_samples.parquet", range(2, len(chunks["position_samples"])))
    _land(chunks["feed_meetings"], f"{source}/feed_meetings.parquet", [0, 1])
    _land(chunks["feed_drivers"], f"{source}/feed_drivers.parquet", range(1, len(chunks["feed_drivers"])))
    streamed = run_document_stream(spark, source, target)
    t = Tables(spark, small_base)
    batch = race_documents(t.feed_meetings, t.feed_sessions, t.feed_drivers, t.position_samples)
    assert_same_rows(spark_rows(streamed), spark_rows(batch))


def test_new_samples_rewrite_only_their_season(spark, small_base):
    source = tempfile.mkdtemp(prefix="src-")
    target = tempfile.mkdtemp(prefix="out-")
    for feed in ["feed_meetings", "feed_sessions", "feed_drivers", "position_samples"]:
        _land(_split(feed, small_base, 1), f"{source}/{feed}.parquet", [0])
    first = run_document_stream(spark, source, target)
    race = next(r for r in first.orderBy("year", "race_id").collect() if all((json.loads(r.race_positions) + [None])[:2]))
    t = Tables(spark, small_base)
    session = pick_sessions(t.feed_meetings, t.feed_sessions).where(F.col("meeting_key") == race.meeting_key).first()

    def files():
        return {(p.parent.name, p.name) for p in pathlib.Path(target, "documents").glob("year=*/*.parquet")}

    before = files()
    assert spark_rows(run_document_stream(spark, source, target)) and files() == before
    # Made-up late samples: the first two cars swap places after the last known sample.
    samples = t.position_samples
    last = samples.orderBy(F.desc("seq")).first().asDict() | {"session_key": session.race_session_key, "meeting_key": race.meeting_key}
    late = spark.createDataFrame([last | {"seq": last["seq"] + place, "driver_number": slot["driver_id"], "position": 3 - place}
                                  for place, slot in enumerate(json.loads(race.race_positions)[:2], 1)], samples.schema)
    late.coalesce(1).write.mode("append").parquet(f"{source}/position_samples.parquet")
    streamed = run_document_stream(spark, source, target)
    assert {year for year, _ in files() ^ before} == {f"year={race.year}"}
    batch = race_documents(t.feed_meetings, t.feed_sessions, t.feed_drivers, samples.unionAll(late))
    assert_same_rows(spark_rows(streamed), spark_rows(batch))


def test_late_arrival_windows_match_a_replay_of_the_watermark_rule(spark, small_base):
    from collections import Counter
    from datetime import timedelta

    chunks = _split("position_samples", small_base, 4)
    source = tempfile.mkdtemp(prefix="src-")
    target = tempfile.mkdtemp(prefix="out-")
    allowance = timedelta(seconds=30)
    width = timedelta(seconds=60)
    counted, diverted = Counter(), Counter()
    seen_max = None
    for i in range(len(chunks)):
        _land(chunks, f"{source}/position_samples.parquet", [i])
        out = run_late_arrival_windows(spark, source, target, lateness_seconds=30)
        rows = chunks[i][1].to_pylist()
        for r in rows:
            start = r["date"].replace(second=0, microsecond=0)
            late = seen_max is not None and start + width <= seen_max - allowance
            (diverted if late else counted)[(r["session_key"], start)] += 1
        batch_max = max(r["date"] for r in rows)
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    expected = [(k, start.replace(tzinfo=None), counted[(k, start)], diverted[(k, start)],
                 start + width <= seen_max - allowance)
                for k, start in set(counted) | set(diverted)]
    got = [(r.session_key, r.window_start.replace(tzinfo=None), r.samples, r.diverted, r.closed) for r in out.collect()]
    assert sum(diverted.values()) > 0
    assert sorted(got) == sorted(expected)


def test_a_batch_cut_off_mid_write_is_replaced_on_restart(spark, small_base):
    source = tempfile.mkdtemp(prefix="src-")
    target = tempfile.mkdtemp(prefix="out-")
    race = _split("race_sheet_rows", small_base, 2)
    quali = _split("quali_sheet_rows", small_base, 1)
    _land(quali, f"{source}/quali_sheet_rows.parquet", [0])
    _land(race, f"{source}/race_sheet_rows.parquet", [0])
    maps = _sheets(spark, small_base)
    run_incremental_load(spark, source, maps, target)
    # Made-up leftovers of a run that died while writing the next race batch: wrong rows under batch 1.
    stale = spark.createDataFrame([(2099, "X", "X", "X", "1", 1, "stale.csv", 2)],
                                  "year int, track_code string, driver_code string, constructor_code string, "
                                  "position string, starting_grid int, file_name string, line_no int")
    stale.withColumn("file_bucket", F.lit(0)).write.partitionBy("file_bucket") \
        .parquet(f"{target}/race_facts/batch_id=1")
    _land(race, f"{source}/race_sheet_rows.parquet", [1])
    streamed = run_incremental_load(spark, source, maps, target)
    expected = distinct_facts(maps)
    assert_same_rows(spark_rows(streamed.select(*expected.columns)), spark_rows(expected))


def test_folding_changes_keeps_one_current_row_per_key(spark):
    from pitwall.streaming.common import write_batch
    from pitwall.streaming.compaction import fold_changes

    root = tempfile.mkdtemp(prefix="fold-")
    schema = "k string, v int"

    def batch(rows, batch_id):
        write_batch(spark.createDataFrame(rows, schema), f"{root}/changes", batch_id)

    def current():
        return sorted(tuple(r) for r in fold_changes(spark, f"{root}/changes", f"{root}/state", ["k"], schema,
                                                     buckets=4).collect())

    batch([("a", 1), ("b", 1)], 0)
    assert current() == [("a", 1), ("b", 1)]
    batch([("a", 2)], 1)
    batch([("a", 3), ("c", 7)], 2)
    assert current() == [("a", 3), ("b", 1), ("c", 7)]
    # Made-up leftovers of a refresh that died before recording itself: never read.
    spark.createDataFrame([("a", 99, 0)], "k string, v int, bucket int").write \
        .partitionBy("bucket").parquet(f"{root}/state/current/v9-dead")
    assert current() == [("a", 3), ("b", 1), ("c", 7)]
    batch([("b", 4)], 3)
    assert current() == [("a", 3), ("b", 4), ("c", 7)]
