"""Properties that hold for any input, and checks on the physical plans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.jobs import _season, _sheets
from pitwall.operators.classification import pack_places
from pitwall.plans.loader import loadable_facts, normalize_qualifying, normalize_race, rejected_rows
from pitwall.plans.season import Season, entries_from_documents, race_documents
from pitwall.sources.tables import Tables
from tests.conftest import assert_same_rows, data_root, spark_rows

ODD = "odd"


@pytest.fixture(scope="module")
def odd_base() -> str:
    base = os.path.join(data_root(), ODD)
    if not os.path.isdir(base):
        base = os.path.join(data_root(), "sf0.001")
    return base


def test_documents_do_not_depend_on_partitioning(spark, odd_base):
    t = Tables(spark, odd_base)
    plain = race_documents(t.feed_meetings, t.feed_sessions, t.feed_drivers, t.position_samples)
    shuffled = race_documents(t.feed_meetings.repartition(5), t.feed_sessions.repartition(3),
                              t.feed_drivers.repartition(4), t.position_samples.repartition(11, "driver_number"))
    assert_same_rows(spark_rows(shuffled), spark_rows(plain))


def test_unnest_then_pack_gives_the_documents_back(spark, odd_base):
    docs = _season(spark, odd_base).documents
    entries = entries_from_documents(docs).withColumn(
        "element", F.to_json(F.struct("driver_id", "constructor_id")))
    repacked = pack_places(entries.withColumn("place", F.col("position")), ["year", "race_id", "session"])
    as_text = repacked.select("year", "race_id", "session", F.concat(
        F.lit("["), F.array_join(F.transform("positions", lambda e: F.coalesce(e, F.lit("null"))), ","), F.lit("]")
    ).alias("js"))
    stored = docs.select("year", "race_id", F.lit("qualifying").alias("session"), F.col("quali_positions").alias("js")) \
        .unionByName(docs.select("year", "race_id", F.lit("race").alias("session"), F.col("race_positions").alias("js"))) \
        .where(F.col("js") != "[]")
    assert_same_rows(spark_rows(as_text), spark_rows(stored))


def test_code_lookup_preserves_rows(spark, odd_base):
    sheets = _sheets(spark, odd_base)
    assert normalize_qualifying(sheets).count() == sheets.quali_rows.count()
    assert normalize_race(sheets).count() == sheets.race_rows.count()


def test_loaded_plus_rejected_rows_equal_the_input(spark, odd_base):
    sheets = _sheets(spark, odd_base)
    _, race = loadable_facts(sheets)
    refused = rejected_rows(sheets).where(F.col("source") == "race_sheet_rows").count()
    assert race.count() + refused == sheets.race_rows.count()


def test_every_document_slot_is_a_unique_driver(spark, odd_base):
    entries = _season(spark, odd_base).entries
    dupes = entries.groupBy("year", "race_id", "session", "driver_id").count().where("count > 1").count()
    assert dupes == 0


# Jobs allowed a window without a partition: dense ids order the small table of
# line blocks, and the top-k ranks only its k rows.
UNPARTITIONED_WINDOW_OK = {"append_facts_with_ids", "load_results", "build_entries_from_sheets",
                           "top_position_gainers"}

BATCH_JOBS = ["build_season", "top_position_gainers", "driver_standings", "teammate_quali_h2h",
              "teammate_race_h2h", "standings_after_each_round", "late_samples", "invalid_samples",
              "position_clashes", "pack_position_arrays", "normalize_race", "code_lookup_or_unknown",
              "sheet_race_coverage", "approx_distinct_drivers_per_season", "heavy_hitter_sessions",
              "track_position_change", "best_finish", "quali_vs_race"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_avoid_products_python_and_global_windows(spark, name):
    base = os.path.join(data_root(), "sf0.001")
    df = getattr(jobs, name)(spark, base)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, f"{name}: {banned}"
    unpartitioned = _unpartitioned_windows(plan)
    if name in UNPARTITIONED_WINDOW_OK:
        return
    assert not unpartitioned, f"{name}: {unpartitioned[0]}"


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes whose spec starts with an ordering, i.e. has no partition."""
    found = []
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            for first in re.findall(r"windowspecdefinition\(([^,]*)", line):
                if " ASC" in first or " DESC" in first:
                    found.append(line.strip())
    return found


def test_the_window_check_sees_an_unpartitioned_window(spark):
    plan = jobs.top_position_gainers(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert _unpartitioned_windows(plan)


def test_season_tables_are_built_once_per_plan(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    season = Season(t.feed_meetings, t.feed_sessions, t.feed_drivers, t.position_samples)
    assert season.races is season.races
    assert season.entries is season.entries


def test_reports_read_the_same_from_stored_season_tables(spark, odd_base, scratch):
    from pitwall.plans import reports
    from pitwall.plans.pipelines import store_season

    live = _season(spark, odd_base)
    stored = store_season(spark, live, scratch)
    for report in (reports.driver_standings, reports.best_finish, reports.teammate_quali_h2h,
                   reports.standings_after_each_round, reports.race_calendar):
        assert_same_rows(spark_rows(report(stored)), spark_rows(report(live)))
