"""Jobs whose results are estimates or carry open values, checked against exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.jobs import _season
from pitwall.plans.oracle import LOADED_FACTS_SQL
from pitwall.sources.tables import Tables
from tests.conftest import assert_same_rows, data_root, rows_of, spark_rows
from tests.test_oracle import _duck

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_driver_estimates_are_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    t = Tables(spark, base)
    season_of = t.feed_meetings.groupBy("meeting_key").agg(F.min_by("year", "seq").alias("year"))
    exact = t.position_samples.join(season_of, "meeting_key").groupBy("year").agg(
        F.countDistinct("driver_number").alias("exact"), F.count(F.lit(1)).alias("n"))
    got = jobs.approx_distinct_drivers_per_season(spark, base).join(exact, "year", "full").collect()
    assert got
    for r in got:
        assert r.samples == r.n
        assert abs(r.drivers_estimate - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_gain_quantiles_meet_their_rank_bounds(spark, folder):
    base = os.path.join(data_root(), folder)
    values = sorted(r.positions_gained for r in jobs.align_quali_race(spark, base).collect())
    n = len(values)
    rows = jobs.approx_position_gain_quantiles(spark, base).collect()
    assert sorted(r.quantile for r in rows) == ([0.1, 0.5, 0.9] if n else [])
    for r in rows:
        assert r.n == n and r.value in values
        smaller = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        assert smaller <= (r.quantile + 0.01) * n
        assert at_most >= (r.quantile - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, folder):
    base = os.path.join(data_root(), folder)
    race = _season(spark, base).entries.where(F.col("session") == "race").collect()
    parent = {r.driver_id: r.driver_id for r in race}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups: dict[tuple, list[int]] = {}
    for r in race:
        if r.constructor_id is not None:
            groups.setdefault((r.year, r.race_id, r.constructor_id), []).append(r.driver_id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps: dict[int, list[int]] = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    expected = [(d, min(ms), len(ms)) for ms in comps.values() for d in ms]
    got = [(r.driver_id, r.component, r.size) for r in jobs.teammate_graph_components(spark, base).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_loaded_facts_match_sql_and_ids_are_unique(spark, folder):
    base = os.path.join(data_root(), folder)
    loaded = jobs.load_results(spark, base)
    expected = rows_of(_duck(base).execute(LOADED_FACTS_SQL).fetchall())
    assert_same_rows(spark_rows(loaded.drop("id")), expected)
    dupes = loaded.groupBy("session", "id").count().where("count > 1").count()
    assert dupes == 0 and loaded.where(F.col("id").isNull()).count() == 0
