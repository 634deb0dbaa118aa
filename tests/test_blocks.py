"""The block-wise prefix computations agree with brute force when inputs span many blocks."""

from __future__ import annotations

import os
import random
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.operators.classification import final_positions, pack_classifications
from pitwall.operators.ordering import running_max_before, sequential_ids
from pitwall.plans.feeds import late_samples
from pitwall.sources.tables import Tables
from tests.conftest import assert_same_rows, data_root, spark_rows


def test_late_samples_with_small_blocks_match_brute_force(spark):
    samples = Tables(spark, os.path.join(data_root(), "sf0.001")).position_samples
    ordered = sorted(samples.select("seq", "session_key", "driver_number", "date").collect(), key=lambda r: r.seq)
    expected = []
    latest: dict[str, object] = {}
    for row in ordered:
        before = latest.get(row.session_key)
        if before is not None and before > row.date:
            expected.append((row.seq, row.session_key, row.driver_number, row.date,
                             (before - row.date) // timedelta(microseconds=1)))
        latest[row.session_key] = row.date if before is None else max(before, row.date)
    for block in (7, 101, 1 << 20):
        got = late_samples(samples, block_rows=block)
        assert_same_rows(spark_rows(got.select("seq", "session_key", "driver_number", "date", "lateness_us")),
                         spark_rows(spark.createDataFrame(expected, got.schema)))


def test_running_max_handles_blocks_without_earlier_rows(spark):
    rows = [(s, k, v) for k, s, v in [("a", 1, 5), ("a", 2, 3), ("a", 9, 4), ("b", 3, 1), ("b", 20, 7), ("a", 30, 6)]]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    got = {r.seq: r.m for r in running_max_before(df, "k", "seq", "v", "m", block_rows=4).collect()}
    assert got == {1: None, 2: 5, 9: 5, 3: None, 20: 1, 30: 5}


def test_sequential_ids_with_small_blocks_are_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = []
    for f in ["b.csv", "a.csv", "c.csv"]:
        for line in range(2, 2 + rng.randint(5, 40)):
            rows.extend([(f, line, f"{f}:{line}")] * rng.choice([1, 1, 1, 2, 3]))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "file_name string, line_no int, v string")
    got = sorted((r.id, r.file_name, r.line_no) for r in sequential_ids(df, "file_name", "line_no", start=100,
                                                                        block_lines=4).collect())
    expected = sorted((f, line) for f, line, _ in rows)
    assert [i for i, _, _ in got] == list(range(101, 101 + len(rows)))
    assert [(f, line) for _, f, line in got] == expected


def test_sequential_ids_over_many_small_files(spark):
    rows = [(f"sheet{n:04d}.csv", line) for n in range(2_000) for line in (2, 3)] + [(None, 2), ("sheet0000.csv", None)]
    df = spark.createDataFrame(rows, "file_name string, line_no int").repartition(7)
    got = [(r.file_name, r.line_no) for r in sequential_ids(df, "file_name", "line_no").orderBy("id").collect()]
    assert got == sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))
    assert sequential_ids(df.limit(0), "file_name", "line_no").count() == 0


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-1, 8))), min_size=1, max_size=30))
def test_packing_matches_a_plain_replay(spark, moves):
    samples = spark.createDataFrame([(i, "s", d, p) for i, (d, p) in enumerate(moves)],
                                    "seq long, session_key string, driver_number int, position int")
    final: dict[int, int | None] = {}
    first: dict[int, int] = {}
    for i, (d, p) in enumerate(moves):
        final[d] = p
        first.setdefault(d, i)
    by_place: dict[int, int] = {}
    for d, p in final.items():
        if p is not None and p >= 1 and (p not in by_place or first[d] > first[by_place[p]]):
            by_place[p] = d
    expected = [by_place.get(i) for i in range(1, max(by_place) + 1)] if by_place else None
    got = pack_classifications(final_positions(samples), ["session_key"]).collect()
    assert (list(got[0].positions) if got and got[0].positions is not None else None) == expected \
        or (expected is None and not got)


def test_numbering_by_first_with_small_blocks(spark):
    rng = random.Random(5)
    seqs = rng.sample(range(10_000), 300)
    rows = [(rng.choice([2030, 2031, None]), s) for s in seqs]
    df = spark.createDataFrame(rows, "year int, seq long")
    from pitwall.operators.ordering import number_by_first
    got = {(r.year, r.seq): r.n for r in number_by_first(df, ["year"], "seq", "n", block_rows=16).collect()}
    expected = {}
    for year in (2030, 2031, None):
        for i, s in enumerate(sorted(s for y, s in rows if y == year), start=1):
            expected[(year, s)] = i
    assert got == expected


def test_rank_desc_shares_ranks_on_ties(spark):
    from pitwall.operators.ordering import rank_desc
    df = spark.createDataFrame([(1, "a", 10), (1, "b", 25), (1, "c", 10), (1, "d", 0), (2, "e", 3)],
                               "year int, who string, points long")
    got = {r.who: r.rank for r in rank_desc(df, ["year"], "points", "rank").collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "d": 4, "e": 1}
