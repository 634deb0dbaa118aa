"""From position samples to classifications.

A driver's final place in a session is the position of their last sample in
arrival order (highest ``seq``); measurement time plays no part. Finals are
packed into an array whose 1-based index is the place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Substrings that pick the qualifying and race session of a meeting
# (case-sensitive, so "Sprint Qualifying" counts as qualifying).
QUALIFYING_MARK = "Qualifying"
RACE_MARK = "Race"


def final_positions(samples: DataFrame, latest: str | Column = "seq") -> DataFrame:
    """One row per (session_key, driver_number), null driver numbers skipped:
    ``final`` (position of the sample with the highest ``latest``, possibly null),
    ``last_seq``, ``first_seq`` and ``samples``.

    Partial aggregation runs map-side, so the hot session of the feed shrinks
    to one row per driver per input partition before the shuffle.
    """
    return samples.where(F.col("driver_number").isNotNull()) \
        .groupBy("session_key", "driver_number").agg(
            F.max_by("position", latest).alias("final"),
            F.max("seq").alias("last_seq"),
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("samples"),
        )


def kept_finals(finals: DataFrame) -> DataFrame:
    """Finals that can take a place: non-null and at least 1."""
    return finals.where(F.col("final").isNotNull() & (F.col("final") >= 1))


def resolve_clashes(finals: DataFrame, group: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per (group, place): the claimant whose first sample came latest.

    ``finals`` needs ``final``, ``first_seq`` and ``driver_number``; the
    winner's ``driver_number`` becomes ``element``, and each ``carry`` column
    is taken from the same winner. One ``max_by`` per column keeps every
    buffer fixed-width, so the aggregation stays hash-based.
    """
    return kept_finals(finals).groupBy(*group, F.col("final").alias("place")).agg(
        F.max_by("driver_number", "first_seq").alias("element"),
        *[F.max_by(c, "first_seq").alias(c) for c in carry])


def pack_places(placed: DataFrame, group: Sequence[str], place: str = "place",
                element: str = "element", out: str = "positions") -> DataFrame:
    """Pack one row per (group, place) into an array indexed by place.

    The array is as long as the largest place; places nobody holds are null.
    Places must be unique per group (see :func:`resolve_clashes`). Each group
    collects only its own classification, at most one entry per driver.
    """
    grouped = placed.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(place).cast("int"), F.col(element)))).alias("_m"),
        F.max(place).cast("int").alias("_n"),
    )
    packed = F.transform(F.sequence(F.lit(1), F.col("_n")), lambda i: F.try_element_at(F.col("_m"), i))
    return grouped.select(*group, packed.alias(out))


def pack_classifications(finals: DataFrame, group: Sequence[str], kinds: Sequence[str] | None = None,
                         carry: Sequence[str] = ()) -> DataFrame:
    """Clash resolution and packing in one aggregation per group.

    ``finals`` holds one row per driver and session with ``final``,
    ``first_seq``, ``driver_number``, the ``carry`` columns and, when
    ``kinds`` is given, a ``kind`` column. Each group collects its kept finals
    (at most the field of its sessions), sorts them by place and latest first
    appearance, keeps the first claimant of each place, and lays the winners
    out by place. Output: ``group`` plus one array column per kind
    (``positions`` without kinds); element fields are ``driver_id`` and the
    ``carry`` columns, or the bare driver number when nothing is carried.
    """
    fields = [F.col("final").cast("int").alias("place"), (-F.col("first_seq")).alias("neg_first"),
              F.col("driver_number").alias("driver_id"), *[F.col(c) for c in carry]]
    if kinds is not None:
        fields.insert(0, F.col("kind"))
    grouped = kept_finals(finals).groupBy(*group).agg(F.collect_list(F.struct(*fields)).alias("_c"))

    def element(x: Column) -> Column:
        if not carry:
            return x["driver_id"]
        return F.struct(x["driver_id"].alias("driver_id"), *[x[c].alias(c) for c in carry])

    def ordered(candidates: Column) -> Column:
        return F.array_sort(F.transform(candidates, lambda x: F.struct(
            x["place"].alias("place"), x["neg_first"].alias("neg_first"), element(x).alias("e"))))

    def packed(name: str) -> Column:
        # ``name`` is an already sorted column, so the lambda below reads it
        # instead of sorting again for every element.
        arr = F.col(name)
        winners = F.filter(arr, lambda x, i: (i == 0) | (arr[i - 1]["place"] != x["place"]))
        by_place = F.map_from_entries(F.transform(winners, lambda x: F.struct(x["place"], x["e"])))
        length = F.element_at(arr, -1)["place"]
        laid_out = F.transform(F.sequence(F.lit(1), length), lambda i: F.try_element_at(by_place, i))
        return F.when(F.size(arr) > 0, laid_out)

    if kinds is None:
        sorted_ = grouped.select(*group, ordered(F.col("_c")).alias("_o"))
        return sorted_.select(*group, packed("_o").alias("positions"))

    def of_kind(kind: str) -> Column:
        return F.filter(F.col("_c"), lambda x: x["kind"] == F.lit(kind))

    sorted_ = grouped.select(*group, *[ordered(of_kind(k)).alias(f"_o_{k}") for k in kinds])
    return sorted_.select(*group, *[packed(f"_o_{k}").alias(k) for k in kinds])


def pick_sessions(meetings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per distinct meeting_key: the first session (lowest seq) whose name contains
    ``Qualifying``, and the first containing ``Race``; null when none matches.
    """
    return pick_sessions_by(meetings, sessions, {
        "quali_session_key": F.col("session_name").contains(QUALIFYING_MARK),
        "race_session_key": F.col("session_name").contains(RACE_MARK),
    })


def pick_sessions_by(meetings: DataFrame, sessions: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Per distinct meeting_key, one column per rule: the session_key of the
    meeting's lowest-seq session matching the rule, or null."""
    chosen = sessions.groupBy("meeting_key").agg(
        *[F.min(F.when(hit, F.struct("seq", "session_key")))["session_key"].alias(name)
          for name, hit in rules.items()])
    keys = meetings.select("meeting_key").distinct()
    return keys.join(chosen, "meeting_key", "left")


def chosen_sessions_long(picked: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """``(meeting_key, kind, session_key)`` per picked column, nulls kept.

    ``kinds`` maps each kind to its picked column (default: qualifying and race).
    """
    if kinds is None:
        kinds = {"qualifying": "quali_session_key", "race": "race_session_key"}
    return picked.select(
        "meeting_key",
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(col).alias("session_key")) for kind, col in kinds.items()
        ])).alias("_k"),
    ).select("meeting_key", "_k.kind", "_k.session_key")
