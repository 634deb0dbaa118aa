"""Classified slots: unnesting race documents, aligning sessions, pairing drivers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A document slot as stored in JSON. Fields are read as text and cast, so 7 and
# "7" agree; an absent constructor_id reads as null.
SLOT_TEXT_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("driver_id", T.StringType()),
    T.StructField("constructor_id", T.StringType()),
]))

SLOT_SCHEMA = T.StructType([
    T.StructField("driver_id", T.IntegerType()),
    T.StructField("constructor_id", T.IntegerType()),
])


def unnest_positions(docs: DataFrame, column: str, session: str, keys: Sequence[str]) -> DataFrame:
    """One row per non-null array element: its 1-based index as ``position``.

    Malformed JSON fails the job (FAILFAST); null elements use up an index.
    """
    parsed = F.from_json(F.col(column), SLOT_TEXT_SCHEMA, {"mode": "FAILFAST"})
    exploded = docs.select(*keys, F.posexplode(parsed).alias("_pos", "_slot"))
    return exploded.where(F.col("_slot").isNotNull()).select(
        *keys,
        F.lit(session).alias("session"),
        F.col("_slot.driver_id").cast("int").alias("driver_id"),
        F.col("_slot.constructor_id").cast("int").alias("constructor_id"),
        (F.col("_pos") + 1).cast("bigint").alias("position"),
    )


def align_sessions(entries: DataFrame, race_keys: Sequence[str] = ("year", "race_id")) -> DataFrame:
    """Pair each driver's qualifying and race entry of one race.

    An equi-join on (race, driver) rather than the n x n product of two
    unnested arrays; drivers in only one session drop out.
    """
    keys = [*race_keys, "driver_id"]
    quali = entries.where(F.col("session") == "qualifying") \
        .select(*keys, F.col("position").alias("quali_position"),
                F.col("constructor_id").alias("quali_constructor_id"))
    race = entries.where(F.col("session") == "race") \
        .select(*keys, F.col("position").alias("race_position"),
                F.col("constructor_id").alias("race_constructor_id"))
    return quali.join(race, keys, "inner").withColumn(
        "positions_gained", (F.col("quali_position") - F.col("race_position")).cast("bigint"))


def pair_within(rows: DataFrame, group: Sequence[str], id_col: str = "driver_id") -> DataFrame:
    """Pairs ``a``, ``b`` of rows sharing ``group`` with ``a.id < b.id``.

    A self equi-join on the group with a residual inequality. The group is one
    team in one race, so each pairs only the few cars of that team; null group
    values never match.
    """
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns])
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in rows.columns])
    cond = [F.col(f"a_{g}") == F.col(f"b_{g}") for g in group]
    cond.append(F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))
    out = cond[0]
    for c in cond[1:]:
        out = out & c
    return a.join(b, out, "inner")
