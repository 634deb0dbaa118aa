"""Suggest codes for names that the code maps miss, by their distance to names that have one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.loader import Sheets

# Sheet column and map of each kind of name.
KINDS = ("track", "driver", "team")


def plain_name(name: str) -> Column:
    """A name as it is compared: in lower case, without outer spaces."""
    return F.lower(F.trim(F.col(name)))


def sheet_names(sheets: Sheets) -> DataFrame:
    """``kind, name``: every distinct track, driver and team cell of both sheets."""
    cells = F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in KINDS]))
    return sheets.quali_rows.select(cells).unionByName(sheets.race_rows.select(cells)).dropna().distinct()


def coded_names(sheets: Sheets) -> DataFrame:
    """``kind, name, code``: the map names that have a code, with the one that a load gives them."""
    maps = dict(zip(KINDS, (sheets.resolved_tracks, sheets.resolved_drivers, sheets.resolved_teams)))
    return reduce(DataFrame.unionByName, [m.select(F.lit(kind).alias("kind"), "name", "code").where("code <> ''")
                                          for kind, m in maps.items()])


def _pairs_of_letters(names: DataFrame) -> DataFrame:
    """``kind, plain, pair``: the distinct pairs of neighbouring characters of each name, its ends marked."""
    marked = F.concat(F.lit("\u0002"), "plain", F.lit("\u0003"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("plain") + 1), lambda i: F.substring(marked, i, F.lit(2)))
    return names.select("kind", "plain", F.explode(F.array_distinct(pairs)).alias("pair"))


def close_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``kind, plain, near, distance``: all pairs of a name and a known one of its kind within ``edits`` changes.

    Both tables hold distinct ``(kind, plain)``. An edit takes away at most two pairs of
    neighbouring characters, so of any two close names, each lacks at most ``2 * edits`` pairs
    of the other. If the pairs of every name are ranked by how rare they are among the
    known names, two close names share one of their first ``2 * edits + 1``: only names
    that meet on such a rare pair are compared. Names with fewer pairs than that, which
    are very short or repeat themselves, also meet each other.
    """
    first = 2 * edits + 1
    common = _pairs_of_letters(known).groupBy("kind", "pair").agg(F.count(F.lit(1)).alias("names"))

    def index(rows: DataFrame) -> DataFrame:
        ranked = _pairs_of_letters(rows).join(common, ["kind", "pair"], "left").groupBy("kind", "plain").agg(
            F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "pair"))), 1, first)
            .alias("rare"))
        keys = F.when(F.size("rare") < first, F.concat("rare.pair", F.array(F.lit("")))).otherwise(F.col("rare.pair"))
        return ranked.select("kind", "plain", F.explode(keys).alias("pair"))

    met = index(names).join(index(known).withColumnRenamed("plain", "near"), ["kind", "pair"]) \
        .where(F.abs(F.length("plain") - F.length("near")) <= edits).select("kind", "plain", "near").distinct()
    return met.withColumn("distance", F.levenshtein("plain", "near", edits)).where("distance >= 0")


def suggest_codes(names: DataFrame, sheets: Sheets, edits: int = 2) -> DataFrame:
    """``kind, name, suggestion, code, distance`` for the ``names`` (``kind, name``) without a code.

    Suggestions are all coded names of the kind at the smallest distance, if that is at
    most ``edits`` inserted, deleted or replaced characters; case and outer spaces don't
    count. A name without any has one row of nulls.
    """
    known = coded_names(sheets).withColumn("plain", plain_name("name"))
    missed = names.dropna().distinct().join(known.select("kind", "name"), ["kind", "name"], "left_anti") \
        .withColumn("plain", plain_name("name"))
    near = close_names(missed.select("kind", "plain").distinct(), known.select("kind", "plain").distinct(), edits)
    nearest = near.withColumn("least", F.min("distance").over(Window.partitionBy("kind", "plain"))) \
        .where("distance = least").drop("least")
    found = nearest.join(known.select("kind", F.col("plain").alias("near"), F.col("name").alias("suggestion"), "code"),
                         ["kind", "near"]).drop("near")
    return missed.join(found, ["kind", "plain"], "left").select("kind", "name", "suggestion", "code", "distance")
