"""Remove lines that occurred earlier in the corpus, up to one changed word.

Lines are equal if their words are; each character of a script without spaces is a word.
Built-in functions only. A line that lacks one word, or has one more or one other,
shares a deletion variant with the line it was made from: both are equal once that
word is taken out. Lines emit these variants as hashed keys, equal keys meet in an
aggregation that keeps the earliest line, and the words of the pair are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.scripts import UNSPACED
from pitwall.llm.store import saved

# Lines with fewer words are compared whole only: one other word makes another phrase of them.
MIN_WORDS = 5
BLOCK = 16
# Kinds of keys, kept in the two low bits: a word replaced, a word taken out, the whole line.
REPLACED, SHORTENED, WHOLE = range(3)


def _lines(text: str) -> Column:
    """The lines of a text, with spaces around each character of a script that has none."""
    # Most texts have no character from Thai upwards, which one range finds out faster than the many.
    spaced = F.when(F.col(text).rlike("[\u0e00-\U0003ffff]"), F.regexp_replace(text, f"([{UNSPACED}])", " $1 "))
    return F.split(F.coalesce(spaced, F.col(text)), "\n")


def _words(line: Column | str) -> Column:
    return F.filter(F.split(line, r"\s+"), lambda w: w != "")


def _key(kind: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(kind == REPLACED), *parts).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(kind))


def _variant_keys(w: Column, n: Column) -> Column:
    """Keys of a line with word hashes ``w``: one per word taken out, by place and regardless of it, and of the whole line.

    Everything before and after a block of words enters as a running hash, so a
    variant costs one block, not one line.
    """
    last = F.floor(n / BLOCK).cast("int")

    def chain(start: int) -> Column:
        """Running hash of all words after block k, for each k; ``start`` shifts the cut by one word."""
        def longer(done: Column, k: Column) -> Column:
            so_far = F.coalesce(F.element_at(done, F.when(F.size(done) > 0, -1)), F.lit(0).cast("bigint"))
            first = (k + 1) * BLOCK + start
            return F.concat(done, F.array(F.when(first > n, so_far).otherwise(
                F.xxhash64(so_far, F.slice(w, first, F.lit(BLOCK))))))

        return F.reverse(F.aggregate(F.sequence(last, F.lit(0), F.lit(-1)), F.array().cast("array<bigint>"), longer))

    before = F.aggregate(
        F.sequence(F.lit(0), last), F.array(F.lit(0).cast("bigint")),
        lambda done, k: F.concat(done, F.array(F.xxhash64(F.element_at(done, -1), F.slice(w, k * BLOCK + 1, F.lit(BLOCK))))))
    parts = F.struct(before.alias("before"), chain(1).alias("after"), chain(0).alias("after_one_less"))
    return F.transform(F.array(parts), lambda p: F.concat(
        F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda i: _without(w, i, p))),
        F.transform(F.sequence(F.lit(0), last), lambda k: _key(
            WHOLE, n, F.get(p["before"], k), F.slice(w, k * BLOCK + 1, F.lit(BLOCK - 1)),
            F.get(p["after_one_less"], k)))))[0]


def _without(w: Column, i: Column, p: Column) -> Column:
    k = F.floor(i / BLOCK).cast("int")
    rest = [F.get(p["before"], k), F.slice(w, k * BLOCK + 1, i - k * BLOCK),
            F.slice(w, i + 2, (k + 1) * BLOCK - i - 1), F.get(p["after"], k)]
    return F.array(_key(REPLACED, i, F.size(w), *rest), _key(SHORTENED, F.size(w) - 1, *rest))


def _ends(words: str, n: Column) -> Column:
    """Hashes of a line's first and of its last half.

    One edit leaves one half untouched. The other line may have a word less, so the
    halves of a line that much shorter are listed too.
    """
    halves = [F.floor((n - less) / 2).cast("int") for less in (0, 1)]
    return F.array_distinct(F.flatten(F.array(*[F.array(
        F.xxhash64(F.lit("first"), half, F.slice(words, F.lit(1), half)),
        F.xxhash64(F.lit("last"), half, F.slice(words, n - half + 1, half))) for half in halves])))


def _one_edit(a: str, b: str) -> Column:
    """Whether two word arrays differ by at most one word replaced, added or taken out."""
    x, y = F.col(a), F.col(b)
    same = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False).cast("int")
    at = F.when(same > 0, same).otherwise(F.least(F.size(x), F.size(y)) + 1)

    def tail(words: Column, start: Column) -> Column:
        return F.slice(words, start, F.greatest(F.size(words), F.lit(1)))

    return F.when(F.size(x) == F.size(y), tail(x, at + 1) == tail(y, at + 1)) \
        .when(F.size(x) == F.size(y) + 1, tail(x, at + 1) == tail(y, at)) \
        .when(F.size(x) + 1 == F.size(y), tail(x, at) == tail(y, at + 1)).otherwise(False)


def _row(id_col: str, text_col: str) -> list[Column]:
    """What tells rows apart: the id and, where several texts share it, the text."""
    return [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body")]


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, body, line)`` for every line, counted from 0, that has an equal or near-equal one earlier.

    Earlier means a smaller id, or the same document further up. ``body`` is the text's
    hash, which tells apart and orders rows that share an id; rows equal in both are one. Blank lines are left
    alone, and lines of fewer than ``min_words`` words count only if equal. Equal lines first
    become one row. A line goes on only if its first or its last half also begins or ends
    another line, since one edit leaves one of the two untouched; this drops no pair.
    """
    every = docs.select(*_row(id_col, text_col), F.posexplode(_lines(text_col)).alias("line", "text")) \
        .withColumn("words", F.transform(_words("text"), lambda w: F.xxhash64(w))) \
        .withColumn("n", F.size("words"))
    hashed = every.select(
        F.struct("id", "body", "line").alias("at"), F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"),
        F.when(F.col("n") >= min_words, _ends("words", F.greatest("n", F.lit(min_words)))).alias("ends"),
        ((F.col("n") >= MIN_WORDS) | F.col("text").rlike(r"[^\s\p{Z}]")).alias("filled"))
    # Blank lines go here and not before: a filter below the projection would split every line twice.
    hashed = saved(hashed, "lines").where("filled")
    kinds = saved(hashed.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.min("ends").alias("ends")), "line-kinds")

    ends = kinds.select("first", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    open_kinds = ends.join(shared, "end", "left_semi").select("first").distinct()
    wanted = open_kinds.groupBy("first.id", "first.body").agg(F.collect_list("first.line").alias("lines"))
    texts = docs.select(*_row(id_col, text_col), _lines(text_col).alias("text"))
    candidates = saved(
        texts.join(wanted, ["id", "body"]).select("id", "body", F.explode("lines").alias("line"), "text")
        .select(F.struct("id", "body", "line").alias("at"), _words(F.get("text", F.col("line"))).alias("words")), "line-candidates")

    keys = candidates.select("at", F.transform("words", lambda w: F.xxhash64(w)).alias("w"), F.size("words").alias("n")) \
        .select("at", F.explode(F.array_distinct(_variant_keys(F.col("w"), F.col("n")))).alias("key")) \
        .select("at", F.col("key").bitwiseAND(F.lit(-4)).alias("key"), F.col("key").bitwiseAND(F.lit(3)).alias("kind"))
    keys = saved(keys, "line-variants")
    first_of = [F.min(F.when(F.col("kind") == kind, F.col("at"))).alias(f"first{kind}") for kind in (REPLACED, SHORTENED, WHOLE)]
    earliest = keys.groupBy("key").agg(*first_of, F.count(F.lit(1)).alias("n")).where("n > 1")
    before = F.when(F.col("kind") == REPLACED, F.col(f"first{REPLACED}")) \
        .when(F.col("kind") == WHOLE, F.col(f"first{SHORTENED}")).otherwise(F.col(f"first{WHOLE}"))
    pairs = keys.join(earliest, "key").select("at", before.alias("before")).where("before < at").distinct()
    near = pairs.join(candidates, "at") \
        .join(candidates.select(F.col("at").alias("before"), F.col("words").alias("other")), "before") \
        .where(_one_edit("words", "other")).select(F.col("at").alias("first")).distinct().withColumn("near", F.lit(True))
    decided = saved(kinds.select("h1", "h2", "first").join(near, "first", "left"), "line-decisions")
    return hashed.select("at", "h1", "h2").join(decided, ["h1", "h2"]) \
        .where(F.col("near") | (F.col("at") != F.col("first"))).select("at.*")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                        count_col: str = "lines_removed") -> DataFrame:
    """The documents without their repeated lines, and the number taken out as ``count_col``.

    A null text stays null, and rows without an id stay as they are. Of rows that share an
    id, each loses its own repeated lines; those that also share the text stay alike. A
    column ``count_col`` of the input is replaced.
    """
    gone = repeated_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, min_words) \
        .groupBy(F.col("id").alias("_id"), F.col("body").alias("_body")).agg(F.collect_set("line").alias("_gone"))
    lines = F.split(text_col, "\n")
    left = F.filter(lines, lambda text, i: ~F.array_contains("_gone", i))
    out = docs.join(gone, (docs[id_col] == gone["_id"]) & (F.xxhash64(docs[text_col]) == gone["_body"]), "left")
    return out.withColumn(count_col, F.coalesce(F.size("_gone"), F.lit(0))) \
        .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))) \
        .drop("_id", "_body", "_gone")
