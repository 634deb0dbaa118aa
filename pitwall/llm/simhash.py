"""SimHash near-duplicates: all fingerprints within a few bits, grouped by reachability."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.bit_slices import near_links
from pitwall.llm.store import saved
from pitwall.operators.components import connected_components

# Larger buckets are compared as pairs of parts of about this size, each pair in a task of its own choice.
PART = 8_192


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles (repeats count), as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes (seed 42). A text with fewer words
    is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    hashed = [xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:])]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 50_000):
        part = np.array(hashed[at:at + 50_000], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashed), bitorder="little").view("<u8")[0])


def fingerprint_of(text: str = "text", words_per_shingle: int = 4) -> Column:
    """A bigint column with the bits of each whole text's fingerprint."""
    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            prints = np.array([fingerprint(t, words_per_shingle) for t in batch], np.uint64)
            yield pd.Series(prints.view(np.int64), index=batch.index)

    return simhash(F.col(text))


def _masks(radius: int) -> list[int]:
    """Bit masks of every two of ``radius`` + 2 bands: numbers within the radius agree on at least one mask."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    bands = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(bands, 2))]


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(src, dst)`` that join all distinct fingerprints ``print`` within ``radius`` bits.

    Fingerprints that agree on two bands meet in a bucket and are compared bit-sliced.
    A bucket of more than ``PART`` is split: each pair of its parts is a cell of its
    own, so no task holds the whole bucket and no pair is lost.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(_masks(radius))])).alias("bucket")
    banded = prints.select("print", keys).select("print", "bucket.*")
    large = saved(banded.groupBy("mask", "bits").count().where(F.col("count") > PART)
                  .select("mask", "bits", F.ceil(F.col("count") / PART).cast("int").alias("parts")), "large-buckets")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = banded.join(large, ["mask", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", part) \
        .select("mask", "bits", "print", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.least(other, F.col("part")) * F.lit(1 << 31).cast("bigint")
            + F.greatest(other, F.col("part")))).alias("cell"))

    def compare(batches):
        rest = None
        for batch in chain(batches, [None]):
            columns = [] if batch is None else [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(p) for p in zip(rest, columns)] if columns else rest
            if not columns or not len(columns[0]):
                continue
            mask, bits, cell, numbers = columns
            new = (np.diff(mask) != 0) | (np.diff(bits) != 0) | (np.diff(cell) != 0)
            group = np.concatenate([[0], np.cumsum(new)])
            whole = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            rest = [c[whole:] for c in columns]
            a, b = near_links(group[:whole], numbers[:whole].view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[a]), pa.array(numbers[b])], ["src", "dst"])

    return cells.select("mask", "bits", "cell", "print").repartition("mask", "bits", "cell") \
        .sortWithinPartitions("mask", "bits", "cell").mapInArrow(compare, "src bigint, dst bigint")


def near_duplicate_groups(rows: DataFrame, id_col: str = "doc_id", radius: int = 4) -> DataFrame:
    """``(print, component_id, component)`` for every distinct fingerprint in ``rows`` (``print`` and an id).

    ``component`` names the group; ``component_id`` is the smallest id among all rows whose fingerprints are
    reachable by steps of at most ``radius`` bits, null if none has an id. Equal
    fingerprints meet map-side first, so a text that fills much of the table is one row here.
    """
    distinct = saved(rows.groupBy("print").agg(F.min(id_col).alias("first")), "prints")
    linked = connected_components(fingerprint_links(distinct.select("print"), radius))
    rooted = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("component", F.coalesce("component", "print"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    return saved(rooted.join(smallest, "component").select("print", "component_id", "component"), "groups")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents with one row left of each near-duplicate group: that with the smallest id.

    Rows are told apart by their place in a stored copy, so rows repeated with all
    their columns still leave exactly one. Documents without an id give way to those
    with one. Columns come back as they were.
    """
    stored = saved(docs.select(F.struct("*").alias("doc"), fingerprint_of(text_col, words_per_shingle).alias("print")),
                   "fingerprinted").select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("place"))
    rows = stored.select("print", "place", F.col("doc")[id_col].alias("id"))
    groups = near_duplicate_groups(rows, "id", radius)
    first = rows.join(groups, "print").groupBy("component") \
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "place"))["place"].alias("place"))
    return stored.join(first, "place", "left_semi").select("doc.*")
