"""How conversations share their openings: a trie of turns, with totals over every subtree.

Subtree totals come from an Euler tour. Every node has an enter and an exit arc, and each
arc names the next one, so the tour is a linked list. Ranking the list gives the sum of
values from each arc to the tour's end; a subtree's total is the difference between its
node's two arcs.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pitwall.llm.store import saved
from pitwall.operators.ordering import numbered

# Neighbouring nodes whose arcs one step joins in memory (about 64 bytes each).
CHUNK = 1 << 18
_HOPS = "node bigint, enter_next bigint, enter_sums array<bigint>, exit_next bigint, exit_sums array<bigint>"


@dataclass
class PrefixTrie:
    """``nodes``, one row per distinct opening, and ``ends``, the node where each conversation stops.

    Nodes have ``key`` (which ``ends`` refers to), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``: the text
    bytes that members need not repeat, summed over the subtree.
    """

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn its ``depth``, and the 128-bit digests of the opening up to it (``key``) and before it (``parent``).

    An opening's digest is the exclusive-or of its turns' hashes, each with its depth, so
    that a very long conversation can be digested in parts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    said = [F.coalesce(F.col("role"), F.lit("")), text]
    narrow = turns.select("conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
                          F.octet_length(text).cast("bigint").alias("bytes"))
    rows = numbered(narrow, ["conv_id"], ["turn", "a", "b"], "depth").withColumn("depth", F.col("depth") + 1)
    for half, seed in (("x", 2), ("y", 3)):
        rows = rows.withColumn(half, F.xxhash64(F.lit(seed), "depth", "a", "b"))
    earlier = Window.partitionBy("conv_id").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "file").agg(F.bit_xor("x").alias("x0"), F.bit_xor("y").alias("y0")) \
        .select("conv_id", "file", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("x0", "y0")])
    inside = Window.partitionBy("conv_id", "file").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    whole = rows.join(parts, ["conv_id", "file"]).withColumns(
        {f"{c}1": F.col(f"{c}0").bitwiseXOR(F.bit_xor(c).over(inside)) for c in ("x", "y")})
    return whole.select("conv_id", "depth", "bytes", F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")).alias("key"),
                        F.struct(F.col("x1").bitwiseXOR(F.col("x")).alias("x"), F.col("y1").bitwiseXOR(F.col("y")).alias("y")).alias("parent"))


def _shorten(batches, size: int):
    """Follow the arcs of neighbouring nodes: for each arc, the first arc outside the chunk and the sums until there."""
    def chunks():
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    for chunk in chunks():
        node = chunk["node"].to_numpy()
        following = np.stack([chunk["enter_next"].to_numpy(), chunk["exit_next"].to_numpy()], axis=1).ravel()
        value = np.zeros((len(following), 2), np.int64)
        value[::2, 0], value[::2, 1] = chunk["leaf"].to_numpy(), chunk["saved"].to_numpy()
        place = np.minimum(np.searchsorted(node, following >> 1), len(node) - 1)
        inside = node[place] == following >> 1
        here = np.arange(len(following))
        last = np.where(inside, 2 * place + (following & 1), here)
        sums = np.where(inside[:, None], value, 0)
        while (last[last] != last).any():
            sums += sums[last]
            last = last[last]
        sums += value[last]
        out = following[last]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(sums[k::2].ravel()), 2).cast(pa.list_(pa.int64())) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(out[::2]), lists[0], pa.array(out[1::2]), lists[1]],
                                         ["node", "enter_next", "enter_sums", "exit_next", "exit_sums"])


def _plus(a: str, b: str):
    return F.when(F.col(b).isNull(), F.col(a)).otherwise(F.zip_with(a, b, lambda x, y: x + y))


def subtree_sums(tour: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``node, sums`` from ``node, enter_next, exit_next, leaf, saved``: both values summed over each node's subtree.

    Arc ``2 * node`` enters a node and ``2 * node + 1`` leaves it; the tour's last arc has
    next arc -2. First, arcs of nodes with neighbouring numbers are joined in memory. Only
    arcs that another chunk leads to remain, and pointer jumping ranks those: each
    round, every arc skips to where its next arc leads, which halves the steps left.
    """
    hops = saved(tour.repartitionByRange("node").sortWithinPartitions("node")
                 .mapInArrow(lambda batches: _shorten(batches, chunk), _HOPS), "hops")
    arcs = hops.select(F.inline(F.array(
        F.struct((F.col("node") * 2).alias("arc"), F.col("enter_next").alias("next"), F.col("enter_sums").alias("sums")),
        F.struct((F.col("node") * 2 + 1).alias("arc"), F.col("exit_next").alias("next"), F.col("exit_sums").alias("sums")))))
    reached = hops.select(F.explode(F.array("enter_next", "exit_next")).alias("arc")).where("arc >= 0").distinct()
    left = saved(arcs.join(reached, "arc"), "arcs")
    while not left.where("next >= 0").isEmpty():
        ahead = left.select(F.col("arc").alias("next"), F.col("next").alias("later"), F.col("sums").alias("more"))
        left = saved(left.join(ahead, "next", "left").select(
            "arc", F.coalesce("later", "next").alias("next"), _plus("sums", "more").alias("sums")), "arcs")
    for side in ("enter", "exit"):
        hops = hops.join(left.select(F.col("arc").alias(f"{side}_next"), F.col("sums").alias(f"{side}_more")),
                         f"{side}_next", "left").withColumn(f"{side}_sums", _plus(f"{side}_sums", f"{side}_more"))
    return hops.select("node", F.zip_with("enter_sums", "exit_sums", lambda a, b: a - b).alias("sums"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all openings of ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, ties in a fixed order; a null role or text
    counts as empty. ``conversations`` lists the ids (``conv_id``), and is needed only where
    some have no turns: these end at the root, which all conversations share. Without
    conversations there are no nodes. Rows without ``conv_id`` belong to none and are left out.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    ids = (turns if conversations is None else conversations).select("conv_id").dropna().distinct()
    openings = saved(_prefixes(turns), "openings")
    origin = F.struct(F.lit(0).cast("bigint").alias("x"), F.lit(0).cast("bigint").alias("y"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0") \
        .select(origin.alias("key"), F.lit(None).cast("struct<x: bigint, y: bigint>").alias("parent"),
                F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("bytes"))
    opened = openings.groupBy("key").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.any_value("bytes").alias("bytes"))
    # A conversation's own nodes get neighbouring numbers, and most arcs lead to neighbours.
    nodes = numbered(root.unionByName(opened), [], ["conv_id", "depth"], "node").drop("file")
    above = nodes.select(F.col("key").alias("parent"), F.col("node").alias("parent_node"),
                         F.col("conv_id").alias("parent_conv_id"))
    family = numbered(nodes.join(above, "parent", "left"), ["parent_node"], ["node"], "place").drop("file")
    siblings = family.select("parent_node", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    eldest = family.where("place = 0").select(F.col("parent_node").alias("node"), F.col("node").alias("child"))
    children = family.groupBy(F.col("parent_node").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    linked = saved(family.join(siblings, ["parent_node", "place"], "left").join(eldest, "node", "left")
                   .join(children, "node", "left"), "linked")
    sums = subtree_sums(linked.select(
        "node", F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("enter_next"),
        F.coalesce(F.col("sibling") * 2, F.col("parent_node") * 2 + 1, F.lit(-2)).alias("exit_next"),
        F.col("child").isNull().cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))
    totals = linked.join(sums, "node").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("sums")[0].alias("n_leaves"), F.col("sums")[1].alias("saved_bytes"))
    last = openings.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    return PrefixTrie(totals, ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("key", origin).alias("key")))


def joined_digests(rows: DataFrame, key: str, value: str, part: int = 10_000) -> DataFrame:
    """``key, sha256``: the digest of each key's values in ascending order, as text joined by commas.

    Values are joined in parts of bounded size, wherever they lie; a key's digest then reads
    its parts one after another, so a key with very many values fills no task's memory.
    """
    parts = numbered(rows.select(key, value), [key], [value]).groupBy(key, F.floor(F.col("position") / part).alias("part")) \
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(value)), lambda v: v.cast("string")), ",").alias("text"))

    def digest(batches):
        running = None
        for batch in chain(batches, [None]):
            done = []
            for row in [None] if batch is None else batch.to_pylist():
                if running and row and row["part"]:
                    running[1].update(b"," + row["text"].encode())
                    continue
                if running:
                    done.append({"key": running[0], "sha256": running[1].hexdigest()})
                running = row and (row["key"], sha256(row["text"].encode()))
            if done:
                yield pa.RecordBatch.from_pylist(done, pa.schema([("key", kind), ("sha256", pa.string())]))

    kind = to_arrow_type(rows.schema[key].dataType)
    return parts.select(F.col(key).alias("key"), "part", "text").repartition("key").sortWithinPartitions("key", "part") \
        .mapInArrow(digest, f"key {rows.schema[key].dataType.simpleString()}, sha256 string").withColumnRenamed("key", key)
