"""A Merkle manifest of a data set: one root, and for every row a witness that proves it belongs.

Rows form a tree per group, and the groups' roots form a tree above those. Trees grow
by appends: a node joins the open run of its level, the witnesses below it wait there,
and they gain a step when the run is complete. A task appends one aligned block of
rows; the blocks' roots are then appended in the same way, until one is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.store import saved
from pitwall.operators.ordering import numbered

ARITY = 8

_STEPS = "array<struct<left: string, right: string>>"
_STEPS_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of a row's values: each as its length in UTF-8 bytes, a colon and its text, null as ``-``."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-"))
                             for p in parts]), 256)


class GrowingTree:
    """A Merkle tree that takes appends and keeps every witness up to date.

    ``append`` returns the new node's witness, a list that later appends extend: one
    ``(left, right)`` step per level, the joined digests of the siblings on either side.
    """

    def __init__(self, arity: int = ARITY):
        self._arity = arity
        self._open: list[list[tuple[str, list[list]]]] = []

    def append(self, digest: str) -> list[tuple[str, str]]:
        witness: list[tuple[str, str]] = []
        self._add(0, digest, [witness])
        return witness

    def _add(self, level: int, digest: str, below: list[list]) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, below))
        if len(self._open[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        joined, width = "".join(digest for digest, _ in run), len(run[0][0])
        for i, (_, below) in enumerate(run):
            step = (joined[:i * width], joined[(i + 1) * width:])
            for witness in below:
                witness.append(step)
        self._add(level + 1, sha256(joined.encode()).hexdigest(), list(chain.from_iterable(b for _, b in run)))

    def close(self, levels: int) -> str:
        """Complete all open runs below height ``levels`` and return the root there."""
        for level in range(levels):
            if level < len(self._open) and self._open[level]:
                self._complete(level)
        return self._open[levels][0][0]


def height(nodes: int) -> int:
    """Levels above ``nodes`` leaves until one node is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def _append_blocks(batches, levels: int):
    """Runs of up to ``ARITY`` nodes with the steps that their block adds above them, and each block's root.

    Input is sorted by key, block and place. A block of a key with several is completed to its full height.
    """
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = pa.concat_tables([*([] if rest is None else [rest]), pa.Table.from_batches([batch])])
        if rest is None or not rest.num_rows:
            continue
        firsts = rest["first"].to_numpy().nonzero()[0].tolist()
        whole = rest.num_rows if batch is None else firsts[-1]
        if not whole:
            continue
        now, rest = rest.slice(0, whole), rest.slice(whole)
        node = now["node"].combine_chunks()
        digests, totals = node.field("digest").to_pylist(), now["total"].to_pylist()
        cuts, steps, roots = [0], [], []
        for start, end in zip(firsts, [*firsts[1:], whole]):
            if start == whole:
                break
            tree, total = GrowingTree(), totals[start]
            for at in range(start, end, ARITY):
                cuts.append(min(at + ARITY, end))
                run = digests[at:cuts[-1]]
                steps.append(tree.append(run[0] if total == 1 else sha256("".join(run).encode()).hexdigest()))
                roots.append(None)
            roots[-1] = tree.close(levels - 1 if total > ARITY ** levels else max(height(total), 1) - 1)
        at = pa.array(cuts[:-1], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*[now[c].combine_chunks().take(at) for c in ("key", "block", "total")],
             pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), node),
             pa.array([[{"left": a, "right": b} for a, b in s] for s in steps], _STEPS_ARROW), pa.array(roots, pa.string())],
            ["key", "block", "total", "nodes", "steps", "root"])


def _grow(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Each node of ``(key, position, total, node)`` with its witness in its key's tree, and each key's root.

    ``node`` is a struct with a ``digest``; ``total`` counts the key's nodes. The steps of a
    block are stored once for every run, and the blocks' roots grow a tree in the same way.
    """
    size = ARITY ** levels
    types = {f.name: f.dataType.simpleString() for f in nodes.schema}
    runs = saved(
        nodes.withColumn("block", F.floor(F.col("position") / size)).withColumn("first", F.col("position") % size == 0)
        .repartition("key", "block").sortWithinPartitions("key", "block", "position")
        .select("key", "block", "total", "first", "node")
        .mapInArrow(lambda batches: _append_blocks(batches, levels),
                    f"key {types['key']}, block bigint, total bigint, nodes array<{types['node']}>, steps {_STEPS}, "
                    "root string"), "runs")
    blocks = runs.where(F.col("root").isNotNull()).select(
        "key", F.col("block").alias("position"), F.ceil(F.col("total") / size).alias("total"),
        F.struct(F.col("root").alias("digest"), F.struct("key", "block").alias("of")).alias("node"))
    digests = F.transform("nodes", lambda n: n["digest"])
    own = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("place")), "").alias("left"),
                   F.array_join(F.slice(digests, F.col("place") + 2, F.lit(ARITY)), "").alias("right"))
    witness = F.when(F.col("total") == 1, F.col("steps")).otherwise(F.concat(F.array(own), "steps"))
    if blocks.where("total > 1").isEmpty():
        roots = blocks.select("key", "node.digest")
    else:
        above, roots = _grow(blocks, levels)
        runs = runs.withColumn("of", F.struct("key", "block")).join(
            above.select("node.of", F.col("witness").alias("above")), "of")
        witness = F.concat(witness, "above")
    return runs.select("*", F.posexplode("nodes").alias("place", "node")) \
        .select("key", "node", witness.alias("witness")), roots


def manifest(rows: DataFrame, digest: str, group: str, order: str, levels: int = 4) -> DataFrame:
    """Every row with its group's root ``subroot``, the data set's ``root`` and its ``witness``.

    ``digest`` names the column with the rows' own digests (see :func:`row_digest`). A
    group's rows are leaves in ascending ``order``, ties by digest; null is a group, and
    comes first. Columns of the input that bear one of the three names are replaced. An
    empty table gives no rows. A task completes ``levels`` levels of a tree at a time.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    leaves = saved(rows.select(F.struct(F.col(group).alias("of")).alias("key"), F.col(order).alias("by"), F.struct(
        F.col(digest).alias("digest"), F.struct(*kept).alias("row")).alias("node"))
        .withColumn("digest", F.col("node.digest")), "leaves")
    placed = numbered(leaves, ["key"], ["by", "digest"])
    totals = leaves.groupBy("key").agg(F.count(F.lit(1)).alias("total"))
    below, subroots = _grow(placed.join(totals, "key").select("key", "position", "total", "node"), levels)
    subroots = saved(subroots, "subroots")
    groups = numbered(subroots, [], ["key"]).select(
        F.lit(0).alias("key"), "position", F.lit(subroots.count()).cast("bigint").alias("total"),
        F.struct("digest", F.col("key").alias("of")).alias("node"))
    above, root = _grow(groups, levels)
    above = above.join(root.withColumnRenamed("digest", "root"), "key").select(
        F.col("node.of").alias("key"), F.col("node.digest").alias("subroot"), "root", F.col("witness").alias("above"))
    return below.join(above, "key").select("node.row.*", "subroot", "root", F.concat("witness", "above").alias("witness"))


def folded(digest: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a row's digest and witness lead to; it equals the manifest's only for an unchanged row."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(witness, start, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def siblings(witness: str | Column = "witness") -> Column:
    """All sibling digests of a witness, level by level and left to right, as one text."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), "")
