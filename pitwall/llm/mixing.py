"""Mix sources to target weights: budgets down a tree, then whole and partial epochs of each leaf."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.store import saved

BUCKET_BITS = 12
# So many leaves at most are sent to every executor; with more, documents are shuffled by leaf.
SMALL = 100_000
Path = tuple[str | None, ...]


def share_out(budget: float, weights: Mapping[object, float], capacity: Mapping[object, float]) -> dict[object, float]:
    """Divide a budget by weight; what a full child cannot take goes to its siblings, again by weight."""
    given = dict.fromkeys(weights, 0.0)
    open_ones = {k for k in weights if weights[k] > 0 and capacity[k] > 0}
    while open_ones and budget > 1e-9:
        total = sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if budget * weights[k] / total >= capacity[k]}
        if not full:
            return given | {k: budget * weights[k] / total for k in open_ones}
        given |= {k: capacity[k] for k in full}
        budget -= sum(capacity[k] for k in full)
        open_ones -= full
    return given


def leaf_budgets(total: float, capacity: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Token budget of every leaf of the tree whose leaves are the keys of ``capacity``.

    ``weights`` holds the weight of a node, given as the path from the root, among its
    siblings; a node that is not listed weighs 1. A node never receives more than its
    leaves can supply, so a shortage is made up by the nearest siblings first, and
    reaches the next level only when all of those are full.
    """
    held: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[Path]] = defaultdict(set)
    for leaf, tokens in capacity.items():
        held[()] += tokens
        for depth in range(len(leaf)):
            held[leaf[:depth + 1]] += tokens
            children[leaf[:depth]].add(leaf[:depth + 1])
    budgets: dict[Path, float] = {(): min(total, held[()])}
    nodes: list[Path] = [()]
    for node in nodes:
        own = sorted(children[node], key=str)
        nodes += own
        budgets |= share_out(budgets[node], {c: weights.get(c, 1.0) for c in own}, held)
    return {leaf: budgets[leaf] for leaf in capacity}


def tempered_weights(tokens: Mapping[Path, float], exponent: float) -> dict[Path, float]:
    """Weights that shrink differences in size: each node's tokens to a power below 1."""
    sizes: dict[Path, float] = defaultdict(float)
    for leaf, n in tokens.items():
        for depth in range(len(leaf)):
            sizes[leaf[:depth + 1]] += n
    return {node: n ** exponent for node, n in sizes.items()}


def mix_sources(docs: DataFrame, levels: Sequence[str | Column], tokens: Column, total: float | None = None,
                weights: Mapping[Path, float] | None = None, exponent: float = 0.7, max_epochs: int = 4,
                id_col: str = "doc_id", seed: int = 11) -> DataFrame:
    """Draw about ``total`` tokens of documents so that the tree of ``levels`` meets its weights.

    ``tokens`` gives a row's size. Without ``total`` the output is as large as the
    input; without ``weights`` they follow size to the power ``exponent``. A leaf (one
    combination of level values, null included) gives whole epochs, every row once
    each, and then the prefix of one more epoch, in an order drawn from ``seed``; no
    row is used more than ``max_epochs`` times. Rows that share an id stand together
    in that order, and are taken only if all of them fit. Columns come back as they were.

    ``tokens`` is worked out once a row and stored without the documents. Token sums per leaf
    and order bucket locate where each prefix ends; only the rows of that one bucket are
    ranked. The driver holds one row per leaf. Up to ``SMALL`` leaves, documents stay where
    they are, however large a leaf is.
    """
    names = [f"level{i}" for i in range(len(levels))]
    order = F.xxhash64(F.lit(seed), id_col)
    rows = docs.select(F.struct("*").alias("doc"), order.alias("place"),
                       F.greatest(F.coalesce(tokens.cast("double"), F.lit(0.0)), F.lit(0.0)).alias("tokens"),
                       *[(F.col(v) if isinstance(v, str) else v).cast("string").alias(n) for n, v in zip(names, levels)])
    keyed = saved(rows.select("place", "tokens", *names), "row-tokens") \
        .withColumn("bucket", F.shiftrightunsigned("place", 64 - BUCKET_BITS))
    sums = saved(keyed.groupBy(*names, "bucket").agg(F.sum("tokens").alias("tokens")), "leaf-buckets")
    sizes = {tuple(r[n] for n in names): r["tokens"]
             for r in sums.groupBy(*names).agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = leaf_budgets(sum(sizes.values()) if total is None else total,
                           {leaf: n * max_epochs for leaf, n in sizes.items()},
                           tempered_weights(sizes, exponent) if weights is None else weights)
    spark = docs.sparkSession
    plan = []
    for leaf, budget in budgets.items():
        epochs = min(max_epochs, int(budget / sizes[leaf] + 1e-9)) if sizes[leaf] else 1
        plan.append((*leaf, epochs, max(0.0, budget - epochs * sizes[leaf])))
    schema = ", ".join([f"{n} string" for n in names] + ["epochs int", "rest double"])
    leaves = spark.createDataFrame(plan, schema)

    def same_leaf(a: DataFrame, b: DataFrame) -> Column:
        match = F.lit(True)
        for n in names:
            match &= a[n].eqNullSafe(b[n])
        return match

    before = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = sums.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0.0)))
    cut = reached.join(leaves, same_leaf(reached, leaves)) \
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + reached["tokens"] > F.col("rest"))) \
        .select(*[reached[n] for n in names], "bucket", (F.col("rest") - F.col("before")).alias("left"))
    cut = saved(cut, "leaf-cuts")
    inside = keyed.join(cut, same_leaf(keyed, cut) & (keyed["bucket"] == cut["bucket"])) \
        .groupBy(*[keyed[n] for n in names], "place", "left").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    fits = inside.withColumn("so_far", so_far).where("so_far <= left").groupBy(*names).agg(F.max("place").alias("last"))
    cut_of, fits = {tuple(r[n] for n in names): r["bucket"] for r in cut.collect()}, \
        {tuple(r[n] for n in names): r["last"] for r in fits.collect()}
    ends = spark.createDataFrame([(*p[:-1], cut_of.get(p[:-2]), fits.get(p[:-2])) for p in plan],
                                 ", ".join([f"{n} string" for n in names] + ["epochs int", "bucket bigint", "last bigint"]))
    if len(plan) <= SMALL:
        ends = F.broadcast(ends)
    bucket = F.shiftrightunsigned("place", 64 - BUCKET_BITS)
    partial = (bucket < ends["bucket"]) | ((bucket == ends["bucket"]) & (F.col("place") <= F.col("last")))
    times = F.col("epochs") + F.coalesce(partial, F.lit(False)).cast("int")
    return rows.join(ends, same_leaf(rows, ends)).where(times > 0) \
        .select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")
