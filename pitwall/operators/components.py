"""Connected components in a number of rounds that is logarithmic in the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every node that has an edge, with the smallest node of its component.

    Returns ``(node, component)``. Edges count both ways; self-loops and edges
    with a null end link nothing, and their nodes appear only through other
    edges.

    Randomised contraction: each round ranks nodes by a fresh hash, maps every
    node to the lowest-ranked node among itself and its neighbours, and keeps
    the edges between the mapped nodes. A constant share of nodes vanishes per
    round whatever the shape, so a chain of n nodes takes O(log n) rounds.
    Neighbourhoods are only aggregated (map-side first) and joined, so a node
    with very many edges is no hot task. Each round ends in a reliable
    checkpoint in the session's checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    links = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    maps: list[DataFrame] = []
    while not links.isEmpty():
        rank = F.lit(len(maps))
        lowest = F.min(F.struct(F.xxhash64(rank, "b").alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64(rank, "a").alias("rank"), F.col("a").alias("node"))
        step = links.groupBy("a").agg(lowest.alias("low")) \
            .select("a", F.least("low", own)["node"].alias("to")).checkpoint()
        maps.append(step)
        moved = links.join(step, "a").select("b", F.col("to").alias("u")) \
            .join(step.withColumnRenamed("a", "b"), "b").select(F.col("u").alias("a"), F.col("to").alias("b"))
        links = moved.where("a <> b").distinct().checkpoint()
    if not maps:
        return pairs.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    root = maps[-1]
    for step in reversed(maps[:-1]):
        later = root.select(F.col("a").alias("to"), F.col("to").alias("root"))
        root = step.join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    root = root.checkpoint()
    smallest = root.groupBy("to").agg(F.min("a").alias("component"))
    return root.join(smallest, "to").select(F.col("a").alias("node"), "component")
