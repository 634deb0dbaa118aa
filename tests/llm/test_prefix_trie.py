"""Subtree sums and the trie on small made-up trees and chats."""

from __future__ import annotations

import random
from hashlib import sha256

from pitwall.llm.prefix_trie import joined_digests, prefix_trie, subtree_sums


def test_subtree_sums_over_many_chunks(spark):
    r = random.Random(5)
    n = 700
    parent = [None] + [r.choice([i - 1, i - 1, r.randrange(i)]) for i in range(1, n)]
    children = [[] for _ in range(n)]
    for i in range(1, n):
        children[parent[i]].append(i)
    worth = [(int(not children[i]), r.randrange(1000)) for i in range(n)]
    tour = []
    for i in range(n):
        after = [s for s in children[parent[i]] if s > i] if i else []
        tour.append((i, 2 * children[i][0] if children[i] else 2 * i + 1,
                     2 * after[0] if after else 2 * parent[i] + 1 if i else -2, *worth[i]))
    total = [list(w) for w in worth]
    for i in range(n - 1, 0, -1):
        for k in (0, 1):
            total[parent[i]][k] += total[i][k]
    rows = spark.createDataFrame(tour, "node bigint, enter_next bigint, exit_next bigint, leaf bigint, saved bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        got = {x.node: x.sums for x in subtree_sums(rows, chunk=50).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == dict(enumerate(total))


def test_trie_of_odd_conversations(spark):
    # Invented chats: equal ones, an empty role, null turns and texts, a repeated row, a conversation without turns.
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, 0, "user", "hi"), (2, 1, "bot", "hello"),
            (3, 7, "user", "hi"), (3, 9, None, None), (4, None, "user", "hi"), (4, 1, "", ""), (4, 1, "", ""),
            (None, 0, "user", "long " * 5000)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id bigint, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(i,) for i in (None, 1, 2, 3, 4, 5)], "conv_id bigint")
    trie = prefix_trie(turns, ids)
    got = {(r.conv_id, r.depth): tuple(r)[3:] for r in trie.nodes.collect()}
    assert got == {(1, 0): (None, 5, 1, 2, 11), (1, 1): (1, 4, 2, 2, 11), (1, 2): (1, 2, 0, 1, 5), (3, 2): (1, 2, 1, 1, 0),
                   (4, 3): (3, 1, 0, 1, 0)}
    ends = joined_digests(trie.ends, "key", "conv_id", part=1)
    named = {r.sha256 for r in ends.collect()}
    assert {sha256(t).hexdigest() for t in (b"1,2", b"3", b"4", b"5")} <= named and ends.columns == ["key", "sha256"]
    nothing = prefix_trie(turns.limit(0))
    assert nothing.nodes.count() == nothing.ends.count() == 0
