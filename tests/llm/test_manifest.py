"""The Merkle manifest against a plain recursive version, over group sizes around the run and block edges."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pitwall.llm.manifest import folded, manifest, row_digest, siblings


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, its siblings level by level, from whole levels in memory."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            proofs[i] += [d for k, d in enumerate(nodes[run:run + 8], run) if k != place]
        nodes = [h(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_against_whole_levels(spark, levels):
    sizes = {None: 1, "": 9, "de": 64, "en": 65, "fr": 8, "Zz": 2, "é": 530, **{f"x{i}": 1 for i in range(4)}}
    docs = [(i, lang, f"text {i}" if i % 7 else None) for i, lang in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows = spark.createDataFrame(docs, "id bigint, lang string, text string").withColumn("root", F.lit("clash"))
    got = manifest(rows.withColumn("leaf", row_digest("id", "lang", "text")).repartition(5), "leaf", "lang", "id", levels) \
        .select("id", "leaf", "subroot", "root", siblings().alias("proof"), folded("leaf").alias("back"),
                folded(F.sha2("leaf", 256)).alias("other")).collect()
    assert len(got) == len(docs)

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    leaves = {i: h(value(i), value(lang), value(text)) for i, lang, text in docs}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaves[i] for i, lang, _ in docs if lang == g]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups])
    expected, seen = {}, dict.fromkeys(groups, 0)
    for i, lang, _ in docs:
        proof = trees[lang][1][seen[lang]] + above[groups.index(lang)]
        seen[lang] += 1
        expected[i] = (leaves[i], trees[lang][0], root, "".join(proof))
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == expected
    assert all(r.back == root != r.other for r in got)


def test_one_row_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "en", "a" * 64)], "id bigint, lang string, leaf string")
    only = manifest(rows, "leaf", "lang", "id").collect()
    assert [(r.subroot, r.root, r.witness) for r in only] == [("a" * 64, "a" * 64, [])]
    twice = manifest(rows.unionAll(rows), "leaf", "lang", "id").select("root", folded("leaf").alias("back")).collect()
    assert [tuple(r) for r in twice] == [(h("a" * 128), h("a" * 128))] * 2
    assert manifest(rows.limit(0), "leaf", "lang", "id").count() == 0
