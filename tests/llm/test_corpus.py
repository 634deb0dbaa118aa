"""Corpus operators on small made-up texts, with nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm.bit_slices import near_links
from pitwall.llm.decontaminate import contained_items
from pitwall.llm.elias_fano import EliasFano
from pitwall.llm.languages import language_of, learn_languages
from pitwall.llm.licences import file_licences
from pitwall.llm.line_dedup import drop_repeated_lines, repeated_lines
from pitwall.llm.minhash import likeness, with_fingerprint
from pitwall.llm.mixing import leaf_budgets, mix_sources, tempered_weights
from pitwall.llm.quality import learn_quality, quality_of
from pitwall.llm.queries import domain_of, mix_by_domain
from pitwall.llm.simhash import fingerprint, fingerprint_of, keep_one_of_each_group, near_duplicate_groups
from pitwall.llm.token_counts import count_tokens
from pitwall.llm.token_files import read_token_files, shuffled, write_token_files
from pitwall.llm.tokens import TokenizerFile

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, print string"
# Invented texts: white space of all kinds, special strings, other scripts, one very long text.
ODD = [None, "", " ", "one", "a  b   c ", "it's 12 o'clock\n \n\tnow ", "x<|endoftext|> y", "Straße über Öl, naïve.",
       "中文 жук \U0001f600\U0001f600 end", "nul\0 byte", "word " * 30_000]


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", [None] * len(texts))[i], None, 0.5, "p")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(random_, words, n=40):
    return " ".join(random_.choice(words) for _ in range(n))


def test_languages(spark):
    r = random.Random(1)
    words = {"aa": ["karu", "temo", "silak", "oru"], "bb": ["xyzth", "wexth", "qath", "zzeth"]}
    docs = table(spark, [sentence(r, words[k]) for k in ("aa", "bb") * 10], lang=["aa", "bb"] * 10)
    model = learn_languages(docs)
    mixed = sentence(r, words["aa"], 200) + " " + sentence(r, words["bb"], 100)
    asked = table(spark, [sentence(r, words["bb"]), mixed, "12 !?", *ODD])
    found = [row[0] for row in asked.orderBy("doc_id").select(language_of(asked, model)).collect()]
    assert found[0].lang_pred == "bb" and found[1].languages == ["aa", "bb"]
    assert abs(found[1].proportions[0] - 0.66) < 0.1
    assert [f.lang_pred for f in found[2:6]] == ["und"] * 4 and all(0 <= f.score <= 1 for f in found)
    nothing = learn_languages(docs.limit(0))
    assert {row[0].lang_pred for row in asked.select(language_of(asked, nothing)).collect()} == {"und"}


def test_token_counts_come_from_the_cache(spark, scratch):
    library, tokenizer = Tokenizer.from_file(VOCABULARY), TokenizerFile(spark, VOCABULARY)
    docs = table(spark, ODD + ODD).withColumn("digest", F.lit("clash"))
    rows = count_tokens(docs, tokenizer, scratch).orderBy("doc_id").collect()
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD + ODD]
    assert [r.n_tokens for r in rows] == expected
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD + ODD]
    stored = spark.read.parquet(scratch)
    assert stored.count() == len({t or "" for t in ODD})
    # Two jobs that overlap store the same digests twice.
    stored.limit(3).drop("tokenizer").write.mode("append").parquet(f"{scratch}/tokenizer={tokenizer.digest}")
    assert count_tokens(docs, tokenizer, scratch).count() == docs.count()
    stored = spark.read.parquet(scratch)
    count_tokens(table(spark, [*ODD, "new"]), tokenizer, scratch).collect()
    assert spark.read.parquet(scratch).count() == stored.count() + 1
    assert count_tokens(docs.limit(0), tokenizer, scratch).count() == 0


def test_token_files_round_trip(spark, scratch):
    library = Tokenizer.from_file(VOCABULARY)
    docs = table(spark, ODD).withColumn("doc_id", 100 - F.col("doc_id") * 10)
    write_token_files(docs.unionAll(docs.where("doc_id = 70").withColumn("doc_id", F.lit(None).cast("bigint"))),
                      TokenizerFile(spark, VOCABULARY), f"{scratch}/a")
    rows = sorted(read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: r.start)
    start = 0
    for row, text in zip(rows, ["one", *reversed(ODD)], strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.doc_id for r in rows] == [None, *range(0, 101, 10)]
    write_token_files(docs.limit(0), TokenizerFile(spark, VOCABULARY), f"{scratch}/b")
    assert read_token_files(spark, f"{scratch}/b").count() == 0


def test_token_files_in_shuffled_order(spark, scratch):
    docs = table(spark, ODD * 3).withColumn("doc_id", F.expr("if(doc_id % 11 = 3, null, doc_id % 11)")).repartition(1)
    for name, order in (("sorted", None), ("shuffled", shuffled()), ("again", shuffled())):
        write_token_files(docs, TokenizerFile(spark, VOCABULARY), f"{scratch}/{name}", order=order)
    rows = {name: sorted(read_token_files(spark, f"{scratch}/{name}").collect(), key=lambda r: r.start)
            for name in ("sorted", "shuffled", "again")}
    held = {name: sorted((r.doc_id is None, r.doc_id, r.n_tokens, r.ids_crc32) for r in found) for name, found in rows.items()}
    assert rows["shuffled"] == rows["again"] and held["shuffled"] == held["sorted"]
    named = [r.doc_id for r in rows["shuffled"] if r.doc_id is not None]
    assert sum(a == b for a, b in zip(named, named[1:])) < len(named) / 3 and named != sorted(named)
    ends = [r.start + r.n_tokens for r in rows["shuffled"]]
    assert [r.start for r in rows["shuffled"]] == [0, *ends[:-1]]
    with pytest.raises(Exception, match="nostore"):
        write_token_files(docs, TokenizerFile(spark, VOCABULARY), "nostore://folder")


@pytest.mark.parametrize(("n", "top"), [(0, 1), (1, 0), (7, 1), (2_000, 50), (2_000, 10**12)])
def test_elias_fano_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n)).astype(np.uint64)
    coded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert (coded.values() == values).all() and [coded.select(i) for i in range(n)] == values.tolist()


def test_quality_on_held_out_texts(spark):
    r = random.Random(2)
    words = ["karu", "temo", "silak", "oru", "benat"]
    texts = [sentence(r, words) if i % 2 else sentence(r, [w + "###" for w in words]) for i in range(400)]
    docs, labels = table(spark, texts), spark.range(400).selectExpr("id as doc_id", "int(id % 2) as quality")
    scores = docs.orderBy("doc_id").select(quality_of(docs, learn_quality(docs, labels.where("doc_id < 300")))).collect()
    assert np.mean([(s[0] >= 0.5) == i % 2 for i, s in enumerate(scores)][300:]) > 0.95
    odd = table(spark, ODD)
    assert all(0 <= s[0] <= 1 for s in odd.select(quality_of(odd, learn_quality(docs, labels))).collect())
    # Texts that all exceed the budget: the shortest of each label still teaches.
    twice = labels.unionAll(labels.selectExpr("doc_id", "1 - quality").limit(1))
    one_each = learn_quality(docs.unionAll(docs), twice, characters=50)
    assert {round(s[0], 3) for s in docs.select(quality_of(docs, one_each)).collect()} != {0.5}
    assert learn_quality(docs, labels.where("quality = 1")) == 1.0 and learn_quality(docs, labels.limit(0)) == 0.5


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/x.txt", "text"), ("a/y.txt", None), ("a/b/z.txt", "Intro.\nLicensed under CC BY-NC 4.0.\nMore."),
             ("q/w.txt", "Licensed dogs run under the moon all night long."), (None, ""), ("top.txt", "")]
    found = {r.path: (r.licence, r.basis) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "notice"), "a/b/LICENSE": ("Apache-2.0", "notice"), "a/b/c/x.txt": ("Apache-2.0", "directory"),
                     "a/y.txt": ("MIT", "directory"), "a/b/z.txt": ("CC-BY-NC-4.0", "notice"), "q/w.txt": (None, None),
                     None: (None, None), "top.txt": (None, None)}


def test_licence_texts_and_sentences_are_recognised(spark):
    # Made-up holders and prose around the standard wordings.
    bsd = ("Copyright (c) 2020, Ann Example\n\nRedistribution and use in source and binary forms, with or without\nmodification, "
           "are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the "
           "above copyright\n   notice, this list of conditions and the following disclaimer.\n")
    files = {
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "\n3. Neither the name of Example nor the names of its contributors may be used to endorse\n   or promote "
                              "products derived from this software without specific prior written permission.",
        "ISC": "Copyright 2020 Ann Example\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or "
               "without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "GPL-2.0": "The licenses for most software are designed to take away your\nfreedom to share and change it.  By contrast, the GNU "
                   "General Public\nLicense is intended to guarantee your freedom to share and change free\nsoftware--to make sure the "
                   "software is free for all its users.  This\nGeneral Public License applies to most of the Free Software\nFoundation's "
                   "software and to any other program whose authors commit to\nusing it.",
        "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions",
        "CC-BY-4.0": "The harbour was rebuilt after the storm. Licensed under CC BY 4.0. Boats have returned since the summer.",
    }
    rows = spark.createDataFrame([(f"{name}/LICENSE", text) for name, text in files.items()], "path string, text string")
    assert {r.path: r.licence for r in file_licences(rows).collect()} == {f"{name}/LICENSE": name for name in files}


def near(a, b):
    """Whether two word lists differ by one word at most."""
    return any(a[:i] == b[:i] and (a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:])
               for i in range(max(len(a), len(b)) + 1))


def test_repeated_lines_against_brute_force(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    pool, texts = [], []
    for _ in range(40):
        lines = []
        for _ in range(r.randint(0, 5)):
            line = list(r.choice(pool)) if pool and r.random() < 0.6 else [r.choice(words) for _ in range(r.choice([3, 5, 15, 16, 17, 31, 32, 50]))]
            for _ in range(r.choice([0, 1, 1, 2])):
                at = r.randrange(len(line) + 1)
                line[at:at + r.randint(0, 1)] = r.choice([[], [r.choice(words)]])
            pool.append(line)
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    known = [((d, i), line.split()) for d, t in enumerate(texts) for i, line in enumerate(t.split("\n")) if line]
    for least in (5, 2):
        expected = [at for k, (at, line) in enumerate(known) if any(
            line == other or min(len(line), len(other)) >= least and near(line, other) for _, other in known[:k])]
        assert sorted((r.id, r.line) for r in repeated_lines(table(spark, texts), min_words=least).collect()) == expected
    out = drop_repeated_lines(table(spark, ODD)).orderBy("doc_id").collect()
    assert [x.text for x in out] == ODD and {x.lines_removed for x in out} == {0}


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    texts = ["seen before\nonly here", "seen before\nonly here", "new one\nseen before", None]
    docs = spark.createDataFrame([(0, "seen before", 7), *((1, t, 7) for t in texts)], "doc_id bigint, text string, lines_removed int")
    out = sorted(((r.doc_id, r.text or "", r.lines_removed) for r in drop_repeated_lines(docs).collect()))
    assert out == [(0, "seen before", 0), (1, "", 0), (1, "new one", 1), (1, "only here", 1), (1, "only here", 1)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_and_unspaced_lines_are_compared(spark):
    # Invented lines: short ones, blank ones, and Chinese and Thai without spaces.
    texts = ["Read more\n\n\u00a0\n今天天气很好。\nสวัสดีครับ\n谢谢", "Read more\n\n\u00a0\nRead less\n今天天气真好。\nสวัสดีครับ\n谢谢\n谢了"]
    out = drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [x.text for x in out] == [texts[0], "\n\u00a0\nRead less\n谢了"] and out[1].lines_removed == 4


def test_budgets_pass_shortages_to_siblings_first():
    capacity = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 100.0}
    assert leaf_budgets(100, capacity, {}) == {("a", "x"): 10.0, ("a", "y"): 40.0, ("b", "x"): 50.0}
    assert leaf_budgets(200, {**capacity, ("a", "y"): 20.0}, {}) == {("a", "x"): 10.0, ("a", "y"): 20.0, ("b", "x"): 100.0}


def test_mixing_takes_epochs_and_prefixes(spark):
    docs = table(spark, ["abcd"] * 120, source=["s"] * 20 + ["t"] * 100)
    out = mix_sources(docs, ["source"], F.length("text"), total=400, weights={})
    assert out.columns == docs.columns
    copies = {(r.source, r.doc_id): r["count"] for r in out.groupBy("source", "doc_id").count().collect()}
    assert sorted(n for (s, _), n in copies.items() if s == "s") == [2] * 10 + [3] * 10
    assert sum(n for (s, _), n in copies.items() if s == "t") == 50
    assert mix_sources(table(spark, ODD), ["source"], F.length("text")).count() > 0
    assert mix_sources(docs.limit(0), ["source"], F.length("text")).count() == 0


def test_mixing_by_domain_meets_budgets_in_real_tokens(spark):
    # Invented texts of equal bytes: plain words, and signs that take more tokens. Each id stands for one text of either.
    library = Tokenizer.from_file(VOCABULARY)
    texts = ["the people of the world " * 5, "#q7&Zx!9~" * 13 + "###"] * 150
    docs = table(spark, texts, lang=["en", "xx"] * 150, source=["s"] * 300).withColumn("doc_id", F.expr("doc_id div 2"))
    size = {lang: len(library.encode(t, add_special_tokens=False).ids) for lang, t in zip(("en", "xx"), texts)}
    assert len({len(t) for t in texts}) == 1 and size["xx"] > 2 * size["en"]
    domain = docs.select(domain_of()).first()[0]
    capacity = {(domain, lang, "s"): 150.0 * n for lang, n in size.items()}
    budgets = leaf_budgets(sum(capacity.values()), {leaf: 4 * n for leaf, n in capacity.items()}, tempered_weights(capacity, 0.7))
    rows = {r.lang: r["count"] for r in mix_by_domain(docs).groupBy("lang").count().collect()}
    assert rows == {lang: int(budget / size[lang] + 1e-9) for (_, lang, _), budget in budgets.items()}


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(" ".join(words), " ".join(words[:k])) for k in (300, 200, 100)] + [("", ""), ("a b", ""), (None, "a b")]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    got = [r[0] for r in df.select(likeness("fa", "fb")).collect()]
    assert got[0] == 1 and abs(got[1] - 196 / 296) < 0.15 and abs(got[2] - 96 / 296) < 0.15 and got[3:] == [1, 0, 0]


def test_simhash_groups_against_brute_force(spark):
    r = random.Random(3)
    numbers = []
    for _ in range(30):
        n = r.getrandbits(64)
        for _ in range(r.randint(1, 8)):
            numbers.append(n)
            for _ in range(r.randint(0, 5)):
                n ^= 1 << r.randrange(64)
    label = list(range(len(numbers)))
    for i, a in enumerate(numbers):
        for j in range(i):
            if (a ^ numbers[j]).bit_count() <= 4 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = spark.createDataFrame([(i, n - (n >> 63 << 64)) for i, n in enumerate(numbers)], "doc_id bigint, print bigint")
    got = rows.join(near_duplicate_groups(rows), "print").orderBy("doc_id").collect()
    assert [x.component_id for x in got] == label
    first, second = near_links(np.zeros(len(numbers), int), np.array(numbers, np.uint64), 4)
    assert len(first) == len(numbers) - len(set(label))


def test_simhash_fingerprint_and_survivors(spark):
    assert fingerprint(None) == fingerprint(" \n") == 0 and fingerprint("A b") == fingerprint("a\tB")
    docs = table(spark, ["a b c d e f", "A B c d e f", "other words stand here now", *ODD])
    kept = keep_one_of_each_group(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, *range(6, 14)]
    assert docs.limit(0).select(fingerprint_of()).count() == 0 == keep_one_of_each_group(docs.limit(0)).count()


def test_benchmark_items_in_long_texts(spark):
    r = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    items = [sentence(r, words, n) for n in (5, 9, 30, 60)]
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [re.findall(r"\w+", t.lower())] for i in range(len(w) - 4)}
    texts = [sentence(r, words, 5_000) + " " + re.sub(" ", ", ", items[k % 4]).upper() + " " + sentence(r, words, 50) for k in range(4)]
    texts += [" ".join(items[3].split()[:k]) for k in (40, 50, 55)] + [sentence(r, words, 300), *ODD]
    docs = table(spark, texts)
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short"), (0, items[0])], "item_id bigint, text string")
    got = [(d.doc_id, x["item"]) for d in docs.select("doc_id", contained_items(docs, bench).alias("x")).collect() for x in d.x]
    expected = [(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
                if len(shingles(item) & shingles(t or "")) >= 0.8 * len(shingles(item))]
    assert sorted(got) == expected and len(expected) >= 6
    assert docs.select(F.size(contained_items(docs, bench.limit(0)))).distinct().collect()[0][0] == 0


def test_short_and_unspaced_benchmark_items(spark):
    # Invented questions: Chinese and Thai without spaces, and items of one to four words.
    items = ["世界上最高的山是哪一座？", "ภูเขาที่สูงที่สุด", "Who won?", "name the old harbour", "谁？", "?!", "won"]
    texts = ["问答：“世界上最高的山是哪一座？”答案在书后。", "abcภูเขาที่สูงที่สุดในโลก", "Say: «who WON»", "name the harbour", "Name the old harbour.", "wonder"]
    docs = table(spark, texts)
    found = contained_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    got = {r.doc_id: {x["item"] for x in r.x} for r in docs.select("doc_id", found.alias("x")).collect()}
    assert got == {0: {0}, 1: {1}, 2: {2, 6}, 3: set(), 4: {3}, 5: set()}


def test_pipeline_stages_keep_the_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, base)
        assert out.columns == docs.columns and out.count() > 0
        assert stage(spark, docs.limit(0), base).count() == 0
    assert corpus_pipeline.run(spark, base).count() > 100
