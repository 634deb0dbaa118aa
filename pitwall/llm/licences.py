"""Licence of every file in a tree: its own notice, or that of the nearest directory above with a licence file."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import log, sqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.store import saved

_GNU = [("GPL-1.0", "General", "1", "February 1989"), ("GPL-2.0", "General", "2", "June 1991"),
        ("GPL-3.0", "General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
        ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007")]
Name = str | tuple[str, str]
# SPDX identifier and the wording of common notices and of passages that mark a licence's own text. Two identifiers
# belong to a passage that turns a text of the first licence into the second; alone it says nothing.
TEMPLATES: list[tuple[Name, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
            "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *[(name, f"This work is licensed under the GNU {kind} Public License, version {n}.") for name, kind, n, _ in _GNU],
    *[(name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"Public License as published by the Free Software Foundation, either version {n} of the License, or (at your "
             "option) any later version.") for name, kind, n, _ in _GNU],
    *[(name, f"GNU {kind} Public License Version {n}, {date}") for name, kind, n, date in _GNU],
    ("GPL-2.0", "The licenses for most software are designed to take away your freedom to share and change it. By contrast, "
                "the GNU General Public License is intended to guarantee your freedom to share and change free software--to "
                "make sure the software is free for all its users."),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
                 "specifically designed to ensure cooperation with the community in the case of network server software."),
    ("LGPL-2.1", "This license, the Lesser General Public License, applies to some specially designated software "
                 "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
                 "of the GNU General Public License, supplemented by the additional permissions listed below."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Covered Software means Source Code Form to which the initial Contributor has attached the notice in "
                "Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in "
                "each case including portions thereof."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (("BSD-2-Clause", "BSD-3-Clause"), "Neither the name of the copyright holder nor the names of its contributors may be "
                                       "used to endorse or promote products derived from this software without specific "
                                       "prior written permission."),
    (("BSD-2-Clause", "BSD-3-Clause"), "The name of the author may not be used to endorse or promote products derived from "
                                       "this software without specific prior written permission."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
                  "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_TERM = re.compile(r"[^\W_]+")
# Terms, line ends and sentence ends; the point of "v. 2.0" ends none.
_PART = re.compile(r"[^\W_]+|\n|(?<!\bv)[.!?](?=\s)")


def _terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def _passages(text: str) -> Iterator[list[str]]:
    """The terms of every line, every sentence and every paragraph, each stretch once."""
    for paragraph in re.split(r"\n\s*\n", text.lower()):
        terms: list[str] = []
        lines, sentences = [0], [0]
        for part in _PART.findall(paragraph):
            if part == "\n":
                lines.append(len(terms))
            elif part in ".!?":
                sentences.append(len(terms))
            else:
                terms.append(part)
        end = len(terms)
        for first, last in sorted({(0, end), *pairwise([*lines, end]), *pairwise([*sentences, end])}):
            if first < last:
                yield terms[first:last]


class LicenceMatcher:
    """TF-IDF cosine of a text's passages to the templates.

    Weights come from how many lines of the whole corpus hold a term; a term that no
    template has weighs as much as one seen once, so prose around a notice lowers its match.
    """

    def __init__(self, templates: list[tuple[Name, str]], lines_with: dict[str, int], lines: int):
        self.rare = log(lines + 1) + 1
        self.idf = {t: log((lines + 1) / max(1, lines_with.get(t, 1))) + 1 for _, text in templates for t in _terms(text)}
        self.templates = []
        for name, text in templates:
            weights = {t: n * self.idf[t] for t, n in Counter(_terms(text)).items()}
            self.templates.append((name, weights, sqrt(sum(w * w for w in weights.values()))))

    def best(self, text: str | None, least: float) -> tuple[str | None, float]:
        """The closest template's licence and its cosine, from ``least`` to 1, or none and 0.

        A licence gives way to the one that a further passage makes of it.
        """
        found: dict[Name, float] = {}
        idf, other_terms = self.idf, self.rare * self.rare * least * least
        for terms in _passages(text or ""):
            known = [t for t in terms if t in idf]
            weights = {t: n * idf[t] for t, n in Counter(known).items()}
            square = sum(w * w for w in weights.values())
            # No template can come closer than the share of the known terms, and repeats only add to the others.
            if not known or square * (1 - least * least) < (len(terms) - len(known)) * other_terms - 1e-6:
                continue
            others = Counter(t for t in terms if t not in idf)
            size = sqrt(square + sum(n * n for n in others.values()) * self.rare * self.rare)
            for name, other, other_size in self.templates:
                cosine = min(1.0, sum(w * weights.get(t, 0.0) for t, w in other.items()) / (size * other_size))
                if cosine >= least and cosine > found.get(name, 0.0) + 1e-12:
                    found[name] = cosine
        name = max((k for k in found if isinstance(k, str)), key=lambda k: round(found[k], 12), default=None)
        for key in found:
            if isinstance(key, tuple) and key[0] == name:
                return key[1], found[key]
        return name, found.get(name, 0.0)


def learn_matcher(files: DataFrame, text_col: str = "text", templates: list[tuple[Name, str]] | None = None) -> LicenceMatcher:
    """Count, over all lines, those that hold each template term. The driver receives one count per term."""
    templates = TEMPLATES if templates is None else templates
    wanted = {t for _, text in templates for t in _terms(text)}

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for line in (text or "").split("\n"):
                    seen[""] += 1
                    seen.update(wanted.intersection(_terms(line)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                         ["term", "n"])

    totals = files.select(text_col).mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    lines_with = {r["term"]: r["n"] for r in totals.collect()}
    return LicenceMatcher(templates, lines_with, lines_with.get("", 0))


def _matched(files: DataFrame, matcher: LicenceMatcher, text_col: str, least: float) -> Column:
    shared = files.sparkSession.sparkContext.broadcast(matcher)

    @F.pandas_udf("licence string, score double")
    def match(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.best(t, least) for t in batch], columns=["licence", "score"])

    return match(F.col(text_col))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``(path, licence, score, basis)`` for every file row.

    ``basis`` is ``notice`` if a passage of the whole text reaches cosine ``least``,
    else ``directory`` with the licence of the nearest directory at or above the file
    that has a recognised licence file (the best match, then the first name, if it has
    several), else null with no licence and score 0. A null path has no directory.

    Inheritance is settled once per directory by joining its ancestors to the licensed
    ones, so a directory that holds much of the tree is one row there.
    """
    given = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    match = _matched(given, learn_matcher(given, "text"), "text", least)
    own = saved(given.select("path", match.alias("own")).select(
        "path", _parent(F.col("path")).alias("directory"),
        F.when(F.col("own.score") >= least, F.col("own.licence")).alias("licence"), F.col("own.score").alias("score")),
        "file-notices")
    licensed = own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("directory") \
        .agg(F.min(F.struct((-F.col("score")).alias("order"), "path", "licence", "score")).alias("best"))
    steps = F.split("directory", "/")
    above = own.select("directory").where("directory is not null").distinct().select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("name")))).alias("above"))
    inherited = saved(
        above.join(licensed.select(F.col("directory").alias("name"), "best"), F.col("above.name") == F.col("name"))
        .groupBy("directory").agg(F.max_by("best", "above.depth").alias("best")), "directory-licences")
    return own.join(inherited, "directory", "left").select(
        "path", F.coalesce("licence", "best.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("score")).otherwise(F.coalesce("best.score", F.lit(0.0))).alias("score"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("best").isNotNull(), "directory").alias("basis"))
