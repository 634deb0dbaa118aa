"""Benchmark items that stand inside documents, however long the document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shingles import shingle_hashes, spaced, word_hashes

SHINGLE = 5
# Items are sent to executors in blocks of about this many characters; each block is one pass over the texts.
BLOCK_CHARS = 4_000_000
_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
_FILTER_BITS = 20


def _shingles(words: list[str], size: int) -> set[str]:
    return {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


class ItemIndex:
    """MinHash sketches of benchmark items, partitioned by item size.

    An item's sketch is its smallest shingle hashes. Items of one size class (up to
    twice the shingles) share a sketch length: one more than a class member can lack
    at the wanted containment. So any document that contains enough of an item also
    has a hash of its sketch, whatever the document's own size, and none is missed.
    An item with fewer words than a shingle is a single shingle of its own length.
    """

    def __init__(self, items: list[tuple[object, str]], containment: float):
        self.containment = containment
        self.items = []
        sketches, owners = [], []
        for i, (key, text) in enumerate(items):
            text = spaced(text)
            words = _WORD.findall(text)
            size = min(SHINGLE, len(words))
            self.items.append((key, size, _shingles(words, size) if size else set()))
            hashes = np.unique(shingle_hashes(word_hashes(text), size)) if size else []
            if len(hashes):
                largest = 1 << int(len(hashes) - 1).bit_length()
                sketch = hashes[:int((1 - containment) * largest + 1e-9) + 1]
                sketches.append(sketch)
                owners.append(np.full(len(sketch), i))
        self.sizes = sorted({size for _, size, _ in self.items if size})
        hashes = np.concatenate(sketches) if sketches else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], np.concatenate(owners)[order] if owners else np.zeros(0, np.int64)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, text: str) -> list[tuple[object, float]]:
        """Items contained in the text, each with the exact share of its distinct shingles found there."""
        text = spaced(text)
        words = word_hashes(text)
        hashes = np.concatenate([np.zeros(0, np.uint64), *[shingle_hashes(words, size) for size in self.sizes]])
        hashes = np.unique(hashes[self.seen[hashes >> np.uint64(64 - _FILTER_BITS)]])
        first, last = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        found = {int(i) for a, b in zip(first, last) for i in self.owners[a:b]}
        if not found:
            return []
        words = _WORD.findall(text)
        own = {size: _shingles(words, size) for size in {self.items[i][1] for i in found}}
        shares = [(key, len(shingles & own[size]) / len(shingles)) for key, size, shingles in (self.items[i] for i in sorted(found))]
        return [(key, share) for key, share in shares if share >= self.containment]


def contained_items(docs: DataFrame, items: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
                    text_col: str = "text", containment: float = 0.8) -> Column:
    """An array column of ``(item, containment)``: items with at least that share of their shingles in the text.

    Words are runs of letters and digits, lower-cased, and single characters of scripts
    without spaces; shingles have five words. An item of fewer words is contained where
    all of them stand in a row. Texts and items that are null or have no word contain
    nothing and are contained in nothing. An item
    row that is repeated is reported once; items that share an id are reported each.
    """
    given = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna(subset=["text"]).distinct()
    size = given.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    kind = given.schema["item"].dataType.simpleString()
    found = []
    for block in range(blocks):
        rows = given.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([(r["item"], r["text"]) for r in rows], containment))
        found.append(_search(index, kind)(F.col(text_col)))
    return F.concat(*found)


def _search(index, kind: str):
    @F.pandas_udf(f"array<struct<item:{kind},containment:double>>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = [index.value.find(text) if text else [] for text in batch]
            yield pd.Series([[{"item": key, "containment": share} for key, share in f] for f in found],
                            index=batch.index, dtype=object)

    return search
