"""Document fingerprints by one-permutation MinHash, in built-in functions only.

Each shingle is hashed once. The top bits of the hash choose a bin, the smallest
hash of a bin represents it, and an empty bin borrows from a full one that a hash of
the two bins picks (optimal densification). A fingerprint keeps the low-order byte
of every bin, as hexadecimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE = 5


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the fingerprint of each whole text as string column ``name``.

    Words are lower-cased and end at white space; shingles have five words, and a
    shorter text is one shingle. A text without words, or null, has the empty string,
    which is like itself and nothing else.
    """
    words, hashes, least, bins = (f"_{name}_{part}" for part in ("words", "hashes", "least", "bins"))
    out = df.withColumn(words, F.transform(
        F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"), lambda w: w != ""),
        lambda w: F.xxhash64(w)))
    size = F.size(words)
    out = out.withColumn(hashes, F.when(size >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.greatest(size - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))
        .when(size > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))
    out = out.withColumn(hashes, F.sort_array(hashes))
    out = out.withColumn(least, F.filter(
        hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1)))))
    out = out.withColumn(bins, F.transform(least, _bin))

    def lender(b: Column) -> Column:
        """Place of the full bin with the lowest hash against bin ``b``; places fill the low bits."""
        ranked = F.transform(bins, lambda full, place: F.xxhash64(b, full).bitwiseAND(F.lit(-BINS)).bitwiseOR(place))
        return F.array_min(ranked).bitwiseAND(F.lit(BINS - 1)).cast("int")

    def stored(own: Column, b: Column) -> Column:
        value = F.get(least, F.when(own > 0, own.cast("int") - 1).otherwise(lender(b)))
        return F.lpad(F.hex(value.bitwiseAND(F.lit(255))), 2, "0")

    places = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.array_position(bins, b))

    return out.withColumn(name, F.when(F.size(bins) == 0, "").otherwise(
        F.array_join(F.transform(places, stored), ""))) \
        .drop(words, hashes, least, bins)


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprint columns, 0 to 1.

    Different shingles share a low-order byte once in 256 times; the share of equal
    bins is corrected for that.
    """
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                            lambda i: F.substring(F.col(a), i * 2 + 1, F.lit(2)) == F.substring(F.col(b), i * 2 + 1, F.lit(2))))
    chance = 1 / 256
    return F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0) \
        .otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance)))
