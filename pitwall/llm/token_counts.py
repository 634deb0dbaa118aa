"""Token counts through a stored cache keyed by content and tokenizer digests."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tokens import TokenizerFile, WordEncoder, text_slices

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def _counts(encoder: WordEncoder, texts: list[str | None]) -> list[int]:
    return [len(ids) // encoder.dtype.itemsize for part in text_slices(texts) for ids in encoder.encode(part)]


def tokens_of(tokenizer: TokenizerFile, text_col: str = "text") -> Column:
    """Token count of each row's whole text (null: 0), found where the row is: no text is shuffled or stored."""
    @F.pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(_counts(tokenizer.encoder(), batch.tolist()), index=batch.index, dtype="int64")

    return count(F.col(text_col))


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 512) -> DataFrame:
    """Token count of every whole text: ``(id, n_bytes, n_tokens, over_limit)``, one row per input row.

    ``cache`` is a shared folder of counts, one subfolder per tokenizer digest.
    Texts are joined to it by the SHA-256 of their content (null: empty; nothing
    else is normalised, since any change to a text can change its count). Only
    distinct texts that it lacks are encoded, then appended; a stopped run leaves
    at most uncommitted files, which readers never see. Jobs that overlap may both
    store a digest; readers take one of its equal counts. Copies meet map-side before the shuffle, so a text that
    fills a third of the table moves once per task.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={tokenizer.digest}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(folder)

    def count(batches):
        encoder = tokenizer.encoder()
        for batch in batches:
            counts = pa.array(_counts(encoder, batch["_text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["digest"], counts], ["digest", "n_tokens"])

    stored = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    missing = rows.select("digest", "_text").dropDuplicates(["digest"]).join(stored, "digest", "left_anti")
    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(folder)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.select("_id", "digest", F.octet_length("_text").cast("bigint").alias("n_bytes")) \
        .join(counts, "digest") \
        .select(F.col("_id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
