"""Corpus jobs over the ``documents``, ``labels`` and ``benchmark`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import contained_items
from pitwall.llm.languages import language_of, learn_languages
from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.mixing import mix_sources
from pitwall.llm.page_text import with_article
from pitwall.llm.quality import learn_quality, quality_of
from pitwall.llm.simhash import fingerprint_of, near_duplicate_groups
from pitwall.llm.store import saved
from pitwall.llm.token_counts import count_tokens, tokens_of
from pitwall.llm.token_files import read_token_files, write_token_files
from pitwall.llm.tokens import TokenizerFile
from pitwall.session import work_dir
from pitwall.sources.tables import read_table


def byte_bpe(spark: SparkSession) -> TokenizerFile:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return TokenizerFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Main language of every document and the languages it mixes, learned from the documents not held out."""
    docs = read_table(spark, base, "documents")
    model = learn_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(docs, model).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, through a count cache that starts empty."""
    return count_tokens(read_table(spark, base, "documents"), byte_bpe(spark), work_dir(spark, "token-counts"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents not held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    score = quality_of(docs, learn_quality(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token-id files and list what the files hold."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), byte_bpe(spark), folder)
    return read_token_files(spark, folder)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash of every document and the smallest id among the near-duplicates it is linked to."""
    docs = read_table(spark, base, "documents")
    rows = saved(docs.select("doc_id", fingerprint_of("text").alias("print")), "fingerprints")
    return rows.join(near_duplicate_groups(rows), "print") \
        .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is there."""
    docs = read_table(spark, base, "documents")
    found = contained_items(docs, read_table(spark, base, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")) \
        .select("doc_id", F.col("leak.item").alias("item_id"), "leak.containment")


def domain_of(source: str = "source", domains: int = 4) -> Column:
    """A domain for each source. No register of domains comes with the tables, so sources are dealt out by digest."""
    return F.concat(F.lit("domain"), (F.crc32(F.col(source)) % domains).cast("string"))


def mix_by_domain(docs: DataFrame) -> DataFrame:
    """As many tokens as the input has, spread over domains, their languages and their sources by tempered size."""
    return mix_sources(docs, [domain_of(), "lang", "source"], tokens_of(byte_bpe(docs.sparkSession)))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training mixture of all documents: a row for each time a document is used."""
    return mix_by_domain(read_table(spark, base, "documents")).select(
        "doc_id", domain_of().alias("domain"), "lang", "source", F.octet_length("text").cast("bigint").alias("n_bytes"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that occurred earlier, up to one changed word."""
    return drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page, without its site's template."""
    return with_article(read_table(spark, base, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
