"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import contained_items
from pitwall.llm.quality import learn_quality, quality_of
from pitwall.llm.queries import byte_bpe, mix_by_domain
from pitwall.llm.simhash import keep_one_of_each_group
from pitwall.llm.store import saved
from pitwall.llm.token_files import read_token_files, shuffled, write_token_files
from pitwall.session import work_dir
from pitwall.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality network, trained on the labelled ones, finds poor."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_of(docs, model) >= 0.5)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_one_of_each_group(docs, words_per_shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return docs.where(F.size(contained_items(docs, read_table(spark, sf_dir, "benchmark"))) == 0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until domains, languages and sources have their target shares."""
    return mix_by_domain(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token-id files to a new shared folder and list the documents they hold.

    Documents are shuffled, so that a trainer does not meet a document's copies in a row.
    """
    folder = work_dir(spark, "corpus-tokens")
    write_token_files(docs, byte_bpe(spark), folder, order=shuffled())
    return read_token_files(spark, folder)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
