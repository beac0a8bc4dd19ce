"""The training-data pipeline: documents in, packed token sequences out.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and works on all that the stage before it kept; ``run`` writes each result and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.llm import decontamination, language, packing, passages, simhash
from forgelake.llm.common import documents, written
from forgelake.llm.jobs import tokenizer_file
from forgelake.session import bound_batches
from forgelake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language, such as rows of symbols."""
    bound_batches(spark)  # for the later stages too
    return language.with_language(docs, language.fit(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return simhash.one_per_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return passages.without_repeats(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return decontamination.without_benchmarks(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated-passage removal", no_repeated_passages),
    ("benchmark decontamination", no_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
