"""Preparing a document corpus for training: stages that each take and return documents.

Every stage's result is written as Parquet in the shared folder of the session
and read back, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.llm import byte_bpe, decontamination, jaccard_join, language_id, substring_dedup
from fareline.llm.corpus import table, tokenizer_file
from fareline.storage import fresh_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with."""
    return language_id.keep_known_languages(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_of_each_class(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 50 words or more that an earlier document has."""
    return substring_dedup.drop_repeated_passages(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark text."""
    return decontamination.remove_leaks(docs, table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return byte_bpe.encode_documents(docs, tokenizer_file(byte_bpe.VOCABULARY))


STAGES = [
    ("known languages", known_languages),
    ("one of near copies", one_of_near_copies),
    ("new passages", new_passages),
    ("clean of benchmark", clean_of_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns ``doc_id``, ``ids`` and ``n_tokens``."""
    made = fresh_dir(spark, "corpus")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{made}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
