"""From raw documents to training tokens: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with
their columns, further ones included; the last returns token ids. Nulls in any column,
empty texts, repeated rows and empty tables pass; what each operator makes of them stands
with it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, language, mixing, simhash, substrings
from salescope.llm.queries import RANKS
from salescope.session import new_work_dir, staged_tables_released


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: texts that are null or have no letter."""
    labelled = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return language.keep_known(docs, language.fit(labelled))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds and count characters anew."""
    cut = substrings.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return bpe.encode(docs, ranks).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("tokenization", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it.

    What a stage keeps for itself is deleted once its result is stored.
    """
    docs, out = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, function in STAGES:
        path = f"{out}/{name.replace(' ', '-')}"
        with staged_tables_released(spark):
            function(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
