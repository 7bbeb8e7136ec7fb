"""Each corpus operator applied to its whole table: functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, html_text, language, mixing, quality, simhash, substrings, token_files, toxicity
from salescope.session import new_work_dir

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold by the checksum of its doc_id, for holding rows out of training."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)), F.lit(-1))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: fingerprint and smallest linked doc_id of each."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds out of five."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels.where(_fold(5) != 0))
    return toxicity.score(docs, model).select("doc_id", "held_out", F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how much went."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.length("text").alias("before"))
    return substrings.without_repeats(docs).select(
        "doc_id", "text", (F.col("before") - F.length("text")).cast("long").alias("removed_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three folds out of four."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    return mixing.mix_report(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return bpe.round_trip(_table(spark, tables_dir, "documents"), ranks)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, judged by two versions of the policy."""
    return quality.ledger(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from token files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    path = new_work_dir(spark, "token_files")
    token_files.write_texts(_table(spark, tables_dir, "documents"), definition, path, END_OF_DOCUMENT)
    return token_files.read(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
