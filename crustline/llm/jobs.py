"""The operators applied to the tables of a folder with production parameters.

Each function takes the session and the folder that holds the Parquet tables,
and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crustline.llm import decontamination, language, lines, packing, passages, quality, rules, simhash, tokens, topk
from crustline.llm.scratch import Scratch
from crustline.tables import read_table

# Training documents per language: bounds what a model is fitted on, not what it is applied to.
LANGUAGE_SAMPLE = 150
SHINGLE_WORDS = 4


def held_out() -> F.Column:
    """Whether a document is kept out of training: a third, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def tokenizer_file(name: str) -> str:
    """Text of a tokenizer file in the folder that TOKENIZER_DIR names; read here and shipped to the tasks."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


def language_model(documents: DataFrame) -> tuple[list[str], dict]:
    """Languages and network learned from a sample of the documents that are not held out."""
    return language.train(language.sample_by_language(documents.where(~held_out()), LANGUAGE_SAMPLE))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    found = language.identify_languages(documents, *language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier line of any document."""
    return lines.repeated_lines(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that equals a benchmark item but for a few edits."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    model = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    return tokens.count_tokens(read_table(spark, folder, "documents"), tokens.zipf_vocabulary(str(model)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labelled documents that are not held out."""
    with Scratch(spark, "quality") as scratch:
        statistics = scratch.store(quality.document_statistics(read_table(spark, folder, "documents")))
        labels = read_table(spark, folder, "labels").where(F.col("quality").isin(0, 1))
        labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").alias("label")).where(~held_out())
        model = quality.fit(quality.class_moments(statistics.join(labels, "doc_id")))
        scored = quality.score_documents(statistics, model)
        return scratch.result(scored.select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What quality rules say of every document, learned from labelled documents that are not held out."""
    with Scratch(spark, "quality-rules") as scratch:
        counts = scratch.store(rules.text_counts(read_table(spark, folder, "documents")))
        labels = read_table(spark, folder, "labels").where(F.col("quality").isin(0, 1))
        labels = labels.select(F.col("doc_id").cast("long"), (F.col("quality") == 0).alias("bad")).where(~held_out())
        learned = rules.learn_rules(counts.where(~rules.base_failed()).join(labels, "doc_id"))
        columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
        return scratch.result(rules.judged(counts, learned).select(*columns))
