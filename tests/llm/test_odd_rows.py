"""Rows without ids, repeated rows and clashing column names, in every operator."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crustline.llm import decontamination, language, lines, packing, passages, quality, simhash, tokens
from tests.llm.data import documents, odd_texts

# Names that the operators use for columns of their own.
CLASHING = ("component_id", "fingerprint", "gone", "numbers", "docs", "changed", "anchors", "ranges", "key", "lang_pred", "length", "part")


@pytest.fixture(scope="module")
def odd(spark):
    rows = documents(spark, odd_texts(), ["xx", None] * 40).withColumns({name: F.lit(None).cast("int") for name in CLASHING})
    unnamed = rows.where("doc_id % 7 = 0").withColumn("doc_id", F.lit(None).cast("long"))
    return rows.unionByName(rows.where("doc_id % 5 = 0")).unionByName(unnamed).checkpoint()


def tokenizer():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def test_operators_return_every_row(spark, odd):
    n = odd.count()
    model = language.train(language.sample_by_language(odd, 5), steps=3)
    for result in (
        simhash.near_duplicates(odd, 4),
        passages.repeated_passages(odd),
        tokens.count_tokens(odd, {"a": -1.0}),
        quality.score_documents(quality.document_statistics(odd), quality.fit({})),
        language.identify_languages(odd, *model),
        packing.pack_documents(odd, tokenizer()).where("piece = 0"),
    ):
        assert result.count() == n
        assert result.where("doc_id IS NULL").count() == odd.where("doc_id IS NULL").count()


def test_rows_without_an_id_lose_no_line(odd):
    removed = lines.repeated_lines(odd)
    assert removed.where("doc_id IS NULL OR kept_doc_id IS NULL").count() == 0
    kept = lines.without_lines(odd, removed)
    assert kept.columns == odd.columns
    assert kept.where("doc_id IS NULL").count() == odd.where("doc_id IS NULL").count()


def test_benchmark_without_ids(spark, odd):
    items = odd.where("length(text) > 100").limit(3).select(F.lit(None).cast("long").alias("item_id"), "text")
    assert decontamination.without_benchmark_items(odd, items.unionByName(items)).count() < odd.count()


def test_stages_keep_the_columns(spark, data_dir, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001").checkpoint()
        assert docs.schema == odd.schema and docs.where("doc_id IS NOT NULL").count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/sf0.001").where("piece = 0").count() == docs.count()
