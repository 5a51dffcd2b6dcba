"""Token counts, languages, quality and vector search against plain versions."""

import math
import os
import random
from functools import cache

import numpy as np

from crustline.llm import language, quality, tokens, topk
from crustline.tables import read_table
from tests.llm.data import documents, odd_texts


def test_trie_counts_match_all_segmentations():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.1, "ba": -3.3, "aba": -5.0, "▁ab": -4.0}

    @cache
    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        ends = [(pieces[text[:n]], 1, n) for n in range(1, len(text) + 1) if text[:n] in pieces]
        size = len(text[0].encode())
        ends.append((-5.0 * size, size, 1))
        return max((value + best(text[n:])[0], -count + best(text[n:])[1]) for value, count, n in ends)

    rng = random.Random(1)
    words = ["▁" + "".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(300)]
    assert tokens.trie_counts(words, pieces) == {w: -best(w)[1] for w in words}


def test_token_counts(spark):
    vocabulary = tokens.zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert math.isclose(sum(map(math.exp, vocabulary.values())), 1)
    texts = odd_texts()
    rows = {r.doc_id: r for r in tokens.count_tokens(documents(spark, texts), vocabulary).collect()}
    assert [rows[i].n_words for i in range(len(texts))] == [len((t or "").encode().split()) for t in texts]
    assert [rows[i].n_tokens for i in range(3)] == [0, 0, 0]
    assert all(r.n_tokens >= r.n_words for r in rows.values())


def test_gradients_through_time():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in language.new_weights(3, 4, 1).items()}
    letters, classes = rng.integers(97, 101, (5, 6)), rng.integers(0, 3, 5)
    mask = (rng.random((5, 6)) < 0.7).astype(float)
    _, gradients = language.loss_and_gradients(weights, letters, mask, classes)
    for name, values in weights.items():
        at = (int(letters[0, 0]), 2) if name[0] == "x" else (0,) * values.ndim
        kept, losses = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = kept + step
            losses.append(language.loss_and_gradients(weights, letters, mask, classes)[0])
        values[at] = kept
        assert math.isclose((losses[0] - losses[1]) / 2e-5, gradients[name][at], rel_tol=1e-4, abs_tol=1e-7)


def test_languages_of_held_out_documents(spark, data_dir):
    table = read_table(spark, f"{data_dir}/sf0.01", "documents")
    model = language.train(language.sample_by_language(table.where("doc_id % 2 = 0"), 60), steps=300)
    right = language.identify_languages(table.where("doc_id % 2 = 1"), *model).join(table.select("doc_id", "lang"), "doc_id")
    assert right.where("lang = lang_pred").count() >= 0.97 * right.count()
    odd = documents(spark, [None, "", "12 34 !!", "the", "x" * 50_000])
    rows = {r.doc_id: r for r in language.identify_languages(odd, *model).collect()}
    assert [rows[i].lang_pred == "und" for i in range(5)] == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert [r.doc_id for r in language.with_known_language(odd, *model).orderBy("doc_id").collect()] == [3, 4]
    untrained = language.train(language.sample_by_language(odd, 10))
    assert {r.lang_pred for r in language.identify_languages(odd, *untrained).collect()} == {"und"}


def test_commonest_word_is_counted_over_the_whole_text():
    found = dict(zip(quality.STATISTICS, quality.text_statistics(b"one two three Spam spam spam SPAM four")))
    assert math.isclose(found["commonest"] ** 2, 4 / 8)
    assert quality.text_statistics(b"")[-1] == 0


def test_quality_separates_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = read_table(spark, folder, "labels").withColumnRenamed("quality", "label")
    statistics = quality.document_statistics(read_table(spark, folder, "documents")).join(labels, "doc_id")
    model = quality.fit(quality.class_moments(statistics.where("doc_id % 2 = 0")))
    scored = quality.score_documents(statistics.where("doc_id % 2 = 1"), model).join(labels, "doc_id")
    assert scored.where("label = predicted").count() >= 0.95 * scored.count()
    odd = quality.score_documents(quality.document_statistics(documents(spark, odd_texts())), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert quality.fit({}).scores(np.zeros((1, len(quality.STATISTICS)))).tolist() == [0.5]


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(700, 12)) * np.linspace(0.1, 3, 12)
    values[100:200] = values[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = topk.exact_top_k(vectors, vectors.where("vec_id % 100 = 0 OR vec_id = 904"), k=10).collect()
    whole = {i: np.pad(np.floor(1024 * np.array(v)), (0, 12 - len(v))) for i, v in rows if i < 900 or i > 903}
    for query in [*range(0, 700, 100), 904]:
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert len(found) == 80


def test_top_k_counts_repeated_rows_once(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in v], 1.0) for i, v in enumerate(rng.normal(size=(40, 5)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    wanted = topk.exact_top_k(vectors, vectors.where("vec_id < 3")).collect()
    repeated = vectors.unionByName(vectors).unionByName(vectors.where("vec_id % 2 = 0")).repartition(3)
    found = topk.exact_top_k(repeated, repeated.where("vec_id < 3")).collect()
    assert sorted(found) == sorted(wanted) and len(found) == 30
    assert topk.exact_top_k(vectors.limit(0), vectors).count() == topk.exact_top_k(vectors, vectors.limit(0)).count() == 0
