"""Text counts against plain Python, and rules learned on a planted pattern."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crustline.llm import rules
from tests.llm.data import documents, odd_texts, sentence


def plain_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    uses = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(3)}),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_capitals": sum("A" <= c <= "Z" for c in text),
        "n_marks": sum(c in "!?" for c in text),
    }


def test_counts_equal_plain_ones(spark):
    # Made-up texts: overlapping repeats, other white space, characters outside the basic plane.
    texts = odd_texts() + ["a b c a b c a b", "a a a a", "x\x0by\r\nx\x0by\r\n\r\n x\x0by\r", "  𝒳𝒴  z", "a b\na b\n a b\n#|<>!? AB", "a\n" * 3000]
    found = {r.doc_id: r.asDict() for r in rules.text_counts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i] == {"doc_id": i, **plain_counts(text)}, text


def test_counting_uses_no_python(spark):
    plan = rules.judged(rules.text_counts(documents(spark, ["a"])), [(rules.Condition("words", True, 3.0),)])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.fixture(scope="module")
def labelled(spark):
    """Bad texts shout or are full of symbols; neither sign alone marks them all."""
    rng, texts, bad = random.Random(5), [], []
    for i in range(900):
        text = sentence(rng, rng.randint(60, 120))
        kind = i % 9
        if kind == 0:
            text = text.upper().replace(" ", "! ")
        elif kind == 1:
            text = text.replace(" ", "## ")
        elif kind == 2:
            text = text.replace(" ", "! ", 5)
        texts.append(text)
        bad.append(kind < 2)
    counts = rules.text_counts(documents(spark, texts))
    truth = spark.createDataFrame(list(enumerate(bad)), "doc_id long, bad boolean")
    return counts.join(truth, "doc_id").checkpoint()


def test_rules_find_the_planted_pattern(labelled):
    learned = rules.learn_rules(labelled.where("doc_id < 600"))
    assert 2 <= len(learned) <= 4 and all(1 <= len(rule) <= 4 for rule in learned)
    judged = rules.judged(labelled.where("doc_id >= 600"), learned)
    right = judged.agg(F.avg((F.col("kept") != F.col("bad")).cast("int"))).first()[0]
    assert right > 0.97


def test_the_first_rule_decides(labelled):
    learned = [(rules.Condition("words", True, 100.0),), (rules.Condition("words", True, 80.0), rules.Condition("capitals", False, 0.5))]
    for row in rules.judged(labelled, learned).withColumn("capitals", rules.measures()["capitals"]).collect():
        wanted = 1 if row.n_words > 100 else 2 if row.n_words > 80 and row.capitals <= 0.5 else None
        assert row.rule == wanted and row.kept == (wanted is None and not row.base_failed)


def test_without_labels_there_are_no_rules(labelled):
    for rows in (labelled.limit(0), labelled.where("bad"), labelled.where("NOT bad"), labelled.withColumn("bad", F.lit(None).cast("boolean"))):
        assert rules.learn_rules(rows) == []
    assert rules.judged(labelled, []).where("kept = base_failed").count() == 0
