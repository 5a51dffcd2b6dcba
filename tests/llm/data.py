"""Small made-up texts for the corpus tests."""

from __future__ import annotations

import random

WORDS = "the of and river stone light under seven window garden paper train cloud market letter silver bridge morning".split()
SCHEMA = "doc_id long, text string, lang string, score double, n_chars int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "er", "ing", str(rng.randrange(90))]) for _ in range(n))


def documents(spark, texts: list[str | None], langs: list[str | None] | None = None):
    """A documents table with columns that clash with names used in results."""
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, 0.5, len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Texts with nulls, empty ones, copies, near copies, shared passages and a very long one."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "x", "é", "a" * 3000]
    base = [sentence(rng, rng.randint(3, 60)) for _ in range(25)]
    texts += base + base[:5]
    for text in base[5:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{rng.choice(base)}\n{rng.choice(base)}\n\n{sentence(rng, 12)}" for _ in range(15)]
    texts.append("\n".join(sentence(rng, 15) for _ in range(400)))
    return texts
