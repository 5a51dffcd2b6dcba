import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crustline.llm import packing
from tests.llm.data import documents, odd_texts

# Made up to be hard to cut into words.
ODD_WORDS = ["It's", "don't!!", "x's", "ÉTÉ,", "naïve…", "…", "a1b2", "<|endoftext|>", "x<|endoftext|>.", "END<|endoftext|>start", "<|EndOfText|>", "<|startoftext|>a", "日本語。", "İst", "qİ.", "क़.", "ﬁn.", "_a_", "''t", "ΑΣ"]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def test_lengths_are_used_up_and_fill_few_sequences():
    rng = random.Random(1)
    for capacity, n in ((10, 200), (100, 500), (4096, 2000)):
        lengths = Counter(min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(n))
        patterns = packing.pack_lengths(lengths, capacity)
        used = Counter()
        for pattern, times in patterns:
            assert sum(pattern) <= capacity
            for length in pattern:
                used[length] += times
        assert used == lengths
        total = sum(k * v for k, v in lengths.items())
        assert sum(times for _, times in patterns) <= total / capacity * 1.01 + 1


def test_sequences_are_gapless_and_ids_match(spark, tokenizer_json):
    texts = [*odd_texts(), " ".join(ODD_WORDS)]
    capacity = 128
    rows = packing.pack_documents(documents(spark, texts), tokenizer_json, capacity).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = {}
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            part = np.array(ids[start : start + capacity], "<u4")
            expected[doc, start // capacity] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_special_tokens_in_a_text_keep_their_ids(spark, tokenizer_json):
    row = packing.pack_documents(documents(spark, ["end<|endoftext|>start"]), tokenizer_json).first()
    assert (row.length, row.ids_crc32) == (4, zlib.crc32(np.array([806, 49407, 1572, 1], "<u4").tobytes()))


def test_words_are_encoded_once_whatever_punctuation_ends_them(tokenizer_json):
    encode, asked = packing.word_encoder(tokenizer_json)[0], []
    ids = packing.WordIds(lambda words: asked.extend(words.to_pylist()) or encode(words))
    for text in ("tree tree, house", "(tree tree. house!? a1."):
        ids.of(pa.concat_arrays(packing.parted(pa.array(text.split(), pa.large_string()))))
    assert sorted(asked) == sorted({"tree", "house", "(tree", "a1.", "", ",", ".", "!?"})


def test_full_memory_keeps_the_latest_words():
    calls = []
    ids = packing.WordIds(lambda words: calls.append(len(words)) or words.cast(pa.large_binary()), limit=1)
    for text in ("a b", "b c", "c b c", "a"):
        words = pa.array(text.split(), pa.large_string())
        assert ids.of(words) == words.cast(pa.large_binary())
    assert calls == [2, 1, 0, 1]


def test_empty_table(spark, tokenizer_json):
    assert packing.pack_documents(documents(spark, []), tokenizer_json).count() == 0


def test_texts_without_words(spark, tokenizer_json):
    rows = packing.pack_documents(documents(spark, [None, "", " \n"]), tokenizer_json).collect()
    assert sorted((r.doc_id, r.length, r.ids_crc32) for r in rows) == [(i, 1, zlib.crc32(b"\1\0\0\0")) for i in range(3)]
