import hashlib
import random
from itertools import takewhile

import numpy as np
import pytest

from crustline.llm import passages
from tests.llm.data import documents, odd_texts


def test_result_matches_every_string_compared(spark):
    texts = odd_texts()
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        runs = sum(i - 1 not in gone for i in gone)
        kept = bytes(c for i, c in enumerate(data) if i not in gone)
        expected[doc] = (len(data), len(gone), runs, hashlib.sha256(kept).hexdigest())
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert sum(gone for _, gone, _, _ in expected.values()) > 1000


def test_empty_table(spark):
    assert passages.repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("alphabet", [b"\0", b"ab", b"\0\x7f\xff", bytes(range(256))])
def test_suffixes_are_sorted_with_their_common_prefixes(alphabet):
    rng = random.Random(3)
    cuts = [bytes(rng.choices(alphabet, k=rng.randint(50, 90))) for _ in range(6)]
    cuts.append(cuts[0] + b"a")
    text, sizes = b"".join(cuts), np.array([len(c) for c in cuts])
    words = passages._next_eight(np.frombuffer(text + bytes(7), np.uint8))
    order, ranks = passages.suffix_array(words)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: (text[i:].ljust(len(text), b"\0"), -i))
    assert ranks[order].tolist() == list(range(len(text)))
    shared = passages.common_prefixes(words, order, ranks, np.cumsum(sizes) - sizes, sizes)
    for (a, b), n in zip(zip(order, order[1:]), shared[1:]):
        same = sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(text[a:], text[b:])))
        assert min(n, len(text) - max(a, b)) == same


@pytest.mark.parametrize("sort_bytes", [60, 700, 1 << 20])
def test_several_suffix_arrays_find_the_same_strings(sort_bytes):
    rng = random.Random(5)
    source = [bytes(rng.choices(b"\0ab\xff", k=200)) for _ in range(4)]
    cuts = [text[at : at + rng.randint(50, 84)] for text in source for at in rng.choices(range(110), k=12)]
    docs = np.array([rng.randrange(9) for _ in cuts])
    first = {}
    for cut, doc in zip(cuts, docs):
        for i in range(len(cut) - 49):
            first[cut[i : i + 50]] = min(doc, first.get(cut[i : i + 50], doc))
    expected = {(n, i) for n, cut in enumerate(cuts) for i in range(len(cut) - 49) if first[cut[i : i + 50]] < docs[n]}
    found = passages.repeated_in_cuts(cuts, docs, sort_bytes)
    assert {(n, i) for part in found for n, a, b in zip(*part) for i in range(a, b - 49)} == expected


def test_only_cuts_that_share_an_anchor_are_compared():
    keys, sizes = np.array([7, 1, 7, 3, 9, 1, 9, 9], np.uint32), np.full(8, 60)
    assert [g.tolist() for g in passages.cuts_to_compare(keys, sizes, 100)] == [[1, 5], [0, 2], [4, 6, 7]]
    assert [g.tolist() for g in passages.cuts_to_compare(keys, sizes)] == [[1, 5, 0, 2, 4, 6, 7]]
    assert not list(passages.cuts_to_compare(keys[2:5], sizes[:3])) and not list(passages.cuts_to_compare(keys[:0], sizes[:0]))


def test_cuts_are_shuffled_compressed():
    rng = random.Random(5)
    names = ["river", "stone", "market", "window", "garden", "letter", "summer", "engine"]
    cuts = [" ".join(rng.choices(names, k=12)).encode() for _ in range(500)]
    docs, starts = np.arange(10**12, 10**12 + 500), np.arange(500) * 70
    sizes = np.array([len(c) for c in cuts])
    packed = passages.pack_cuts(docs, starts, sizes, b"".join(cuts))
    assert sum(map(len, packed)) < sum(sizes) / 3
    row = dict(zip(("docs", "starts", "sizes", "text"), packed))
    for found, expected in zip(passages.unpack_cuts(row), (docs, starts, sizes)):
        assert found.tolist() == expected.tolist()
    assert passages.unpack_cuts(row)[3] == b"".join(cuts)
