import numpy as np
import xxhash

from crustline.llm import simhash
from tests.llm.data import documents, odd_texts


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints: list[int]) -> list[int]:
    """The smallest position reachable over links of at most four bits, for each position."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_classes_match_all_pairs(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == classes(prints)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_keys_meet_for_every_link_of_up_to_four_bits():
    rng = np.random.default_rng(3)
    for bits in range(5):
        a = rng.integers(1 << 63, size=500, dtype=np.uint64) * np.uint64(2)
        flips = [sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in a]
        sides = [simhash.link_keys(x) for x in (a, a ^ np.array(flips, np.uint64))]
        met = set(zip(*map(list, sides[0]))) & set(zip(*map(list, sides[1])))
        assert {row for _, row in met} == set(range(len(a)))


def test_dense_group_is_connected_without_all_pairs():
    prints = np.array([1 << i for i in range(60)], np.uint64)
    links = simhash._spanning_links(prints)
    assert len(links) == 59


def test_links_in_tasks_with_few_rows():
    for rows in range(1, 20):
        prints = np.arange(rows, dtype=np.uint64)
        links = simhash._group_links(np.full(rows, 7), prints)
        assert set(links.ravel().tolist()) == (set(range(rows)) if rows > 1 else set())
