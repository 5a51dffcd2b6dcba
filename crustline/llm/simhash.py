"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

Two documents are linked when their 64-bit fingerprints differ in at most four
bits; linked documents form classes.  Links are found through keys made of
codewords of the binary Golay code.  The fingerprint is cut into segments of
23, 23 and 18 bits.  With at most four differing bits in all, two of the three
segments differ in at most two bits together.  Every 23-bit value lies within
three bits of exactly one codeword, its centre, and within four bits of one to
six codewords; values that differ in one bit have each other's centre within
four bits, and values that differ in two bits share a codeword within four.
So for each pair of segments the keys (centre, near codeword) and (near
codeword, centre) meet for every link, about 29 keys per fingerprint.
Fingerprints that share a key are then compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.operators.components import connected_components
from crustline.llm.scratch import Scratch
from crustline.llm.words import text_blocks

HASH_SEED = 42
MAX_DISTANCE = 4
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and number of bits
GENERATOR = 0b101011100011  # x^11+x^9+x^7+x^6+x^5+x+1, a generator of the Golay code
SMALL_GROUP = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of the word shingles of a text, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    count = max(1, len(words) - shingle_words + 1)
    digest, votes = xxhash.xxh64_digest, np.zeros(64, np.int64)
    last = ends[min(shingle_words, len(words)) :]
    for at in range(0, count, 1 << 15):
        cuts = zip(ends[at : min(count, at + (1 << 15))], last[at:])
        hashes = b"".join([digest(joined[start : end - 1], HASH_SEED) for start, end in cuts])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            values = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), values], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 12-bit upper parts, and for each remainder the error patterns of up to four bits.

    The first pattern is the one of at most three bits, which leads to the
    centre; rows with fewer than six patterns repeat it.
    """
    remainders = np.arange(1 << 12) << 11
    for bit in range(22, 10, -1):
        remainders ^= (remainders >> bit & 1) * (GENERATOR << (bit - 11))
    found: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            found.setdefault(int(remainders[pattern >> 11] ^ (pattern & 0x7FF)), []).append(pattern)
    patterns = np.array([found[s] + found[s][:1] * (6 - len(found[s])) for s in range(1 << 11)])
    return remainders, patterns


def near_codewords(values: np.ndarray) -> np.ndarray:
    """Per 23-bit value the 12-bit indexes of six codewords within four bits, the centre first."""
    remainders, patterns = _golay()
    syndromes = remainders[values >> 11] ^ (values & 0x7FF)
    return (values[:, None] ^ patterns[syndromes]) >> 11


def link_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and for each the index of its fingerprint."""
    near = [near_codewords((prints >> np.uint64(first) & np.uint64((1 << n) - 1)).astype(np.int64)) for first, n in SEGMENTS]
    columns = []
    for number, (a, b) in enumerate(combinations(near, 2)):
        columns += [number << 24 | a[:, :1] << 12 | b, number << 24 | a[:, 1:] << 12 | b[:, :1]]
    keys = np.column_stack(columns)
    keys.sort(axis=1)
    fresh = np.column_stack([np.ones(len(keys), bool), keys[:, 1:] != keys[:, :-1]])
    return keys[fresh], np.nonzero(fresh)[0]


def _spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever is linked within a group, at most one per member.

    Members leave the search as soon as they are reached, so a dense group of
    near copies takes few comparisons.
    """
    links = []
    while len(prints):
        found, prints = [prints[0]], prints[1:]
        while found and len(prints):
            at = found.pop()
            near = np.bitwise_count(prints ^ at) <= MAX_DISTANCE
            reached = prints[near]
            links += [(at, x) for x in reached]
            found += list(reached)
            prints = prints[~near]
    return links


def _group_links(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links within groups of equal keys; rows are sorted by key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    out = [np.zeros((0, 2), np.uint64)]
    for step in range(1, min(SMALL_GROUP, len(keys))):
        first = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes)[: len(keys) - step] & (keys[step:] == keys[:-step]))
        a, b = prints[first], prints[first + step]
        close = np.bitwise_count(a ^ b) <= MAX_DISTANCE
        out.append(np.column_stack([a[close], b[close]]))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        out.append(np.array(_spanning_links(prints[start : start + size]), np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(out), axis=0)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most four differing bits.

    ``prints`` has one column of distinct fingerprints.  A task holds the
    fingerprints of one key at a time, eight bytes each.
    """

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys, rows = link_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fingerprint"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            keys, values = (np.concatenate(x) for x in zip(*parts))
            found = _group_links(keys, values.view(np.uint64)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut or held and held[-1][0][-1] != keys[0]:
                if held and not cut:
                    yield links(held)
                else:
                    yield links([*held, (keys[:cut], values[:cut])])
                held = []
            held.append((keys[cut:], values[cut:]))
        if held:
            yield links(held)

    keys = prints.mapInArrow(keyed, "key long, fingerprint long").repartition("key").sortWithinPartitions("key")
    return keys.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and
    empty texts have fingerprint 0 and are linked like others.  Repeated rows
    stay repeated, other columns are ignored and an empty table gives no rows.
    """
    with Scratch(documents.sparkSession, "simhash") as scratch:
        prints = scratch.store(fingerprints(documents, shingle_words))
        # Copies meet here, combined before the shuffle; only distinct fingerprints go on.
        distinct = scratch.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
        roots = connected_components(fingerprint_links(distinct.select("fingerprint")))
        rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
        firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        classes = rooted.join(firsts, "root").select("fingerprint", "component_id")
        digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
        return scratch.result(prints.join(classes, "fingerprint").select("doc_id", digits, "component_id"))
