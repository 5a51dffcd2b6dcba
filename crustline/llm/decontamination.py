"""Documents that contain benchmark items, up to a share of edited words.

Edit distance is turned into Hamming distance by random walks (Chakraborty,
Goldenberg and Koucky, 2016): a walk starts at a word, outputs the word under
it at every step and moves on, or not, by a random bit of that word and step.
Texts with few edits between them mostly give equal outputs at equal steps, so
sampling a few steps is a locality-sensitive hash.  Walks start at every word
of every document and of every item.  Where a sample agrees, the window of the
item's size around it is compared with the whole item by exact edit distance.
Repeating walks and samples brings the recall close to one.

Short items leave walks too little room.  They are cut into parts, one more
than the edits allowed, so that one part at least stands unchanged in every
copy; items too short for an edit are one part.  This finds all copies.

Items are used in blocks of bounded size, so their number is not limited.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.llm.words import text_blocks

WALKS = 2
STEPS = 14
SAMPLES_PER_WALK = 3
SAMPLED_STEPS = 5
# Walks over small blocks of text stay in the processor's cache.
BLOCK_BYTES = 1 << 18
# Items from this size on are found by walks, shorter ones by their parts.
WALK_WORDS = 20
PART_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Thai and Lao, Tibetan and Burmese, Khmer, Japanese kana, Chinese characters.
UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
BLOCK_WORDS = 100_000
FILTER_BITS = 22
MATCH_SCHEMA = "doc_id long, item_id long, first_word long, last_word long, edits int"


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each white-space separated word, in lower case.

    In scripts that are written without spaces every character is a word.
    """
    lower = text.decode(errors="replace").lower()
    if not lower.isascii():
        lower = UNSPACED.sub(r" \1 ", lower)
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, lower.encode().split())), np.uint64)


def _plan() -> list[tuple[np.uint64, list[list[int]], np.ndarray]]:
    """Per walk its odd multiplier, the steps of each sample and the samples' multipliers."""
    rng = np.random.default_rng(11)
    odd = lambda *shape: rng.integers(1 << 63, size=shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    # Samples that reach less far into the text are less likely to meet an edit.
    reach = [STEPS - 2 * (i % 2) for i in range(SAMPLES_PER_WALK)]
    steps = lambda n: sorted({0, n - 1, *(int(x) for x in rng.choice(np.arange(2, n - 2), SAMPLED_STEPS - 2, replace=False))})
    return [(odd(1)[0], [steps(n) for n in reach], odd(SAMPLES_PER_WALK, SAMPLED_STEPS)) for _ in range(WALKS)]


PLAN = _plan()


def walk_samples(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each sample the hashes of walks from every word, and how many words they have used.

    Walks that come to the end of ``words`` stay on the last one.
    """
    last = len(words) - 1
    for multiplier, samples, factors in PLAN:
        bits = words * multiplier
        at = np.arange(len(words))
        sums = np.zeros((len(samples), len(words)), np.uint64)
        used = [None] * len(samples)
        for step in range(STEPS):
            for i, steps in enumerate(samples):
                if step in steps:
                    sums[i] += words[at] * factors[i, steps.index(step)] ^ np.uint64(step)
                    used[i] = at
            at = np.minimum(at + (bits[at] >> np.uint64(63 - step) & np.uint64(1)).astype(np.int64), last)
        for i in range(len(samples)):
            yield sums[i], used[i] - np.arange(len(words)) + 1


def part_hashes(words: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """For each size from one to ``most`` the hashes of so many words in a row, from every word on."""
    sums = np.zeros(len(words), np.uint64)
    for size in range(1, most + 1):
        sums = sums[: max(0, len(words) - size + 1)] * PART_FACTOR + words[size - 1 :]
        yield sums * PART_FACTOR


def sample_table(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Hashes, items and places in them sorted by hash, after a filter of the hashes that occur."""
    keys, numbers, starts = (np.concatenate(x) for x in zip(*rows))
    order = np.argsort(keys, kind="stable")
    present = np.zeros(1 << FILTER_BITS, bool)
    present[keys >> np.uint64(64 - FILTER_BITS)] = True
    return present, keys[order], numbers[order], starts[order]


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and the earliest end of such a part.

    Bit-parallel (Myers, 1999), one bit per word of the item.
    """
    size, places = len(item), {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    ones, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = ones, 0, size
    best = (size, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (~(horizontal | plus) & ones), plus & horizontal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & ones, down << 1 & ones
        plus, minus = down | (~(vertical | up) & ones), up & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


@dataclass
class ItemBlock:
    """The items of one block, with the samples of their walks and their parts in sorted tables."""

    share: float
    ids: list[int] = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)

    def add(self, item_id: int, text: str | None) -> None:
        words = word_hashes((text or "").encode())
        if len(words):
            self.ids.append(item_id)
            self.words.append(words)

    def size(self) -> int:
        return sum(map(len, self.words))

    def allowed(self, item: np.ndarray) -> int:
        return int(self.share * len(item))

    def index(self) -> None:
        walks: list[list[tuple]] = [[] for _ in range(WALKS * SAMPLES_PER_WALK)]
        parts: dict[int, list[tuple]] = {}
        for number, words in enumerate(self.words):
            if len(words) < WALK_WORDS:
                count = min(self.allowed(words) + 1, len(words))
                edges = [i * len(words) // count for i in range(count + 1)]
                hashes = list(part_hashes(words, max(np.diff(edges))))
                for start, stop in zip(edges, edges[1:]):
                    key = hashes[stop - start - 1][start : start + 1]
                    parts.setdefault(stop - start, []).append((key, np.array([number]), np.array([start])))
                continue
            for table, (keys, used) in zip(walks, walk_samples(words)):
                inside = np.flatnonzero(np.arange(len(words)) + used < len(words) + (used == 1))
                table.append((keys[inside], np.full(len(inside), number), inside))
        self.walks = [sample_table(rows) for rows in walks if rows]
        self.parts = {size: sample_table(rows) for size, rows in parts.items()}

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Rows (item, word of ``words`` where the item would begin) to compare, each once."""
        samples = [(table, own) for table, (own, _) in zip(self.walks, walk_samples(words))] if self.walks else []
        sizes = enumerate(part_hashes(words, min(max(self.parts, default=0), len(words))), 1)
        samples += [(self.parts[size], own) for size, own in sizes if size in self.parts]
        found = [np.zeros((0, 2), np.int64)]
        for (present, keys, numbers, starts), own in samples:
            place = own >> np.uint64(64 - FILTER_BITS)
            at = np.flatnonzero(present[place])
            low, high = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], side="right")
            at, low, counts = at[high > low], low[high > low], (high - low)[high > low]
            rows = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            found.append(np.column_stack([numbers[rows], np.repeat(at, counts) - starts[rows]]))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item id, first and last word of the passage and edits, for every match."""
        hashes = [word_hashes(t) for t in texts]
        ends = np.cumsum([len(x) for x in hashes])
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        if not len(words) or not self.ids:
            return
        done: dict[tuple[int, int], int] = {}
        for number, begin in self.candidates(words).tolist():
            item = self.words[number]
            allowed = self.allowed(item)
            middle = min(max(begin + len(item) // 2, 0), len(words) - 1)
            text = int(np.searchsorted(ends, middle, side="right"))
            if begin < done.get((text, number), -1):
                continue  # inside a passage that is already reported
            first, last = int(ends[text]) - len(hashes[text]), int(ends[text])
            low, high = max(first, begin - allowed), min(last, begin + len(item) + allowed)
            window, pattern = words[low:high].tolist(), item.tolist()
            distinct = set(pattern)
            if len(distinct.intersection(window)) < len(distinct) - allowed:
                continue  # an edit takes away one of the item's words at most
            edits, end = best_match(pattern, window)
            if edits <= allowed:
                start = end - best_match(pattern[::-1], window[:end][::-1])[1]
                done[text, number] = low + end
                yield text, self.ids[number], low + start - first, low + end - 1 - first, edits


def item_blocks(benchmark: DataFrame, share: float) -> Iterator[ItemBlock]:
    """The items in blocks of about ``BLOCK_WORDS`` words; the driver holds one block at a time."""
    block = ItemBlock(share)
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.add(row.item_id, row.text)
        if block.size() >= BLOCK_WORDS:
            block.index()
            yield block
            block = ItemBlock(share)
    if block.ids:
        block.index()
        yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """Passages of documents that equal a benchmark item up to ``share`` of its words edited.

    One row per document, item and passage: ``doc_id``, ``item_id``, first and
    last word of the passage (from 0) and the number of edits.  Words are
    compared in lower case; characters of scripts without spaces count as
    words.  Items of any length are searched for, so an item of one common
    word matches wherever that word stands.  Null and empty texts and items
    match nothing; repeated rows match alike; other columns are ignored.
    """

    def find(block: ItemBlock, rows: DataFrame) -> DataFrame:
        def matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in text_blocks(batches, BLOCK_BYTES):
                ids = part.column("doc_id").to_pylist()
                if found := [(ids[text], *rest) for text, *rest in block.matches(texts)]:
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
                    names = ("doc_id", "item_id", "first_word", "last_word", "edits")
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        return rows.mapInArrow(matches, MATCH_SCHEMA)

    found = documents.sparkSession.createDataFrame([], MATCH_SCHEMA)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    for block in item_blocks(benchmark.select(F.col("item_id").cast("long"), "text"), share):
        found = found.unionByName(find(block, rows))
    return found


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """The rows of ``documents``, all columns, that hold no passage of ``benchmark_matches``."""

    def keep(block: ItemBlock, rows: DataFrame) -> DataFrame:
        def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in text_blocks(batches, BLOCK_BYTES):
                hit = {text for text, *_ in block.matches(texts)}
                yield part.filter(pa.array([i not in hit for i in range(len(texts))], pa.bool_()))

        return rows.mapInArrow(clean, documents.schema)

    for block in item_blocks(benchmark.select(F.col("item_id").cast("long"), "text"), share):
        documents = keep(block, documents)
    return documents
