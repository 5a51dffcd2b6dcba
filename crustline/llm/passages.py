"""Removal of passages that an earlier document already has, byte by byte.

A byte goes when it lies in a string of 50 bytes that also starts in a document
with a smaller ``doc_id``.  Strings are brought together by their anchor, the
16-byte gram in them with the smallest hash: equal strings have equal anchors,
and neighbouring strings mostly share one.

1. Every document lists its anchors; those found in one document alone drop out.
2. Around each remaining anchor the text of its strings is cut out and sent to
   the shard of the anchor.  Copies of one cut are combined before the shuffle.
3. Each shard groups its cuts by anchor and builds suffix arrays of them by
   Larsson and Sadakane's refinement, and the common prefixes of neighbours in
   them by Kasai's method.  Neighbours with 50 bytes in common are equal strings,
   of which all but those of the smallest ``doc_id`` are marked.  An anchor with
   very many cuts has several suffix arrays, whose strings are looked up in each
   other by binary search.
4. The marked ranges come back to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.llm.words import text_blocks

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 1 << 23  # below 2^24, the positions that fit beside a hash
POSITION = np.uint64((1 << 24) - 1)
SHARDS_PER_PARTITION = 4
SORT_BYTES = 1 << 22
GROUP_BYTES = 1 << 18  # small suffix arrays are sorted faster
# Two words of eight bytes differ by less than 256^n if all but their last n bytes are equal.
BYTE_LIMITS = np.array([1 << 8 * n for n in range(8)], np.uint64)
CUT_SCHEMA = "shard int, keys binary, docs binary, starts binary, sizes binary, text binary"
CODEC = pa.Codec("zstd", compression_level=3)  # packs text closer than the codec that Spark shuffles with
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def _next_eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    x = text.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] << np.uint64(8 * step) | x[step:]
    return x


@dataclass
class Runs:
    """Runs of neighbouring strings with the same anchor, in a block of texts."""

    keys: np.ndarray  # hash of the anchor
    texts: np.ndarray  # number of the text
    starts: np.ndarray  # first string, in the block
    stops: np.ndarray  # end of the last string, in the block


def anchor_runs(texts: list[bytes]) -> tuple[bytes, np.ndarray, Runs]:
    """The joined texts, where each begins, and the runs of all strings within them.

    A text longer than a block is taken in overlapping parts by the caller.
    """
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return data, begins, Runs(none.astype(np.uint64), none, none, none)
    eight = _mixed(_next_eight(np.frombuffer(data, np.uint8)))
    grams = _mixed(eight[:-8] * np.uint64(3) + eight[8:])
    # The smallest hash of each window, with its position in the lower bits.
    least = grams & ~POSITION | np.arange(len(grams), dtype=np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[: width - window], least[window - width :])
    anchors = (least & POSITION).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.maximum(0, sizes - LENGTH + 1))
    starts = np.arange(len(text)) + (begins - (np.cumsum(np.maximum(0, sizes - LENGTH + 1)) - np.maximum(0, sizes - LENGTH + 1)))[text]
    own = anchors[starts]
    first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (text[1:] != text[:-1])]) if len(own) else none
    last = np.r_[first[1:], len(own)][: len(first)] - 1
    return data, begins, Runs(grams[own[first]], text[first], starts[first], starts[last] + LENGTH)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[bytes]]]:
    """Blocks of rows as (rows, row of each text, where it begins in the row, texts).

    Texts longer than a block come in parts that overlap by one string less a
    byte.  Rows without a ``doc_id`` are left out.
    """
    named = (batch.filter(pc.is_valid(batch.column("doc_id"))) for batch in batches)
    for rows, texts in text_blocks(named, BLOCK_BYTES // 2):
        step = BLOCK_BYTES - LENGTH
        if sum(map(len, texts)) <= BLOCK_BYTES:
            yield rows, np.arange(len(texts)), np.zeros(len(texts), np.int64), texts
            continue
        for number, text in enumerate(texts):
            for at in range(0, max(1, len(text) - LENGTH + 1), step):
                yield rows, np.array([number]), np.array([at]), [text[at : at + step + LENGTH - 1]]


def _codes(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each anchor, and a code of shard and 32 bits of its hash."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    return shard, shard << 32 | (keys // np.uint64(shards) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _slices(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard in a sorted array and its slice."""
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.zeros(0, int)
    for start, stop in zip(cuts, np.r_[cuts[1:], len(shard)]):
        yield int(shard[start]), slice(start, stop)


def _by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one shard after the other, from rows sorted by shard."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["shard"] != row["shard"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _joined(rows: list[dict], name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(r[name] for r in rows), kind)


def pack_cuts(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, text: bytes) -> tuple[bytes, bytes, bytes, bytes]:
    """Some cuts of a shard as they are shuffled: documents, starts and text compressed, sizes as single bytes."""
    # A text has under 2^31 bytes, so a start fits in four.
    columns = (docs.tobytes(), starts.astype(np.uint32).tobytes(), text)
    docs, starts, text = (CODEC.compress(c, asbytes=True) if c else b"" for c in columns)
    return docs, starts, sizes.astype(np.uint8).tobytes(), text


def unpack_cuts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """The documents, starts, sizes and text of ``pack_cuts``."""
    sizes = np.frombuffer(row["sizes"], np.uint8).astype(np.int64)
    docs = np.frombuffer(CODEC.decompress(row["docs"], 8 * len(sizes)), np.int64)
    starts = np.frombuffer(CODEC.decompress(row["starts"], 4 * len(sizes)), np.uint32).astype(np.int64)
    text = CODEC.decompress(row["text"], int(sizes.sum()), asbytes=True) if row["text"] else b""
    return docs, starts, sizes, text


def shared_anchors(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id`` and ``anchors``, the codes of its anchors that other documents have too."""

    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers, _, texts in _parts(batches):
            _, _, runs = anchor_runs(texts)
            shard, codes = _codes(runs.keys, shards)
            docs = rows.column("doc_id").to_numpy()[numbers][runs.texts]
            base = int(docs.min()) if len(docs) else 0
            docs = docs - base
            docs = docs.astype(np.min_scalar_type(int(docs.max()) if len(docs) else 0))
            order = np.argsort(shard, kind="stable")
            out = [
                (number, base, docs.dtype.str, docs[order[part]].tobytes(), codes[order[part]].astype(np.uint32).tobytes())
                for number, part in _slices(shard[order])
            ]
            if out:
                types = (pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["shard", "base", "kind", "docs", "codes"])

    def keep_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_shard(batches):
            codes = _joined(rows, "codes", np.uint32)
            docs = np.concatenate([np.frombuffer(r["docs"], r["kind"]).astype(np.int64) + r["base"] for r in rows])
            order = np.lexsort((docs, codes))
            codes, docs = codes[order], docs[order]
            new = np.r_[True, codes[1:] != codes[:-1]]
            group, first = np.cumsum(new) - 1, np.flatnonzero(new)
            several = docs[first] != docs[np.r_[first[1:], len(docs)] - 1]
            keep = several[group] & (new | np.r_[True, docs[1:] != docs[:-1]])
            found = [docs[keep], rows[0]["shard"] << 32 | codes[keep].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc_id", "code"])

    listed = documents.mapInArrow(list_anchors, "shard int, base long, kind string, docs binary, codes binary")
    shared = listed.repartition("shard").sortWithinPartitions("shard").mapInArrow(keep_shared, "doc_id long, code long")
    return shared.groupBy("doc_id").agg(F.collect_list("code").alias("anchors"))


def _later_copies(cuts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same cut."""
    first: dict[bytes, int] = {}
    ids = docs.tolist()
    for cut, doc in zip(cuts, ids):
        if first.setdefault(cut, doc) > doc:
            first[cut] = doc
    return np.array([first[cut] < doc for cut, doc in zip(cuts, ids)], bool)


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a text in sorted order, and the rank of each.

    ``words`` holds the next eight bytes from every position.  After a first
    sort by them, suffixes that agree so far are sorted by the ranks of what
    follows, which doubles the bytes compared each time (Larsson and Sadakane,
    2007).  The text counts as followed by zeros; of equal suffixes the
    shorter comes first.
    """
    size, known = len(words), 8
    order = np.argsort(words)
    ranks = np.empty(size, np.int64)
    places, at, keys = np.arange(size), order, words[order]
    while len(places):
        new = np.r_[True, keys[1:] != keys[:-1]]
        ranks[at] = places[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        places = places[~(new & np.r_[new[1:], True])]
        at = order[places]
        after = at + known
        keys = ranks[at] << 32 | np.where(after < size, ranks[np.minimum(after, size - 1)] + known + 1, size - at)
        by_key = np.argsort(keys)
        at, keys = at[by_key], keys[by_key]
        order[places] = at
        known *= 2
    return order, ranks


def common_prefixes(words: np.ndarray, order: np.ndarray, ranks: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many bytes each suffix, in sorted order, has in common with the one before it.

    A suffix shares at most one byte less with its predecessor than the suffix
    that begins one byte earlier (Kasai et al., 2001), so only bytes beyond
    that are compared.  All cuts (``begins``, ``sizes``) are gone through at
    the same time, one byte after the other.
    """
    lengths = np.zeros(len(order), np.int64)
    longest_first = np.argsort(-sizes)
    begins, sizes = begins[longest_first], sizes[longest_first]
    shared = np.zeros(len(begins), np.int64)
    for step in range(sizes[0]):
        here = begins[: np.searchsorted(-sizes, -step)] + step
        before = order[ranks[here] - 1]
        shared = np.maximum(shared[: len(here)] - 1, 0)
        growing = np.arange(len(here))
        while len(growing):
            a, b = here[growing] + shared[growing], before[growing] + shared[growing]
            inside = np.maximum(a, b) < len(words)
            growing, a, b = growing[inside], a[inside], b[inside]
            equal = 8 - np.searchsorted(BYTE_LIMITS, words[a] ^ words[b], side="right")
            shared[growing] += equal
            growing = growing[equal == 8]
        shared[ranks[here] == 0] = 0  # the first suffix has none before it
        lengths[ranks[here]] = shared
    return lengths


class SortedStrings:
    """The strings of 50 bytes within some cuts of text, in sorted order."""

    def __init__(self, cuts: list[bytes], docs: np.ndarray):
        sizes = np.array([len(c) for c in cuts], np.int64)
        ends = np.cumsum(sizes)
        self.text = np.frombuffer(b"".join(cuts) + bytes(7), np.uint8)
        words = _next_eight(self.text)
        order, ranks = suffix_array(words)
        prefixes = common_prefixes(words, order, ranks, ends - sizes, sizes)
        whole = (np.repeat(ends, sizes) - np.arange(len(words)) >= LENGTH)[order]
        group = np.cumsum(prefixes < LENGTH)[whole]
        self.starts = order[whole]
        self.docs = np.repeat(docs, sizes)[self.starts]
        self.first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])  # of each group of equal strings
        self.least = np.minimum.reduceat(self.docs, self.first)

    def distinct(self) -> np.ndarray:
        strings = np.lib.stride_tricks.sliding_window_view(self.text, LENGTH)[self.starts[self.first]]
        return strings.view(f"S{LENGTH}").ravel()

    def repeated(self, others: list[SortedStrings]) -> np.ndarray:
        """Where strings start, in ascending order, that a document with a smaller id has here or in ``others``."""
        least = self.least
        for other in others:
            own, theirs = self.distinct(), other.distinct()
            at = np.minimum(np.searchsorted(theirs, own), len(theirs) - 1)
            least = np.where(theirs[at] == own, np.minimum(least, other.least[at]), least)
        return np.sort(self.starts[self.docs > np.repeat(least, np.diff(np.r_[self.first, len(self.docs)]))])


def repeated_in_cuts(cuts: list[bytes], docs: np.ndarray, sort_bytes: int = SORT_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges (number of the cut, start, stop) of strings that a cut of a smaller document has too.

    Cuts are sorted in blocks of about ``sort_bytes``, which bounds the memory
    that sorting takes; every block then searches the others.
    """
    if not cuts:
        return
    ends = np.cumsum([len(c) for c in cuts])
    edges = [0, *(np.flatnonzero(np.diff(ends // sort_bytes)) + 1).tolist(), len(cuts)]
    blocks = [SortedStrings(cuts[a:b], docs[a:b]) for a, b in zip(edges, edges[1:])]
    for number, (edge, block) in enumerate(zip(edges, blocks)):
        marked = block.repeated(blocks[:number] + blocks[number + 1 :])
        if len(marked):
            marked += ends[edge - 1] if edge else 0
            cut = np.searchsorted(ends, marked, side="right")
            first = np.flatnonzero(np.r_[True, (np.diff(marked) != 1) | (np.diff(cut) != 0)])
            last = np.r_[first[1:], len(marked)] - 1
            cut = cut[first]
            begins = np.r_[0, ends][cut]
            yield cut, marked[first] - begins, marked[last] - begins + LENGTH


def cuts_to_compare(keys: np.ndarray, sizes: np.ndarray, group_bytes: int = GROUP_BYTES) -> Iterator[np.ndarray]:
    """Groups of cuts that may have strings in common: all cuts of some anchors (``keys``), about ``group_bytes`` in all.

    A cut that is the only one of its anchor has no string in common with others and is left out.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    several = ~(new & np.r_[new[1:], True][: len(keys)])
    order, first = order[several], np.flatnonzero(new[several])
    if len(order):
        before = np.cumsum(sizes[order]) - sizes[order]
        group = before[first] // group_bytes
        yield from np.split(order, first[1:][group[1:] != group[:-1]])


def repeated_ranges(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of byte ranges to remove, which may overlap.

    ``documents`` has ``doc_id``, ``text`` and ``anchors``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers, offsets, texts in _parts(batches):
            data, begins, runs = anchor_runs(texts)
            shard, codes = _codes(runs.keys, shards)
            shared = np.unique(rows.column("anchors").flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            chosen = np.flatnonzero(np.isin(codes, shared))
            chosen = chosen[np.argsort(shard[chosen], kind="stable")]
            shard, text = shard[chosen], runs.texts[chosen]
            docs = rows.column("doc_id").to_numpy()[numbers][text]
            starts, sizes = runs.starts[chosen], (runs.stops - runs.starts)[chosen]
            keys = codes[chosen].astype(np.uint32)
            cuts = [data[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist())]
            starts = starts - begins[text] + offsets[text]
            later = _later_copies(cuts, docs)
            out = []
            for number, part in _slices(shard):
                # Cuts known to be copies travel without their text, as ranges to remove.
                for known in (False, True):
                    own = np.flatnonzero(later[part] == known) + part.start
                    if len(own):
                        keys_of, text_of = (b"", b"") if known else (keys[own].tobytes(), b"".join([cuts[i] for i in own]))
                        out.append((number, keys_of, *pack_cuts(docs[own], starts[own], sizes[own], text_of)))
            if out:
                types = (pa.int32(), *[pa.binary()] * 5)
                names = ["shard", "keys", "docs", "starts", "sizes", "text"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (docs, starts, stops)], ["doc_id", "start", "stop"])

        for rows in _by_shard(batches):
            for known in (r for r in rows if not r["text"]):
                docs, starts, sizes, _ = unpack_cuts(known)
                yield ranges(docs, starts, starts + sizes)
            unpacked = [unpack_cuts(r) for r in rows if r["text"]]
            if not unpacked:
                continue
            keys = _joined(rows, "keys", np.uint32)
            docs, starts, sizes = (np.concatenate(column) for column in list(zip(*unpacked))[:3])
            data = b"".join(text for *_, text in unpacked)
            begins = np.cumsum(sizes) - sizes
            cuts = [data[a : a + n] for a, n in zip(begins.tolist(), sizes.tolist())]
            later = _later_copies(cuts, docs)
            yield ranges(docs[later], starts[later], (starts + sizes)[later])
            rest = np.flatnonzero(~later)
            for group in cuts_to_compare(keys[rest], sizes[rest]):
                own = rest[group]
                for at, first, stop in repeated_in_cuts([cuts[i] for i in own], docs[own]):
                    yield ranges(docs[own[at]], starts[own[at]] + first, starts[own[at]] + stop)

    cuts = documents.mapInArrow(cut, CUT_SCHEMA).repartition("shard").sortWithinPartitions("shard")
    return cuts.mapInArrow(resolve, "doc_id long, start long, stop long")


def remove_ranges(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int]:
    """The text without these ranges, and how many separate runs of bytes they cover."""
    if not len(starts):
        return text, 0
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    begins, ends = starts[first], reach[np.r_[first[1:], len(starts)] - 1]
    kept = b"".join([text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)])])
    return kept, len(first)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """What remains of every document: bytes, bytes and runs removed, and the SHA-256 of the rest.

    ``doc_id`` identifies a document.  Null and empty texts have no bytes and
    lose none, like texts under 50 bytes.  Rows without a ``doc_id`` keep their
    text and take none from others.  Other columns are ignored; an empty table
    gives no rows.
    """
    shards = SHARDS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("long"), "text")

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            out = []
            for doc_id, text, ranges in zip(rows.column("doc_id").to_pylist(), texts, rows.column("ranges")):
                ranges = ranges.values
                starts, stops = (ranges.field(i).to_numpy() for i in (0, 1)) if ranges is not None else ((), ())
                kept, runs = remove_ranges(text, starts, stops)
                out.append((doc_id, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            types = (*[pa.int64()] * 4, pa.string())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    # Both joins are left joins from the same rows, so that the texts are shuffled once.
    anchored = documents.join(shared_anchors(documents, shards), "doc_id", "left")
    ranges = repeated_ranges(anchored, shards).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return documents.join(ranges, "doc_id", "left").mapInArrow(finish, RESULT_SCHEMA)
