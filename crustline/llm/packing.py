"""Packing tokenized documents into training sequences by exact complements.

Documents become token ids, each ending with an end token.  Those longer than
a sequence are cut into full pieces and a rest.  Which lengths share a
sequence is decided on the histogram of lengths alone, which has at most one
entry per length: for the longest length left, a single, pair or triple of
available lengths that fills its gap exactly is looked up; where none exists,
the longest length that fits goes in and the search is repeated for the rest.
Each such pattern is used as often as its lengths are available.  Pieces of
equal length are interchangeable, so every piece finds its sequence from its
number among the pieces of its length.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.llm.scratch import Scratch
from crustline.llm.words import MEMO_BYTES, text_blocks, worker_memo

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"
# Pieces of one length are numbered in so many independent groups.
NUMBERING_GROUPS = 64
# A word of letters and ASCII punctuation after it.  Its last letter is one that stays a single letter in lower case and in any normal form.
ENDING = r"^(?P<word>\pL*[A-Za-zÀ-ÖØ-öø-ÿΑ-Ωα-ωА-я])(?P<end>[!-/:-@\[-`{-~]+)$"


def id_array(ids: list[np.ndarray], ends: np.ndarray) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit numbers, one binary value up to each of ``ends``."""
    data = np.concatenate([np.zeros(0, "<u4"), *ids])
    offsets = 4 * np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def word_encoder(tokenizer_json: str) -> tuple[Callable[[pa.Array], pa.Array], bool]:
    """A function from words to their token ids, and whether the tokenizer parts letters from punctuation.

    For tokenizers that drop white space and never join words across it, so
    that a text's ids are the ids of its words in order.  Where the tokenizer
    also marks the ends of words, many words of letters are encoded in one
    call and cut at those marks.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task one core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def apart(words: pa.Array) -> pa.Array:
        ids = ids_of(words.to_pylist())
        return id_array(ids, np.cumsum([len(x) for x in ids]))

    whole, letters, mark = ids_of(["ab.", "ab", "."])
    marked = bool(ends.any()) and whole.tolist() == [*letters, *mark]

    def together(words: pa.Array) -> pa.Array:
        ids = ids_of([" ".join(words.to_pylist())])[0]
        cuts = np.flatnonzero(ends[ids]) + 1
        return id_array([ids], cuts) if len(cuts) == len(words) else apart(words)

    def encode(words: pa.Array) -> pa.Array:
        plain = pc.and_(pc.match_substring_regex(words, r"^\pL+$"), marked)
        order = pc.sort_indices(plain)
        words, others = words.take(order), len(words) - (pc.sum(plain).as_py() or 0)
        parts = [together(words.slice(start, 512)) for start in range(others, len(words), 512)]
        return pa.concat_arrays([apart(words.slice(0, others)), *parts]).take(pc.sort_indices(order))

    return encode, marked


class WordIds:
    """The token ids of words, which a worker computes once.

    Once they take ``limit`` bytes, only the words of the latest call stay.  So
    frequent words stay, and rare ones are encoded again where they come up.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], limit: int = MEMO_BYTES // 2):
        self.encode, self.limit = encode, limit
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def of(self, words: pa.Array) -> pa.Array:
        numbered = words.dictionary_encode()
        distinct = numbered.dictionary
        at = pc.index_in(distinct, value_set=self.words)
        new = distinct.filter(at.is_null())
        fresh = self.encode(new)
        ids = pc.replace_with_mask(self.ids.take(at), at.is_null(), fresh)
        if self.words.nbytes + self.ids.nbytes > self.limit:
            self.words, self.ids = distinct, ids
        else:
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, fresh])
        return ids.take(numbered.indices)


def parted(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words of letters without the punctuation at their end, and that punctuation; other words are left whole."""
    word, end = pc.extract_regex(words, ENDING).flatten()
    return pc.coalesce(word, words), pc.coalesce(end, pa.scalar("", pa.large_string()))


def lower_text(text: bytes, added: list[bytes]) -> bytes:
    """A text with ASCII letters in lower case, but for words that would then hold a token of ``added``.

    Added tokens such as ``<|endoftext|>`` are found in the text as it is written.
    """
    lower = text.lower()
    if not any(token in lower for token in added):
        return lower
    return b" ".join(word if any(token in low for token in added) else low for word, low in zip(text.split(), lower.split()))


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: place, length and CRC-32 of the ids."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    end = np.array([end_id], "<u4").tobytes()
    added = [token["content"].lower().encode() for token in json.loads(tokenizer_json).get("added_tokens") or []]

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, parts = word_encoder(tokenizer_json)
        memo = worker_memo(key, encode, WordIds)
        upper, lower = encode(pa.array(["Ab", "ab"], pa.large_string()))
        ignores_case = upper == lower
        for rows_in, texts in text_blocks(batches):
            # The tokenizer ignores case; lower-casing ASCII first leaves fewer distinct words.
            texts = [lower_text(t, added) for t in texts] if ignores_case else texts
            # Cut at ASCII white space only, where the tokenizer cuts too.
            words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
            numbered = words.flatten().dictionary_encode()
            distinct = numbered.dictionary
            if parts:
                ids = memo.of(pa.concat_arrays(parted(distinct)))
                ids = pc.binary_join_element_wise(ids.slice(0, len(distinct)), ids.slice(len(distinct)), pa.scalar(b"", ids.type))
            else:
                ids = memo.of(distinct)
            ids = ids.take(numbered.indices)
            data, ends = ids.buffers()[2], np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
            rows = []
            for doc_id, first, last in zip(rows_in.column("doc_id").to_pylist(), ends, ends[1:]):
                own = data[first:last].to_pybytes() + end
                for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                    part = own[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pieces, PIECE_SCHEMA)


class _Lengths:
    """Available lengths as bits of two integers, so that sums are looked up in one step."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.counts = dict(counts)
        self.up = sum(1 << n for n in counts)
        self.down = sum(1 << (capacity - n) for n in counts)

    def take(self, length: int, times: int) -> None:
        self.counts[length] -= times
        if not self.counts[length]:
            self.up ^= 1 << length
            self.down ^= 1 << (self.capacity - length)

    def longest(self, most: int) -> int:
        """The longest available length up to ``most``, 0 if there is none."""
        return (self.up & ((2 << most) - 1)).bit_length() - 1 if most > 0 and self.up & ((2 << most) - 1) else 0

    def fits(self, lengths: tuple[int, ...]) -> bool:
        return all(self.counts.get(n, 0) >= lengths.count(n) for n in lengths)

    def pair(self, total: int, taken: tuple[int, ...] = ()) -> tuple[int, ...]:
        """Two available lengths with this sum, the longest first; nothing if there are none."""
        both = self.up & (self.down >> (self.capacity - total)) if total > 1 else 0
        while both:
            a = both.bit_length() - 1
            if 2 * a < total:
                break
            if self.fits((a, total - a, *taken)):
                return a, total - a
            both ^= 1 << a
        return ()

    def exact(self, gap: int, taken: tuple[int, ...]) -> tuple[int, ...]:
        """One, two or three available lengths that fill ``gap`` exactly."""
        if self.fits((gap, *taken)):
            return (gap,)
        if found := self.pair(gap, taken):
            return found
        a = self.longest(gap - 2)
        while 3 * a >= gap:
            if self.fits((a, *taken)) and (found := self.pair(gap - a, (a, *taken))):
                return a, *found
            a = self.longest(a - 1)
        return ()


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences each fills; uses up every length."""
    left, patterns = _Lengths(counts, capacity), []
    while longest := left.longest(capacity):
        pattern: tuple[int, ...] = (longest,)
        while gap := capacity - sum(pattern):
            if found := left.exact(gap, pattern):
                pattern += found
                break
            longest = left.longest(gap)
            while longest and not left.fits((longest, *pattern)):
                longest = left.longest(longest - 1)
            if not longest:
                break
            pattern += (longest,)
        times = min(left.counts[n] // pattern.count(n) for n in set(pattern))
        for n in pattern:
            left.take(n, times)
        patterns.append((pattern, times))
    return patterns


def slots(patterns: list[tuple[tuple[int, ...], int]], capacity: int) -> np.ndarray:
    """Rows (length and first number, sequence, offset), sorted, for every place in every pattern.

    The first column holds ``length << 40 | number``: pieces of that length
    from that number on go to the place, one sequence each.
    """
    used, rows, sequence = [0] * (capacity + 1), [], 0
    for pattern, times in patterns:
        offset = 0
        for n in pattern:
            rows.append((n << 40 | used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document, as token ids, in sequences of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text is the end token alone.  Repeated ``doc_id`` are packed
    as documents of their own.  An empty table gives no rows.
    """
    with Scratch(documents.sparkSession, "packing") as scratch:
        group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).alias("part")
        pieces = scratch.store(token_pieces(documents, tokenizer_json, capacity, end_id)).select("*", group)
        sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
        # At most one row per length.
        counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
        table = slots(pack_lengths(counts, capacity), capacity)

        before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
        within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
        numbered = pieces.withColumn("number", F.row_number().over(within) - 1).join(firsts, ["length", "part"])

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wanted = batch.column("length").to_numpy() << 40 | batch.column("number").to_numpy()
                at = table[np.searchsorted(table[:, 0], wanted, side="right") - 1]
                columns = [batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
                columns += [pa.array(at[:, 1] + wanted - at[:, 0]), pa.array(at[:, 2])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
                yield pa.RecordBatch.from_arrays(columns, names)

        number = (F.col("first") + F.col("number")).cast("long").alias("number")
        columns = ("doc_id", "piece", "start", "length", "ids_crc32", number)
        return scratch.result(numbered.select(*columns).mapInArrow(place, PACKED_SCHEMA))
