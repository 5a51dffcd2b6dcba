"""Repeated lines across a corpus, up to one edit, by deletion neighbourhoods.

A line goes when an earlier line (by ``doc_id``, then line number) has the
same words or is one edit away: one unit replaced, added or missing.  The unit
grows with the line.  It is a word in lines of ten words or more and a
character in shorter ones, which catches typing errors.  Short lines of under
20 characters, or whose digits differ, have to be equal: there one character
often makes another statement.

Two lines one edit apart share a variant, a line with one unit left out, or the
shorter line itself is a variant of the longer.  Hashes of all variants are
joined; each variant keeps its earliest line for every place of the missing
unit, so a variant shared by very many lines never leads to pairs among them.
Variants are made only for lines that share a half with another line: an edit
leaves one half of the units as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crustline.llm.scratch import Scratch
from crustline.llm.words import text_blocks

WORD_EDITS_FROM = 10  # words; shorter lines are compared by characters
CHARACTER_EDITS_FROM = 20  # characters
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
CHARACTER = 0xD6E8FEB86659FD93  # spreads code points over 64 bits
LINE_SCHEMA = "doc_id long, line_no int, high long, low long, halves array<long>"
VARIANT_SCHEMA = "doc_id long, line_no int, variant long, place int"
NEW_TEXT = "text without repeated lines"
REMOVED = ("doc_id", "line_no", "kept_doc_id", "kept_line_no", "edits")


def line_units(words: list[bytes]) -> list[bytes] | str:
    """What an edit of the line changes one of: its words, or the characters of a short line."""
    return words if len(words) >= WORD_EDITS_FROM else b" ".join(words).decode(errors="replace")


def _digits(units: list[bytes] | str) -> bytes:
    """What has to be equal in both lines: the digits of a short line, behind a mark that sets short lines apart."""
    return b"short" + re.sub(r"\D+", "", units).encode() if isinstance(units, str) else b""


def half_keys(units: list[bytes] | str) -> list[int]:
    """Hashes of the first and last half of a line and of the line one unit shorter; none for very short lines.

    Lines one edit apart have a key in common.
    """
    if isinstance(units, str) and len(units) < CHARACTER_EDITS_FROM:
        return []
    keys, same = set(), _digits(units)
    for n in (len(units), len(units) - 1):
        for last, half in enumerate((units[: n // 2], units[len(units) - (n - n // 2) :])):
            text = half.encode() if isinstance(half, str) else b" ".join(half)
            keys.add(xxhash.xxh3_64_intdigest(same + text, last))
    return [k - (1 << 63) for k in keys]


def line_variants(units: list[bytes] | str) -> np.ndarray:
    """Hashes of the line and of the line without its first, second, ... unit."""
    if isinstance(units, str):
        hashes = np.frombuffer(units.encode("utf-32-le", "replace"), np.uint32) * np.uint64(CHARACTER)
        hashes ^= hashes >> np.uint64(29)
    else:
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, units)), np.uint64)
    powers = np.full(len(units), BASE, np.uint64)
    powers[:1] = 1
    sums = np.r_[np.uint64(0), np.cumsum(hashes * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)]
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(BASE, -1, 1 << 64))
    return (np.r_[sums[-1], without] + np.uint64(xxhash.xxh3_64_intdigest(_digits(units)))).view(np.int64)


def within_one_edit(a: list[bytes] | str, b: list[bytes] | str) -> bool:
    """Whether one replaced, added or missing unit, or none, separates two lines."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _line_table(documents: DataFrame) -> DataFrame:
    """One row per line that has a word: its place, a 128-bit hash and the keys of its halves."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            out = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                for line_no, line in enumerate(text.split(b"\n")):
                    if words := line.split():
                        digest = xxhash.xxh3_128_digest(b" ".join(words))
                        high, low = (int.from_bytes(x, signed=True) for x in (digest[:8], digest[8:]))
                        out.append((doc_id, line_no, high, low, half_keys(line_units(words))))
            if out:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                names = ("doc_id", "line_no", "high", "low", "halves")
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    named = documents.where(F.col("doc_id").isNotNull())
    return named.select(F.col("doc_id").cast("long"), "text").mapInArrow(lines, LINE_SCHEMA)


def _variants(lines: DataFrame) -> DataFrame:
    """The variants of every line: the whole line has place -1, others that of the missing unit."""

    def variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = [line_variants(line_units(t.split())) for t in texts]
            sizes = [len(x) for x in found]
            places = np.concatenate([np.arange(-1, n - 1, dtype=np.int32) for n in sizes])
            own = [np.repeat(rows.column(n).to_numpy(), sizes) for n in ("doc_id", "line_no")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*own, np.concatenate(found), places)], ["doc_id", "line_no", "variant", "place"])

    return lines.mapInArrow(variants, VARIANT_SCHEMA)


def _verified(pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose columns ``line`` and ``kept_line`` are within one edit."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("line").to_pylist(), batch.column("kept_line").to_pylist())
            yield batch.filter(pa.array([within_one_edit(*(line_units(x.encode().split()) for x in pair)) for pair in both], pa.bool_()))

    return pairs.mapInArrow(verify, pairs.schema)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines that repeat an earlier one: place, place of that earlier line and ``edits`` (0 or 1).

    Line numbers count from 0.  Lines are compared by their words, so white
    space does not matter; lines without words, null and empty texts have
    nothing to repeat.  Of repeated rows with one ``doc_id`` equal line
    numbers count as the same line.  Rows without a ``doc_id`` take no part.
    Other columns are ignored; an empty table gives no rows.
    """
    place = F.struct("doc_id", "line_no")
    with Scratch(documents.sparkSession, "lines") as scratch:
        lines = scratch.store(_line_table(documents))
        firsts = scratch.store(
            lines.groupBy("high", "low")
            .agg(F.min(F.struct("doc_id", "line_no", "halves")).alias("first"), F.count(F.lit(1)).alias("uses"))
            .select("high", "low", "first.*", "uses")
        )
        origins = firsts.where("uses > 1").select("high", "low", F.col("doc_id").alias("kept_doc_id"), F.col("line_no").alias("kept_line_no"))
        exact = lines.join(origins, ["high", "low"]).where((F.col("doc_id") != F.col("kept_doc_id")) | (F.col("line_no") != F.col("kept_line_no")))

        halves = firsts.select("doc_id", "line_no", F.explode("halves").alias("half"))
        shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
        wanted = halves.join(shared, "half").select("doc_id", "line_no").distinct()
        texts = documents.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
        near = scratch.store(texts.join(wanted, ["doc_id", "line_no"]).distinct())

        variants = scratch.store(_variants(near))
        groups = variants.groupBy("variant", "place").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("uses"))
        whole = F.min(F.when(F.col("place") == -1, F.col("first"))).alias("whole")
        by_variant = groups.groupBy("variant").agg(F.min("first").alias("any"), whole, F.sum("uses").alias("uses")).where("uses > 1")
        kept = F.when(F.col("place") == -1, F.col("any")).otherwise(F.least("first", "whole")).alias("kept")
        earliest = groups.join(by_variant.drop("uses"), "variant").select("variant", "place", kept)
        pairs = variants.join(earliest, ["variant", "place"]).where(F.col("kept") < place)
        pairs = pairs.groupBy("doc_id", "line_no").agg(F.min("kept").alias("kept"))
        pairs = pairs.select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))
        kept_lines = near.toDF("kept_doc_id", "kept_line_no", "kept_line")
        pairs = pairs.join(near.withColumnRenamed("text", "line"), ["doc_id", "line_no"]).join(kept_lines, ["kept_doc_id", "kept_line_no"])
        edited = _verified(pairs).withColumn("edits", F.lit(1)).select(*REMOVED)
        # An exact copy of an earlier line is listed once, as that.
        return scratch.result(exact.withColumn("edits", F.lit(0)).select(*REMOVED).unionByName(edited))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    """Texts without the lines of these numbers; null where there are none."""
    out = []
    for text, gone in zip(texts.to_pylist(), numbers.to_pylist()):
        gone = set(gone or ())
        out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone and text is not None else None)
    return pa.array(out, pa.string())


def without_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``documents`` without the given lines (``doc_id``, ``line_no``); texts with no word left go.

    A column ``n_chars`` is brought up to date.  Documents that lose no line
    stay as they are, empty ones included.
    """
    gone = lines.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers")).alias("gone")
    joined = documents.alias("docs").join(gone, F.col("docs.doc_id") == F.col("gone.doc_id"), "left")
    changed = F.col("gone.numbers").isNotNull()
    left = _without.asNondeterministic()(F.when(changed, F.col("docs.text")), F.col("gone.numbers"))
    text = F.when(changed, left).otherwise(F.col("docs.text"))
    out = joined.select("docs.*", F.struct(text.alias("text"), changed.alias("changed")).alias(NEW_TEXT))
    out = out.where(~F.col(f"{NEW_TEXT}.changed") | F.col(f"{NEW_TEXT}.text").rlike(r"\S"))
    if "n_chars" in documents.columns:
        length = F.when(F.col(f"{NEW_TEXT}.changed"), F.length(f"{NEW_TEXT}.text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", length.cast(documents.schema["n_chars"].dataType))
    return out.withColumn("text", F.col(f"{NEW_TEXT}.text")).select(*documents.columns)
