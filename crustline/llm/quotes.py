"""Conversations rebuilt from messages that quote what they answer.

Quoted lines begin with ``>``, one for each level.  A quote without its outer
level is the quoted message as it was sent, with as many levels of older
quotes as the sender kept.  So every quoted passage is looked up by hashes of
its first level, its first two and so on, among the same hashes of all
messages, and the deepest one found leads to the message answered, the latest
before the quote where several say the same.  Where none is found, the passage
may be a part of a message: it is looked up among all runs of as many words.  Each message then knows its thread and its place in
it, and loses its quotes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.llm.scratch import Scratch
from crustline.llm.words import text_blocks

SLICES = 256  # of the messages in order, for passages that very many messages share
PARSED_SCHEMA = "message_id long, role string, text string, cuts array<binary>, quotes array<struct<level: int, hash: binary>>, parts array<struct<level: int, hash: binary>>"


def quote_level(line: str) -> tuple[int, str]:
    """The number of quote marks a line begins with, which spaces may separate, and the rest."""
    level, rest = 0, line
    while (shorter := rest.lstrip()).startswith(">"):
        level, rest = level + 1, shorter[1:]
    return (level, rest.strip()) if level else (0, line)


def passage_hash(lines: list[tuple[int, str]]) -> bytes | None:
    """A hash of levels and words of the lines that have any; None without such lines."""
    parts = [f"{level} {' '.join(words)}" for level, line in lines if (words := line.lower().split())]
    return xxhash.xxh3_128_digest("\n".join(parts).encode()) if parts else None


def level_hashes(lines: list[tuple[int, str]]) -> list[tuple[int, bytes]]:
    """For every level that occurs, the hash of the lines up to it."""
    lines = [x for x in lines if x[1].strip()]
    return [(top, passage_hash([x for x in lines if x[0] <= top])) for top in sorted({level for level, _ in lines})]


def parse_message(text: str) -> tuple[str, list[bytes], list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    """The text without quotes, hashes of the message up to each level, those of what it quotes, and parts.

    Every quoted passage counts by itself, and all of them together.  A part
    is the number of words on a passage's first level and their hash.  A line
    that ends in "wrote:" right before a quote introduces it and goes too.
    """
    lines = [quote_level(line) for line in text.split("\n")]
    introduces = [line.rstrip().endswith("wrote:") and after[0] > level for (level, line), after in zip(lines, [*lines[1:], (0, "")])]
    lines = [x for x, skip in zip(lines, introduces) if not skip]
    passages: list[list[tuple[int, str]]] = [[]]
    for level, line in lines:
        if level:
            passages[-1].append((level - 1, line))
        elif line.strip() and passages[-1]:
            passages.append([])
    quotes = {x for passage in [*passages, sum(passages, [])] for x in level_hashes(passage)}
    words = [" ".join(line for level, line in passage if not level).lower().split() for passage in passages]
    parts = {(len(x), xxhash.xxh3_128_digest(" ".join(x).encode())) for x in words if x}
    own = "\n".join(line for level, line in lines if not level).strip()
    return own, [x for _, x in level_hashes(lines)], sorted(quotes), sorted(parts)


def parse_messages(messages: DataFrame) -> DataFrame:
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks([batch]):
                ids, roles = rows.column("message_id").to_pylist(), rows.column("role").to_pylist()
                parsed = [(i, role, *parse_message(t.decode(errors="replace"))) for i, role, t in zip(ids, roles, texts)]
                hashes = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.binary())]))
                types = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.binary()), hashes, hashes)
                names = ["message_id", "role", "text", "cuts", "quotes", "parts"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parsed), types)], names)

    return messages.select(F.col("message_id").cast("long"), F.col("role").cast("string"), "text").mapInArrow(parse, PARSED_SCHEMA)


def word_runs(parsed: DataFrame, sizes: list[int]) -> DataFrame:
    """``message_id`` and ``hash`` of all runs of these numbers of words in the messages' own texts."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for message, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.lower().split()
                for size in sizes:
                    found = {xxhash.xxh3_128_digest(" ".join(words[i : i + size]).encode()) for i in range(len(words) - size + 1)}
                    if found:
                        columns = [pa.array([message] * len(found), pa.int64()), pa.array(list(found), pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["message_id", "hash"])

    return parsed.select("message_id", "text").mapInArrow(runs, "message_id long, hash binary")


def _answered(quoted: DataFrame, offered: DataFrame, slices: Bucketizer) -> DataFrame:
    """``message_id``, ``parent_id`` and ``n_candidates``: the earlier message with the deepest hash quoted.

    Of several messages with one hash the latest before the quote counts, of
    several hashes as deep the latest message.  Messages are cut into slices by
    their order, so a hash that very many share is spread over many tasks: the
    latest message comes from the quote's own slice or else from the slices
    before it, of which each hash has one row apiece.
    """
    known = offered.join(quoted.select("hash").distinct(), "hash", "left_semi")
    rows = quoted.select("hash", "message_id", "level", F.lit(None).cast("long").alias("offer"))
    rows = rows.unionByName(known.select("hash", "message_id", F.lit(None).cast("int").alias("level"), F.col("message_id").alias("offer")))
    rows = slices.transform(rows.withColumn("at", F.col("message_id").cast("double"))).drop("at")

    earlier = Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("hash", "slice").agg(F.max("offer").alias("last"), F.count("offer").alias("n"))
    before = before.select("hash", "slice", F.max("last").over(earlier).alias("last"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    inside = Window.partitionBy("hash", "slice").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.select("hash", "slice", "message_id", "level", F.max("offer").over(inside).alias("own"), F.count("offer").over(inside).alias("own_n"))
    found = found.where("level IS NOT NULL").join(before, ["hash", "slice"])
    best = F.struct("level", F.coalesce("own", "last").alias("parent_id"), (F.col("own_n") + F.col("n")).alias("n_candidates"))
    best = found.where("own_n + n > 0").groupBy("message_id").agg(F.max(best).alias("best"))
    return best.select("message_id", "best.parent_id", "best.n_candidates")


def _slices(parsed: DataFrame) -> Bucketizer:
    """Cuts messages in order of sending into slices of about equal numbers."""
    at = parsed.select(F.col("message_id").cast("double").alias("at"))
    inner = at.approxQuantile("at", [i / SLICES for i in range(1, SLICES)], 0.2 / SLICES)
    return Bucketizer(splits=[-float("inf"), *sorted(set(inner) or {0.0}), float("inf")], inputCol="at", outputCol="slice")


def _positions(parents: DataFrame) -> DataFrame:
    """``message_id``, ``thread_id`` and ``depth`` from messages and the messages they answer.

    Every round doubles the distance that a message looks back.  Messages that
    have reached the first one of their thread take no part in later rounds.
    """
    answer = F.col("parent_id").isNotNull()
    paths = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("thread_id"), answer.cast("long").alias("depth"))
    done, open_paths = paths.where("depth = 0"), paths.where("depth > 0")
    while not open_paths.isEmpty():
        above = done.unionByName(open_paths).where("depth > 0").toDF("thread_id", "above", "more")
        joined = open_paths.join(above, "thread_id", "left").select(
            "message_id",
            F.coalesce("above", "thread_id").alias("thread_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("above").isNull().alias("arrived"),
        ).checkpoint()
        done = done.unionByName(joined.where("arrived").drop("arrived"))
        open_paths = joined.where("NOT arrived").drop("arrived")
    return done


def link_quotes(messages: DataFrame) -> DataFrame:
    """One row per message: ``thread_id``, ``depth``, ``message_id``, ``parent_id``, ``role``, the text without quotes and ``n_candidates``.

    ``messages`` has ``message_id`` (in order of sending), ``role`` and
    ``text``.  Reading a thread by ``depth`` and ``message_id`` gives the
    conversation in order of reply; ``thread_id`` is its first message.  Of
    several equal messages the latest before the quote is taken as the one
    quoted, so conversations with equal openings stay apart and repeated
    passages never multiply rows.  ``n_candidates`` says how many earlier
    messages the quote fits: above 1 the link is a choice, and it is 0 for
    messages that answer none.  A message that quotes several answers the one
    quoted with most levels, then the latest.  Messages that quote nothing
    known, null and empty ones begin threads of their own.  Repeated rows of one
    ``message_id`` are one message.  Rows without a ``message_id`` have no place
    in the order: each stays, with null ``thread_id`` and ``depth`` 0, and is
    never taken for a quoted one.  Other columns are ignored.
    """
    with Scratch(messages.sparkSession, "quotes") as scratch:
        unnumbered = parse_messages(messages.where("message_id IS NULL"))
        parsed = scratch.store(parse_messages(messages.where("message_id IS NOT NULL").dropDuplicates(["message_id"])))
        slices = _slices(parsed)
        cuts = parsed.select("message_id", F.explode(F.array_distinct("cuts")).alias("hash"))
        found = scratch.store(_answered(parsed.selectExpr("message_id", "inline(quotes)"), cuts, slices))
        parts = parsed.join(found, "message_id", "left_anti").selectExpr("message_id", "inline(parts)")
        if sizes := sorted(r.level for r in parts.select("level").distinct().collect()):
            found = found.unionByName(_answered(parts, word_runs(parsed, sizes), slices))
        linked = scratch.store(parsed.select("message_id", "role", "text").join(found, "message_id", "left"))
        rows = linked.join(_positions(linked.select("message_id", "parent_id")), "message_id")
        nothing = F.lit(None).cast("long")
        unnumbered = unnumbered.select("message_id", "role", "text", nothing.alias("parent_id"), nothing.alias("n_candidates"), nothing.alias("thread_id"), F.lit(0).cast("long").alias("depth"))
        rows = rows.unionByName(unnumbered).withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)))
        return scratch.result(rows.select("thread_id", "depth", "message_id", "parent_id", "role", "text", "n_candidates"))
