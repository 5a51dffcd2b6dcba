"""The trie of conversation prefixes, for computing shared beginnings once.

Every distinct sequence of first turns is a node.  A node is named by the
smallest conversation that begins with it and its depth.  Prefixes are compared
by 128 bits made from the hashes of their turns and places.

What a node's subtree adds up to is found by time-forward processing.  Nodes
are sorted with the deepest level first, so that a node is read after all its
children.  Each node sends its totals ahead to its parent through a priority
queue in the same order, which spills to disk when it is full.  Subtrees of a
bounded number of conversations are shards of their own; the few nodes above
them follow in the same way, from the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.llm.scratch import Scratch

# A shard holds at most this many conversations, or one in SHARES of all, if that is more.
SHARD_CONVERSATIONS = 64
SHARES = 4096
QUEUE_ITEMS = 1 << 18
ID_RANGE = 4096
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
NODE_SCHEMA = ", ".join(f"{c} long" for c in NODE_COLUMNS)


class SpillingQueue:
    """A priority queue of equally long tuples of whole numbers; full queues move to disk as sorted runs."""

    def __init__(self, limit: int = QUEUE_ITEMS):
        self.limit = limit
        self.items: list[tuple[int, ...]] = []
        self.runs: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...]]]] = []
        self.spilled = 0

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            self._add_run(self._written(np.array(sorted(self.items), np.int64)))
            self.items = []

    @staticmethod
    def _written(rows: np.ndarray) -> Iterator[tuple[int, ...]]:
        file, width = TemporaryFile(), rows.shape[1]  # without a name, so it is gone with the task
        file.write(rows.tobytes())
        file.seek(0)

        def read() -> Iterator[tuple[int, ...]]:
            with file:
                while data := file.read(8 * width * 1024):
                    yield from map(tuple, np.frombuffer(data, np.int64).reshape(-1, width).tolist())

        return read()

    def _add_run(self, run: Iterator[tuple[int, ...]]) -> None:
        if (first := next(run, None)) is not None:
            self.spilled += 1
            heapq.heappush(self.runs, (first, self.spilled, run))

    def pop_at(self, key: tuple[int, int]) -> Iterator[tuple[int, ...]]:
        """Take out all items that begin with ``key``, which no item may precede."""
        while True:
            from_run = bool(self.runs) and (not self.items or self.runs[0][0] < self.items[0])
            if not from_run and not self.items:
                return
            item = self.runs[0][0] if from_run else self.items[0]
            if item[:2] != key:
                return
            if from_run:
                _, number, run = self.runs[0]
                if (after := next(run, None)) is None:
                    heapq.heappop(self.runs)
                else:
                    heapq.heapreplace(self.runs, (after, number, run))
            else:
                heapq.heappop(self.items)
            yield item


def _subtree_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the totals of all descendants to nodes that come with the deepest level first, then by conversation.

    A node marked ``top`` has its parent elsewhere.
    """
    queue = SpillingQueue()
    for batch in batches:
        out = []
        for conv_id, depth, parent, n_convs, children, leaves, saved, top in zip(*(batch.column(c).to_pylist() for c in (*NODE_COLUMNS, "top"))):
            for _, _, below_leaves, below_saved in queue.pop_at((-depth, conv_id)):
                children, leaves, saved = children + 1, leaves + below_leaves, saved + below_saved
            leaves = leaves if children else 1
            if not top:
                queue.push((1 - depth, parent, leaves, saved))
            out.append((conv_id, depth, parent, n_convs, children, leaves, saved))
        columns = zip(*out) if out else [()] * len(NODE_COLUMNS)
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), batch.column("top")], [*NODE_COLUMNS, "top"])


def _time_forward(nodes: DataFrame) -> DataFrame:
    """``nodes``, already dealt to their shards, with totals over their subtrees."""
    ordered = nodes.sortWithinPartitions(F.desc("depth"), "conv_id")
    return ordered.select(*NODE_COLUMNS, "top").mapInArrow(_subtree_totals, f"{NODE_SCHEMA}, top boolean")


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, the key of the prefix that ends there and the bytes of its last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(i), role, text).alias(f"h{i}") for i in (1, 2)]
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *hashes, F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    sofar = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = [F.bit_xor(F.xxhash64("depth", *pair)).over(sofar).alias(f"key{i}") for i, pair in enumerate((("h1", "h2"), ("h2", "h1")))]
    return rows.select("conv_id", "depth", *keys, "bytes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for every conversation the node at which it ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken
    in the order of ``turn``, null first; equal numbers follow in the order of a
    hash of role and text, so repeated rows are repeated turns.  A null role or
    text counts as empty, rows without a ``conv_id`` take no part and other
    columns are ignored.  ``conversations`` may list further ``conv_id`` that
    have no turn and end at the root.

    Nodes: ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree) and ``saved_bytes``: over the subtree, the bytes of
    text that need not be read again because conversations share them.  Ends:
    ``conv_id``, ``node_conv_id``, ``depth``.  Without conversations both are
    empty.
    """
    with Scratch(turns.sparkSession, "prefixes") as scratch:
        prefixes = scratch.store(_prefixes(turns))
        ids = prefixes.where("depth = 1").select("conv_id")
        if conversations is not None:
            ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))).distinct()
        total, root = ids.agg(F.count(F.lit(1)), F.min("conv_id")).first()

        key = ["depth", "key0", "key1"]
        shared = prefixes.groupBy(*key).agg(F.min("conv_id").alias("node_conv_id"), F.count(F.lit(1)).alias("n_convs"))
        order = Window.partitionBy("conv_id").orderBy("depth")
        small = F.col("n_convs") <= max(SHARD_CONVERSATIONS, total // SHARES)
        shard = F.min(F.when(small, F.struct("depth", "node_conv_id"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
        parent = F.coalesce(F.lag("node_conv_id").over(order), F.lit(root)).cast("long")
        last = F.lead("depth").over(order).isNull()
        placed = prefixes.join(shared, key).select("*", shard.alias("shard"), parent.alias("parent_conv_id"), last.alias("last"))
        placed = scratch.store(placed.where("last OR conv_id = node_conv_id").drop("key0", "key1"))

        none = F.lit(0).cast("long")
        saved = ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes")
        columns = ("conv_id", "depth", "parent_conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), saved)
        nodes = placed.where("conv_id = node_conv_id")
        top = (F.col("shard.depth") == F.col("depth")).alias("top")
        below = nodes.where("shard IS NOT NULL").repartition("shard").select(*columns, top)
        below = scratch.store(_time_forward(below))

        sent = below.where("top").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        sent = sent.agg(*[F.sum(v).alias(f"sent_{c}") for c, v in (("n_children", F.lit(1)), ("n_leaves", F.col("n_leaves")), ("saved_bytes", F.col("saved_bytes")))])
        start = turns.sparkSession.createDataFrame([(root, 0, None, total, 0, 0, 0)] if total else [], NODE_SCHEMA)
        above = nodes.where("shard IS NULL").select(*columns).unionByName(start).join(sent, ["conv_id", "depth"], "left")
        sums = {c: F.col(c) + F.coalesce(f"sent_{c}", none) for c in ("n_children", "n_leaves", "saved_bytes")}
        above = above.withColumns(sums).withColumn("top", F.col("depth") == 0).coalesce(1)

        ends = placed.where("last").select("conv_id", "node_conv_id", "depth")
        if conversations is not None:
            without = ids.join(ends, "conv_id", "left_anti")
            ends = ends.unionByName(without.select("conv_id", F.lit(root).cast("long").alias("node_conv_id"), none.alias("depth")))
        return scratch.result(below.unionByName(_time_forward(above)).drop("top")), scratch.result(ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node_conv_id``, ``depth`` and ``ends_sha256`` of every node at which a conversation ends.

    The digest covers the ids of those conversations as decimal numbers,
    ascending and joined by commas, so two tries can be compared without
    listing them.  Ids are joined range by range first; a node with very many
    ids is then read as a stream.
    """
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("node_conv_id", "depth", part).agg(ids.alias("ids"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()

        def rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
            columns = zip(*found) if found else ((), (), ())
            types = (pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["node_conv_id", "depth", "ends_sha256"])

        for batch in batches:
            found = []
            for *own, text in zip(*(batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "ids"))):
                if own == key:
                    state.update(b",")
                else:
                    if key:
                        found.append((*key, state.hexdigest()))
                    key, state = own, hashlib.sha256()
                state.update(text.encode())
            yield rows(found)
        if key:
            yield rows([(*key, state.hexdigest())])

    ordered = parts.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "part")
    return ordered.mapInArrow(digest, "node_conv_id long, depth long, ends_sha256 string")
