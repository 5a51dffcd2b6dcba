"""Texts as blocks of bytes, and per-word results that a worker computes once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

BLOCK_BYTES = 4 << 20
MEMO_BYTES = 32 << 20
ENTRY_BYTES = 50  # of a dictionary, besides key and value


def text_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Blocks of rows with their UTF-8 texts, from batches with a column ``text``.

    A block ends once it holds ``block_bytes``; a longer text is a block of
    its own.  A null text counts as empty.
    """
    _release_unused()
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        ends = np.cumsum([len(x) for x in texts.to_pylist()]) if len(texts) else np.zeros(0, int)
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + block_bytes, side="right")))
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()
            start = end


class WordMemo(dict):
    """What ``compute`` gives for each distinct word, within a bound on memory.

    Words are kept in two generations of at most ``limit`` bytes.  When the
    newer one is full it replaces the older, from which words come back as they
    are met again.  So frequent words stay, and rare ones are computed again
    where they come up again much later.
    """

    def __init__(self, compute: Callable[[list[bytes]], Iterable], limit: int = MEMO_BYTES):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.older: dict = {}
        self.size = 0

    def learn(self, texts: Iterable[list[bytes]]) -> None:
        """Make sure that every word of ``texts`` (lists of words) is present."""
        words = set().union(*texts)
        if self.size > self.limit:
            self.older, self.size = dict(self), 0
            self.clear()
        new = words.difference(self)
        known = {w: self.older[w] for w in new if w in self.older}
        new = list(new.difference(known))
        fresh = known | dict(zip(new, self.compute(new))) if new else known
        self.size += ENTRY_BYTES * len(fresh) + sum(map(getsizeof, fresh)) + sum(map(getsizeof, fresh.values()))
        self.update(fresh)


_worker: dict[str, tuple[int, Any]] = {}


def _task() -> int:
    context = TaskContext.get()
    return context.taskAttemptId() if context else -1


def worker_memo(key: str, compute: Callable, kind: Callable = WordMemo):
    """The memo of this Python worker for ``key``, made by ``kind`` from ``compute``; one is kept at a time.

    Spark reuses workers from task to task, so frequent words are computed
    once per worker and not once per task.  A task calls this before it reads
    its first block, which drops a memo that the task has not asked for.
    """
    memo = _worker[key][1] if key in _worker else kind(compute)
    _worker.clear()
    _worker[key] = (_task(), memo)
    return memo


def _release_unused() -> None:
    if any(task != _task() for task, _ in _worker.values()):
        _worker.clear()
