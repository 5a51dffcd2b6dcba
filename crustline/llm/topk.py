"""Exact search for the vectors with the highest inner products, by MaxScore.

Components are terms, and the column of a component over all vectors is its
posting list.  The most a term can add to a score is known from the highest and
lowest value in its list.  Once ten results are known, terms are non-essential
when the most that they can add together does not lift a vector over the tenth
score that has the least of all other terms.  The lists of the others, the
essential terms, are traversed for all vectors.  Non-essential terms are probed,
from the widest bounds down, only for vectors that the bounds of the terms left
can still lift over the tenth score.  Every partition finds its own best
vectors; the lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.llm.scratch import Scratch

QUERY_BLOCK = 2048
PROBE = 8  # non-essential terms probed between two looks at what is still competitive
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``terms``: floor(scale * x) of every component, for vectors of finite numbers only."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    terms = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad).select(F.col("vec_id").cast("long"), terms.alias("terms"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` numbers per list; shorter lists end in zeros, which add nothing."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


@dataclass
class Shard:
    """The posting lists of some vectors (terms x vectors) and the range of each."""

    ids: np.ndarray
    postings: np.ndarray

    def __post_init__(self) -> None:
        self.highest, self.lowest = self.postings.max(axis=1), self.postings.min(axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, each id once and ties in the order of ids."""
    order = np.lexsort((ids, -scores))
    firsts = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
    return ids[order[firsts]], scores[order[firsts]]


def search_block(shard: Shard, query_id: int, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` of the vectors found so far and those of the shard, the query's own left out."""
    ids, postings = shard.ids, shard.postings
    alive = np.flatnonzero(ids != query_id)
    if len(best[1]) < k:
        return _best(np.r_[best[0], ids[alive]], np.r_[best[1], (query @ postings)[alive]], k)
    threshold = best[1][-1]
    ends = np.stack([query * shard.highest, query * shard.lowest])
    bounds = ends.max(axis=0)
    order = np.argsort(ends.min(axis=0) - bounds, kind="stable")
    # What the terms from each place on can add at most.
    rest = np.r_[np.cumsum(bounds[order][::-1])[::-1], 0]
    least = np.r_[0, np.cumsum(ends.min(axis=0)[order])]
    essential = int(np.argmax(least + rest < threshold)) if (least + rest < threshold).any() else len(order)
    scores = (query[order[:essential]] @ postings[order[:essential]])[alive]
    for at in range(essential, len(order) + PROBE, PROBE):
        keep = scores + rest[min(at, len(order))] >= threshold
        alive, scores = alive[keep], scores[keep]
        terms = order[at : at + PROBE]
        if not len(terms) or not len(alive):
            break
        scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
    return _best(np.r_[best[0], ids[alive]], np.r_[best[1], scores], k)


def _query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, list[list[int]]]]:
    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERY_BLOCK:
            yield np.array([r.vec_id for r in rows]), [r.terms for r in rows]
            rows = []
    if rows:
        yield np.array([r.vec_id for r in rows]), [r.terms for r in rows]


def _search(terms: DataFrame, query_ids: np.ndarray, block: list[list[int]], k: int) -> DataFrame:
    """The best vectors of every partition for each query of a block."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(block)
        longest = max(map(len, block))
        for batch in batches:
            if not len(batch):
                continue
            ids, column = batch.column("vec_id").to_numpy(), batch.column("terms")
            width = max(longest, int(np.diff(column.offsets.to_numpy()).max()), 1)
            shard = Shard(ids, np.ascontiguousarray(_matrix(column, width).T))
            for i, values in enumerate(block):
                query = np.zeros(width, np.int64)
                query[: len(values)] = values
                best[i] = search_block(shard, query_ids[i], query, best[i], k)
        sizes = [len(b[0]) for b in best]
        columns = [np.repeat(query_ids, sizes), *(np.concatenate(x) for x in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return terms.mapInArrow(search, FOUND_SCHEMA)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` best vectors for every query.

    Both tables have ``vec_id`` and ``embedding``.  A vector is never a result
    of the query with its own id; ties go to the smaller ``vec_id``; all
    vectors are listed where there are fewer than ``k``.  Null vectors,
    those without a ``vec_id`` and those with null or non-finite components take
    no part.  Of vectors of different lengths the shorter counts as ending in
    zeros.  Repeated rows count once.  Should rows with one ``vec_id`` differ, the
    query has the greatest vector, and the best score of the others counts.
    Queries are taken in blocks whose results are stored one after the other,
    so that neither a task nor the driver holds more than one block.
    """
    terms = whole_vectors(vectors, scale)
    asked = whole_vectors(queries, scale).groupBy("vec_id").agg(F.max("terms").alias("terms"))
    with Scratch(vectors.sparkSession, "topk") as scratch:
        found = vectors.sparkSession.createDataFrame([], FOUND_SCHEMA)
        for query_ids, block in _query_blocks(scratch.store(asked)):
            found = found.unionByName(scratch.store(_search(terms, query_ids, block, k)))
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return scratch.result(found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
