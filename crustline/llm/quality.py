"""A quality score for documents by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics.  Good and bad texts
get a normal density each, whose covariance is shrunk towards the common one
and towards its own diagonal.  A document's score is the probability of the
good class, from the difference of the two log densities; the Mahalanobis
distances in them use Cholesky factors that are computed once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.llm.words import text_blocks

STATISTICS = ("words", "word_bytes", "distinct", "lines", "symbols", "stops", "digits", "capitals", "letters", "commonest")
_BYTES = np.arange(256)
_CLASSES = {
    "symbols": np.isin(_BYTES, list(b"#$%&*+<=>@[\\]^_`{|}~!")),
    "stops": np.isin(_BYTES, list(b".,;:?")),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "letters": (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),
}


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS``: logarithms of amounts, square roots of shares."""
    words = text.lower().split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = {name: math.sqrt(counts[chosen].sum() / max(1, len(text))) for name, chosen in _CLASSES.items()}
    uses = Counter(words)
    commonest = max(uses.values(), default=0) / max(1, len(words))
    return [
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / max(1, len(words))),
        math.log((1 + len(uses)) / (1 + len(words))),
        math.log((1 + text.count(b"\n")) / (1 + len(words))),
        *shares.values(),
        math.sqrt(commonest),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and one double column per statistic."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            values = np.array([text_statistics(t) for t in texts], float)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, values.T.copy())], ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and constants of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        logs = [
            constant - 0.5 * (((values - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, constant in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Rows, sums and sums of products of the statistics for each label, in one aggregation."""
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(s).alias(s) for s in STATISTICS]
    products = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs]
    out = {}
    for row in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect():
        matrix = np.zeros((size, size))
        for i, j in pairs:
            matrix[i, j] = matrix[j, i] = row[f"p{i}_{j}"]
        out[row.label] = (row.n, np.array([row[s] for s in STATISTICS]), matrix)
    return out


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], to_common: float = 0.1, to_diagonal: float = 0.1) -> Discriminant:
    """The discriminant of two classes; a class without rows is as the other, but never likelier."""
    size = len(STATISTICS)
    nothing = (0, np.zeros(size), np.zeros((size, size)))
    found = [moments.get(label, nothing) for label in (0, 1)]
    total = sum(n for n, _, _ in found)
    means = np.array([s / n if n else sum(x[1] for x in found) / max(1, total) for n, s, _ in found])
    scatter = [p - n * np.outer(m, m) for (n, _, p), m in zip(found, means)]
    common = sum(scatter) / max(1, total)
    factors, constants = [], []
    for (n, _, _), own in zip(found, scatter):
        covariance = (1 - to_common) * (own / n if n else common) + to_common * common
        covariance = (1 - to_diagonal) * covariance + to_diagonal * np.diag(np.diag(covariance)) + 1e-6 * np.eye(size)
        lower = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(lower))
        constants.append(math.log((n + 0.5) / (total + 1)) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def score_documents(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from 0.5 on) of every row.

    Null and empty texts have statistics like any other and get a score too.
    Repeated rows stay repeated.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(s).to_numpy() for s in STATISTICS])
            scores = model.scores(values)
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return statistics.mapInArrow(score, "doc_id long, score double, predicted int")
