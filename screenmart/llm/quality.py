"""Quality scores from a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (share of capitals,
symbols and digits, word length, repetition).  Every class gets the mean and a
shrunken covariance of its labelled texts, both sums over all of them, taken in
one distributed aggregation.  A text's score is the posterior probability of
the good class, from the difference of the two log densities; their
Mahalanobis distances use Cholesky factors that are computed once.

A null or empty text has the statistics of a text without words and is scored
like any other.  With fewer than two classes among the labels, every score is
the share of good labels (0.5 without labels).  Repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from screenmart.llm.hashing import sequence_hashes, text_bytes, text_slices, word_bounds, word_hashes

STATISTICS = ("capitals", "symbols", "digits", "word_length", "stutter", "repeated", "line_words")

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
# ASCII punctuation, apart from what ordinary prose holds: . , ; : ' " ( ) - ?
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags each row has."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets]).astype(float)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text.

    Shares are smoothed by a few pseudo-counts, so that very short texts lie
    near ordinary ones, and then logged or square-rooted towards symmetry.
    """
    data, offsets = text_bytes(column)
    first, last, rows = word_bounds(data, offsets)
    words = word_hashes(data, first, last)
    n = np.diff(rows).astype(float)
    length = np.maximum(np.diff(offsets) - (n - 1).clip(0), 0)
    stutter = np.zeros(len(words), bool)
    stutter[1:] = words[1:] == words[:-1]
    stutter[rows[:-1][rows[:-1] < len(words)]] = False
    repeated = np.zeros(len(column))
    pairs = sequence_hashes(words, np.arange(max(len(words) - 2, 0)), 3)
    for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
        if b - a > 3:
            repeated[i] = b - a - 2 - len(np.unique(pairs[a : b - 2]))

    def share(count: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.sqrt((count + 0.1) / (of + 10))

    return np.column_stack([
        share(per_row(UPPER[data], offsets), length), share(per_row(SYMBOL[data], offsets), n),
        share(per_row(DIGIT[data], offsets), length), np.log((length + 50) / (n + 10)),
        share(per_row(stutter, rows), n), np.sqrt((repeated + 0.1) / (n + 40)),
        np.log((n + 20) / (per_row(data == 10, offsets) + 1)) / 10,
    ])


@dataclass
class Model:
    """Class means, Cholesky factors and log weights for label 0 and label 1, or a constant score."""

    classes: list[tuple[np.ndarray, np.ndarray, float]] = field(default_factory=list)
    constant: float = 0.5

    def score(self, points: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(points), self.constant)
        good, bad = (self.log_density(points, c) for c in (1, 0))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))

    def log_density(self, points: np.ndarray, label: int) -> np.ndarray:
        mean, factor, offset = self.classes[label]
        distance = np.linalg.solve(factor, (points - mean).T)
        return offset - 0.5 * (distance * distance).sum(axis=0)


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.5) -> Model:
    """The discriminant of ``docs`` (``doc_id``, ``text``) that have a 0/1 ``quality`` in ``labels``.

    ``labels`` holds a doc_id once; other values than 0 and 1 are left out.
    ``shrinkage`` is the weight of the pooled covariance in each class's own.
    Texts are measured where they are read and only their statistics meet the
    labels; only sums come to the driver, about forty numbers a class.
    """
    k = len(STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                x = statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, x.T)], ["doc_id", *STATISTICS]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS)
    )
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    measured = measured.join(known, "doc_id")
    cells = [(i, j) for i in range(k) for j in range(i, k)]
    sums = measured.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(s) for s in STATISTICS],
        *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in cells],
    ).orderBy("quality").collect()
    total = sum(row["n"] for row in sums)
    if len(sums) < 2:
        return Model(constant=float(sums[0]["quality"]) if sums else 0.5)
    means, covariances = [], []
    for row in sums:
        mean, products = np.array(row[2 : 2 + k]) / row["n"], np.zeros((k, k))
        for (i, j), value in zip(cells, row[2 + k :]):
            products[i, j] = products[j, i] = value / row["n"]
        means.append(mean)
        covariances.append(products - np.outer(mean, mean))
    pooled = sum(c * row["n"] for c, row in zip(covariances, sums)) / total
    floor = np.eye(k) * (1e-6 + 1e-3 * np.trace(pooled) / k)
    classes = []
    for mean, own, row in zip(means, covariances, sums):
        factor = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled + floor)
        classes.append((mean, factor, np.log(row["n"] / total) - np.log(np.diag(factor)).sum()))
    return Model(classes)


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in the column ``into``, in place of any column of that name."""
    docs = docs.drop(into)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values = pa.array(model.score(statistics(part.column("text"))))
                yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, into])

    return docs.mapInArrow(rate, StructType([*docs.schema.fields, StructField(into, DoubleType())]))
