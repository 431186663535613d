"""Score text quality with a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics. Each class is a Gaussian whose
covariance is shrunk towards the pooled covariance and a scaled identity, so that a rare class
with few rows or constant statistics still has an invertible matrix. The score is the logistic
of the difference of the two Mahalanobis log-densities, computed with cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .labelled import held_out, training_sample
from .words import WHITE_SPACE, WordHasher, text_blocks

TRAINING_ROWS = 20_000
#: A text counts as good from this score on.
THRESHOLD = 0.3
STATISTICS = 10


def statistics(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of transformed statistics for each text: logarithms of its length, of its mean
    word length, and of the shares of capitals, digits, punctuation, bars, line ends, repeated
    characters, distinct words and the most frequent word. An empty text has shares of zero."""
    kinds = np.zeros((256, 5), bool)
    kinds[ord("A"):ord("Z") + 1, 0] = True
    kinds[ord("0"):ord("9") + 1, 1] = True
    kinds[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)], 2] = True
    kinds[ord("|"), 3] = kinds[ord("\n"), 4] = True
    rows = [np.zeros((0, STATISTICS))]
    for _, data, offsets in text_blocks(texts):
        size = np.diff(offsets)
        within = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])
        again = np.zeros(len(data), bool)
        again[1:] = data[1:] == data[:-1]
        shares = [within(kinds[:, k][data]) for k in range(5)] + [within(again)]
        words = hasher.words(data, offsets)
        count = np.diff(words.first)
        distinct, most = np.zeros(len(size)), np.zeros(len(size))
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            if b > a:
                own = np.sort(words.hashes[a:b])
                edges = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
                distinct[i], most[i] = len(edges) - 1, np.diff(edges).max()
        rows.append(np.column_stack([
            np.log1p(size), np.log1p(size / np.maximum(count, 1)),
            *(np.log(x / np.maximum(size, 1) + 0.002) for x in shares),
            # against the square root, as longer texts repeat more of their words
            np.log((distinct + 1) / np.sqrt(count + 1)), np.log((most + 1) / (count + 10))]))
    return np.concatenate(rows)


class Gaussian(NamedTuple):
    mean: np.ndarray
    whiten: np.ndarray  # inverse of the covariance's Cholesky factor
    log_norm: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.log_norm - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(1)


class Discriminant(NamedTuple):
    good: Gaussian
    bad: Gaussian
    scale: float

    def score(self, x: np.ndarray) -> np.ndarray:
        gap = self.scale * (self.good.log_density(x) - self.bad.log_density(x))
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def fit(x: np.ndarray, label: np.ndarray, shrink: float = 0.2, ridge: float = 0.02) -> Discriminant:
    """Fit one shrunken Gaussian for each class, with equal priors. A class without rows takes
    the other's shape, so every score is then one half."""
    x = x.reshape(len(label), STATISTICS)
    centre = x.mean(0) if len(x) else np.zeros(STATISTICS)
    groups = [x[label == k] if (label == k).any() else x for k in (0, 1)]
    spread = [np.cov(g.T, bias=True) if len(g) > 1 else np.zeros((STATISTICS, STATISTICS)) for g in groups]
    pooled = sum(spread) / 2

    def gaussian(rows: np.ndarray, own: np.ndarray) -> Gaussian:
        share = max(shrink, min(1.0, STATISTICS / max(len(rows), 1)))
        cov = (1 - share) * own + share * pooled
        cov = cov + ridge * (np.trace(pooled) / STATISTICS + 1e-3) * np.eye(STATISTICS)
        factor = np.linalg.cholesky(cov)
        return Gaussian(rows.mean(0) if len(rows) else centre, np.linalg.inv(factor), -np.log(np.diag(factor)).sum())

    return Discriminant(gaussian(groups[1], spread[1]), gaussian(groups[0], spread[0]), 1 / np.sqrt(STATISTICS))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Discriminant:
    """Fit on at most `rows` labelled documents; the driver gets their statistics only."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            x = statistics(batch.column(0), hasher)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    found = training_sample(documents, labels, "quality", rows).mapInArrow(measure, "x array<double>, label int").toPandas()
    order = sorted(range(len(found)), key=lambda i: (found.label[i], tuple(found.x[i])))
    return fit(np.array([found.x[i] for i in order]), found.label.to_numpy()[order])


def score(documents: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted for every row.

    Null and empty texts are scored as texts without words. Repeated rows stay repeated.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            found = model.score(statistics(batch.column(2), hasher))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return documents.select("doc_id", held_out(documents["doc_id"]).alias("held_out"), "text").mapInArrow(
        rate, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return score(documents, train(documents, spark.read.parquet(f"{tables}/labels.parquet")))
