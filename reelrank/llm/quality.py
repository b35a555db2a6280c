"""Quality scores of documents from statistics of their texts.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics.  Ridge regression on them needs only the sums of outer products,
which every partition adds up for itself; an isotonic fit over a histogram of
the raw scores turns them into probabilities.

Null and empty texts have all-zero counts and are scored like any other text.
Labels other than 0 and 1 are ignored; a document labelled twice counts twice.
When one class or all labels are missing, every score is the share of label 1
(0.5 without labels).  Equal texts have equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import find_words, fold, raw_bytes, read_documents, slices, windows
from reelrank.session import checkpoint_root

STATISTICS = (
    "log_bytes", "log_words", "word_length", "word_length_deviation",
    "upper", "lower", "digit", "line_end", "punctuation", "other",
    "distinct_words", "distinct_word_triples", "words_ending_in_punctuation", "words_of_one_byte",
)
_CLASS = np.full(256, 5)
for _k, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), (10, 13))):
    _CLASS[list(_chars)] = _k
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4
_CLASS[[9, 32]] = 6
BINS = 2000


def _measure(text: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text."""
    words = find_words(text)
    data, at = raw_bytes(text)
    size, count = np.diff(at), np.diff(words.first)
    n, owner = len(size), words.texts()
    some_bytes, some_words = np.maximum(size, 1), np.maximum(count, 1)
    kind = _CLASS[data]
    shares = np.bincount(np.repeat(np.arange(n), size) * 7 + kind, minlength=7 * n).reshape(n, 7)[:, :6] / some_bytes[:, None]
    length = (words.ends - words.starts).astype(float)
    mean = np.bincount(owner, length, n) / some_words
    spread = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / some_words - mean**2, 0))
    places, triples = windows(words, 3)
    stops = np.searchsorted(places, words.first)
    distinct = np.zeros((n, 2))
    for i in range(n):
        distinct[i, 0] = len(np.unique(words.hashes[words.first[i] : words.first[i + 1]])) / some_words[i]
        distinct[i, 1] = len(np.unique(triples[stops[i] : stops[i + 1]])) / max(1, stops[i + 1] - stops[i])
    closed = np.bincount(owner, kind[words.ends - 1] == 4, n) / some_words
    single = np.bincount(owner, length == 1, n) / some_words
    return np.column_stack([np.log1p(size), np.log1p(count), mean, spread, shares, distinct, closed, single])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with the array ``statistics`` of its text, in the order of STATISTICS."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(list(_measure(part.column("text"))), pa.list_(pa.float64()))], ["doc_id", "statistics"]
            )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of ``terms(statistics, quality)``, a vector of ``size`` values added up in each partition first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += terms(_matrix(batch.column("statistics")), batch.column("quality").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    parts = rows.select("statistics", "quality").mapInArrow(add, "total array<double>")
    out = np.zeros(size)
    for place, value in parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).collect():
        out[place] = value
    return out


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -10, 10) @ self.directions + self.phases
        return np.column_stack([np.ones(len(x)), np.cos(z) * np.sqrt(2 / len(self.phases))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, -0.5, 1.5)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.curve)


def isotonic(at: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best non-decreasing fit of positives/counts over ``at``, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for x, n, p in zip(at, counts, positives):
        blocks.append([x * n, n, p])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    x, n, p = np.array(blocks).T
    return x / n, p / n


def fit(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on all rows of (statistics, quality); ``width`` is the kernel's width in standard deviations."""
    d = len(STATISTICS)
    rows = labelled.where(F.col("quality").isin(0, 1)).withColumn("quality", F.col("quality").cast("double"))
    sums = _summed(rows, lambda x, y: np.concatenate([[len(y), y.sum()], x.sum(0), (x**2).sum(0)]), 2 + 2 * d)
    n, positives = sums[:2]
    mean = sums[2 : 2 + d] / max(n, 1)
    spread = np.sqrt(np.maximum(sums[2 + d :] / max(n, 1) - mean**2, 0))
    rng = np.random.default_rng(seed)
    share = positives / n if n else 0.5
    model = QualityModel(
        mean, np.where(spread > 1e-9, spread, 1.0), rng.normal(size=(d, features)) / width, rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), (np.array([0.0]), np.array([share])),
    )
    if share in (0, 1) or not n:
        return model
    m = features + 1
    upper = np.triu_indices(m)

    def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z)[upper], z.T @ y])

    sums = _summed(rows, products, len(upper[0]) + m)
    a = np.zeros((m, m))
    a[upper] = sums[: len(upper[0])]
    a += np.triu(a, 1).T
    penalty = np.eye(m) * ridge * n
    penalty[0, 0] = 1e-9
    model.weights = np.linalg.solve(a + penalty, sums[len(upper[0]) :])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        bins = np.minimum(((model.raw(x) + 0.5) / 2 * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(bins, minlength=BINS), np.bincount(bins, y, BINS)])

    counts, ones = _summed(rows, histogram, 2 * BINS).reshape(2, BINS)
    used = counts > 0
    model.curve = isotonic((np.flatnonzero(used) + 0.5) / BINS * 2 - 0.5, counts[used], ones[used])
    return model


def score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the probability ``score`` that its label is 1."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch.column("statistics"))))], ["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(rate, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them; ``held_out`` marks the rest."""
    checkpoint_root(spark)
    statistics = text_statistics(read_documents(spark, sf_dir)).checkpoint()
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    held_out = fold("doc_id", 3) == 1
    model = fit(statistics.join(labels.where(~held_out), "doc_id"))
    return score(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
