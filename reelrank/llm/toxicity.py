"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams of two to six characters inside its words, word
edges included.  Counts over all labelled texts give every n-gram's log ratio of its share in
toxic texts to that in others.  A logistic regression on the features, each multiplied by its
ratio, learns from all labelled rows with Spark ML.

Only the n-grams that tell the classes apart best are features: at most ``features``, those
with the highest chi-square statistic over all labelled texts.

Null and empty texts have no n-grams and get the score of the bias.  Labels other than 0 and 1
are ignored; a document labelled twice counts twice.  When one class or all labels are missing,
every score is that class's label (0.5 without labels).  Equal texts have equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import fold, letters, read_documents, slices
from reelrank.session import fresh_path

BUCKETS = 1 << 20
SIZES = range(2, 7)


@dataclass
class ToxicityModel:
    """One weight for each n-gram bucket, ratio included, and the bias."""

    weights: np.ndarray
    bias: float


def _grams(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the buckets of all its n-grams, repeated ones too."""
    joined = "".join(f"\n{t or ''}" for t in texts) + "\n"
    ends = np.cumsum(np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts)))
    s = letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    inside = s > 0
    found, key, middle = [], s, np.ones(len(s), bool)
    for size in range(2, SIZES[-1] + 1):
        n = max(0, len(s) - size + 1)
        key = (key[:n] ^ np.uint32(size)) * np.uint32(0x85EBCA6B) + s[size - 1 :]
        middle = middle[:n] & (inside[size - 2 : size - 2 + n] if size > 2 else True)
        if size in SIZES:
            at = np.flatnonzero(middle if size > 2 else inside[:n] | inside[1:])
            h = key[at] ^ (key[at] >> np.uint32(15))
            h = h * np.uint32(0xC2B2AE35)
            found.append((at, (h >> np.uint32(12)).astype(np.int64)))
    cuts = [np.searchsorted(at, np.concatenate(([0], ends))) for at, _ in found]
    for i in range(len(texts)):
        yield np.concatenate([b[c[i] : c[i + 1]] for (_, b), c in zip(found, cuts)])


class _Distinct:
    """Drops repeated buckets without sorting them."""

    def __init__(self):
        self.place = np.zeros(BUCKETS, np.int64)

    def __call__(self, buckets: np.ndarray) -> np.ndarray:
        at = np.arange(len(buckets))
        self.place[buckets] = at
        return buckets[self.place[buckets] == at]


def gram_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and other texts each bucket occurs: (bucket, toxic, other)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, distinct = np.zeros((2, BUCKETS), np.int64), _Distinct()
        for part in slices(batches):
            for own, toxic in zip(_grams(part.column("text").to_pylist()), part.column("toxic").to_pylist()):
                total[toxic, distinct(own)] += 1
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[1, at]), pa.array(total[0, at])], ["bucket", "toxic", "other"])

    rows = labelled.select("text", "toxic").mapInArrow(count, "bucket long, toxic long, other long")
    return rows.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _encoded(labelled: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Each row's label with the places of its distinct n-grams in ``buckets``, as text."""
    place = np.full(BUCKETS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            own = [np.unique(place[g]) for g in _grams(part.column("text").to_pylist())]
            terms = pa.array([x[x >= 0] for x in own], pa.list_(pa.int32())).cast(pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.float64()), terms], ["label", "terms"])

    return labelled.select("text", "toxic").mapInArrow(encode, "label double, terms array<string>")


def fit(labelled: DataFrame, features: int = 5_000, smoothing: float = 1.0, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from all rows of (text, toxic)."""
    spark = labelled.sparkSession
    path = fresh_path(spark, "toxicity")
    labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic")).write.parquet(f"{path}/labelled")
    rows = spark.read.parquet(f"{path}/labelled")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, other = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    if not toxic or not other:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.inf if toxic else -np.inf if other else 0.0)

    both = F.col("toxic") + F.col("other")
    expected = both * (toxic / (toxic + other))
    chi2 = (F.col("toxic") - expected) ** 2 / expected * ((toxic + other) / other)
    best = gram_counts(rows).withColumn("chi2", chi2).orderBy(F.desc("chi2"), "bucket").limit(features)
    counts = np.array([(r.bucket, r.toxic, r.other) for r in best.collect()]).reshape(-1, 3)
    if not len(counts):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(toxic / other)))
    ratio = np.log((counts[:, 1] + smoothing) / (toxic + 2 * smoothing)) - np.log((counts[:, 2] + smoothing) / (other + 2 * smoothing))

    _encoded(rows, counts[:, 0]).write.parquet(f"{path}/encoded")
    counted = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(counts))], "terms", "present")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratio), inputCol="present", outputCol="features")
    examples = scaled.transform(counted.transform(spark.read.parquet(f"{path}/encoded"))).select("label", "features")
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=60).fit(examples)
    weights = np.zeros(BUCKETS, np.float32)
    weights[counts[:, 0]] = model.coefficients.toArray() * ratio
    return ToxicityModel(weights, model.intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability ``score`` that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, distinct = shared.value, _Distinct()
        for part in slices(batches):
            sums = []
            for own in _grams(part.column("text").to_pylist()):
                own = own[weights[own] != 0]
                sums.append(weights[distinct(own)].sum(dtype=float))
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-np.array(sums) - bias))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; ``held_out`` marks the rest."""
    docs = read_documents(spark, sf_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    held_out = fold("doc_id", 5) == 0
    # merged whatever the number of labels, so that the labels are never broadcast
    model = fit(docs.where(~held_out).join(labels.hint("merge"), "doc_id"))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
