"""Mergeable document fingerprints: the k smallest hashes of a text's five-word shingles.

Two fingerprints estimate resemblance (Jaccard), containment and the number of
distinct shingles; fingerprints of parts merge into the fingerprint of the whole.
Words are compared with A-Z folded; a text of fewer than five words is one shingle.

Null and empty texts have the empty fingerprint, which resembles only another
empty one.  Equal texts have equal fingerprints.  Rows that share a doc_id are
ordered by their text.  Rows without a doc_id have no next document and are left out.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import find_words, read_documents, shingle_sets, slices

SMALLEST = 128
SHINGLE = 5


def sketch_texts(texts: pa.Array, k: int = SMALLEST) -> list[np.ndarray]:
    """The k smallest distinct shingle hashes of every text, ascending."""
    return [s[:k] for s in shingle_sets(find_words(texts), SHINGLE)]


def merge(a: np.ndarray, b: np.ndarray, k: int = SMALLEST) -> np.ndarray:
    """The fingerprint of everything that ``a`` and ``b`` were made from."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SMALLEST) -> float:
    """Estimated share of common shingles among all shingles of both."""
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    if not len(both):
        return 1.0
    rank = np.cumsum(np.concatenate(([True], ~twice)))  # of each value among the distinct ones
    used = min(k, int(rank[-1]))
    return float(np.count_nonzero(twice & (rank[1:] <= used))) / used


def distinct_shingles(a: np.ndarray, k: int = SMALLEST) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) / ((float(a[k - 1]) + 1) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, k: int = SMALLEST) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has too."""
    if not len(a):
        return 1.0
    j, sizes = resemblance(a, b, k), distinct_shingles(a, k) + distinct_shingles(b, k)
    return min(1.0, j / (1 + j) * sizes / distinct_shingles(a, k))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").tobytes()).decode()


def from_text(s: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(s), ">u8").astype(np.uint64)


def group_fingerprints(docs: DataFrame, by: str, k: int = SMALLEST) -> DataFrame:
    """One fingerprint for all texts of each value of ``by``, with its distinct shingle count.

    Every task merges what it reads first, so a value held by a third of the rows
    sends one fingerprint per task.
    """
    kind = dict(docs.dtypes)[by]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for part in slices(batches, "_text"):
            for key, s in zip(part.column(0).to_pylist(), sketch_texts(part.column("_text"), k)):
                merged[key] = merge(merged[key], s, k) if key in merged else s
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(merged), part_type), pa.array([to_text(s) for s in merged.values()], pa.string())], ["key", "fingerprint"]
        )

    def final(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = np.zeros(0, np.uint64)
        for s in table.column("fingerprint").to_pylist():
            total = merge(total, from_text(s), k)
        return pa.table({"key": pa.array([key[0].as_py()], part_type), "fingerprint": [to_text(total)], "distinct_shingles": [distinct_shingles(total, k)]})

    part_type = pa.string() if kind == "string" else pa.int64()
    spark_type = "string" if kind == "string" else "long"
    rows = docs.select(F.col(by).cast(spark_type).alias("key"), F.col("text").alias("_text"))
    return (
        rows.mapInArrow(partial, f"key {spark_type}, fingerprint string")
        .groupBy("key")
        .applyInArrow(final, f"key {spark_type}, fingerprint string, distinct_shingles double")
        .withColumnRenamed("key", by)
    )


def beside_next(docs: DataFrame, ranges: int) -> DataFrame:
    """The documents in ranges of doc_id, each range led by the document before its first.

    A range's last document is also sent, with ``lent`` set, to the following range;
    the last range's goes to the first.  Reading a partition in order then shows every
    document right after the one with the next smaller doc_id.
    """
    share = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", share or [0.5], 10 * ranges)).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="_range").transform(
        docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("_id"))
    )
    # one row for each range
    last = [tuple(r) for r in ranged.groupBy("_range").agg(F.max("doc_id")).orderBy("_range").collect()]
    lends = docs.sparkSession.createDataFrame(
        [(doc_id, last[(i + 1) % len(last)][0]) for i, (_, doc_id) in enumerate(last)], "doc_id long, _to double"
    )
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("lent"))
    lent = F.struct(F.col("_to").alias("range"), F.lit(True).alias("lent"))
    return (
        ranged.join(F.broadcast(lends), "doc_id", "left")
        .select("doc_id", "text", F.explode(F.when(F.col("_to").isNull(), F.array(own)).otherwise(F.array(own, lent))).alias("_at"))
        .select("_at.*", "doc_id", "text")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", F.col("lent").desc(), "doc_id", "text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many leading characters of ``following``, or all it has."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def compare_with_edits(docs: DataFrame, ranges: int, k: int = SMALLEST) -> DataFrame:
    """Fingerprints of every text and of its edited form, and their likeness to each other and to the next text's."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, before_sketch = "", np.zeros(0, np.uint64)
        for part in slices(batches, size=1 << 20):
            texts = [t or "" for t in part.column("text").to_pylist()]
            changed = [edited(t, p) for t, p in zip(texts, [before, *texts])]
            sketches = sketch_texts(pa.array(texts, pa.string()), k)
            after = sketch_texts(pa.array(changed, pa.string()), k)
            rows = [
                (i, len(t), hashlib.sha256(e.encode("utf-8", "replace")).hexdigest(), to_text(s), to_text(a), resemblance(s, a, k), resemblance(s, p, k))
                for i, lent, t, e, s, a, p in zip(
                    part.column("doc_id").to_pylist(), part.column("lent").to_pylist(), texts, changed, sketches, after, [before_sketch, *sketches]
                )
                if not lent
            ]
            before, before_sketch = texts[-1], sketches[-1]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return beside_next(docs.where("doc_id is not null"), ranges).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and the edit of it that borrows from the next one in descending doc_id."""
    return compare_with_edits(read_documents(spark, sf_dir), max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
