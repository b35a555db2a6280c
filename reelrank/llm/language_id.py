"""Language identification from character n-grams.

A sparse multinomial logistic regression reads TF-IDF weighted character
bigrams and trigrams.  It is trained with follow-the-regularised-leader updates
under elastic-net penalties, and a temperature fitted on rows kept out of the
training makes its scores honest probabilities.

Document frequencies come from every labelled training row.  The weights are
fitted on at most ``rows_per_language`` training rows of each language, taken in
hash order of their ids, so the driver holds a bounded sample only.

Null or letterless texts are ``und`` with score 0.  A text in a script never seen gets the
most likely language for want of evidence, with a low score.  Without any labelled row
every text is ``und``.  Repeated rows are each predicted; ties between languages
go to the alphabetically first.  Columns beside doc_id, text and lang play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.words import fold, letters, read_documents, slices

BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, one weight per n-gram bucket and language, IDF weights and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all bigrams and trigrams (two rows), where texts start, and whether each has a letter.

    Every text is framed by two blanks, so its n-grams don't depend on its neighbours.
    Bucket 0 stands for blanks only.
    """
    joined = "".join(f"\n\n{t or ''}" for t in texts) + "\n\n"
    sizes = np.fromiter((len(t or "") + 2 for t in texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    s = letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    pair = s[:-2] * np.uint32(0x9E3779B1) + s[1:-1]
    three = (pair ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + s[2:]
    letter = s > 0
    both = np.empty((2, len(pair)), np.int64)
    for row, h, used in ((0, pair, letter[:-2] | letter[1:-1]), (1, three, letter[:-2] | letter[1:-1] | letter[2:])):
        h = h * np.uint32(0xC2B2AE35)
        both[row] = np.where(used, (h >> np.uint32(16)) % np.uint32(BUCKETS - 1) + 1, 0)
    return both, starts, np.logical_or.reduceat(letter[: len(pair)], starts)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool)
        for part in slices(batches):
            grams, starts, _ = _grams(part.column("text").to_pylist())
            for a, b in zip(starts, [*starts[1:], grams.shape[1]]):
                seen[:] = False
                seen[grams[:, a:b]] = True
                seen[0] = True  # counts the texts
                total += seen
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "texts"])

    rows = docs.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    df = np.zeros(BUCKETS, np.int64)
    df[rows["bucket"].to_numpy()] = rows["texts"].to_numpy()
    return df, int(df[0])


def _sparse(docs: DataFrame) -> DataFrame:
    """Each row's language with its distinct buckets and their counts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, starts, _ = _grams(part.column("text").to_pylist())
            found = [np.unique(grams[:, a:b], return_counts=True) for a, b in zip(starts, [*starts[1:], grams.shape[1]])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("lang"),
                    pa.array([x.astype(np.int32) for x, _ in found], pa.list_(pa.int32())),
                    pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32())),
                ],
                ["doc_id", "lang", "buckets", "counts"],
            )

    return docs.select("doc_id", "lang", "text").mapInArrow(encode, "doc_id long, lang string, buckets array<int>, counts array<int>")


def _examples(rows: pa.Table, languages: list[str], idf: np.ndarray, scale: float) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Language, buckets and weights of each row of ``_sparse`` with any weight, in hash order of the ids.

    Buckets stay in the table's memory: as Python numbers they take many times as much.
    """
    ids, langs = rows["doc_id"].to_numpy(), rows["lang"].to_pylist()
    lists = rows["buckets"].combine_chunks()
    starts, buckets = lists.offsets.to_numpy(), lists.values.to_numpy()
    counts = rows["counts"].combine_chunks().flatten().to_numpy()
    examples = []
    for i in np.lexsort((ids, ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))):
        at = buckets[starts[i] : starts[i + 1]]
        x = counts[starts[i] - starts[0] : starts[i + 1] - starts[0]] * idf[at]
        if x.sum():
            examples.append((languages.index(langs[i]), at, x * scale / x.sum()))
    return examples


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_leader(rows: list, classes: int, epochs: int, alpha: float, beta: float, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights (buckets x classes) and bias by per-coordinate FTRL-proximal updates."""
    z = np.zeros((BUCKETS + 1, classes))
    n = np.zeros_like(z)

    def leader(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        w = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zi) > l1, w, 0.0)

    for _ in range(epochs):
        for label, at, x in rows:
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            w = leader(at)
            p = _softmax(x @ w)
            p[label] -= 1
            g = x[:, None] * p
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    w = leader(np.arange(BUCKETS + 1))
    return w[:-1], w[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on rows not trained on.

    One wrong label is assumed beyond those seen, so a small clean sample doesn't
    lead to certainty.
    """
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    doubt = 1 / (len(labels) + 1)
    loss = []
    for t in tried:
        logs = np.log(_softmax(logits / t) + 1e-12)
        loss.append(-((1 - doubt) * logs[np.arange(len(labels)), labels] + doubt * logs.mean(axis=1)).mean())
    return float(tried[int(np.argmin(loss))])


def fit(
    docs: DataFrame,
    rows_per_language: int = 1000,
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.1,
    scale: float = 20.0,
) -> LanguageModel:
    """Train on rows with text and lang; a fifth of the sampled rows fit the temperature.

    ``rows_per_language`` bounds the sample that fits the weights.  ``scale`` is the
    total weight that a text's TF-IDF values are brought to.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    df, texts = document_frequencies(known)
    idf = np.where(df > 0, np.log((1 + texts) / (1 + df)) + 1, 0.0)
    idf[0] = 0
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= rows_per_language)
    rows = _sparse(known.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), idf, 1.0)
    examples = _examples(rows, languages, idf, scale)
    kept, trained = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights, bias = _follow_leader(trained or kept, len(languages), epochs, alpha, beta, l1, l2)
    logits = np.array([x @ weights[at] + bias for _, at, x in kept]).reshape(len(kept), len(languages))
    temperature = _temperature(logits, np.array([label for label, _, _ in kept], int))
    return LanguageModel(languages, (weights * scale).astype(np.float32), bias, idf, temperature)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, language: str = "lang_pred", confidence: str = "score") -> DataFrame:
    """Columns ``keep`` (doc_id alone by default), then every text's ``language`` and the model's ``confidence`` in it."""
    keep = keep or ["doc_id"]
    types = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in keep)
    table = (model.weights * model.idf[:, None]).astype(np.float32)
    names = np.array([*model.languages, UNKNOWN], object)
    column = "text" if "text" in keep else "_text"
    idf, bias, temperature = model.idf.astype(np.float32), model.bias, model.temperature

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            grams, starts, lettered = _grams(part.column(column).to_pylist())
            weight = sum(np.add.reduceat(idf[g], starts, dtype=float) for g in grams)
            logits = np.empty((len(starts), len(bias)))
            for k in range(len(bias)):
                own = np.ascontiguousarray(table[:, k])
                logits[:, k] = sum(np.add.reduceat(own[g], starts, dtype=float) for g in grams)
            known = lettered & (len(bias) > 0)
            best, top = np.full(len(starts), len(bias)), np.zeros(len(starts))
            if known.any():
                # without any n-gram seen in training the bias alone decides
                p = _softmax((logits[known] / np.where(weight > 0, weight, 1)[known, None] + bias) / temperature)
                best[known], top[known] = p.argmax(axis=1), p.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[: len(keep)], pa.array(names[best], pa.string()), pa.array(top)], [*keep, language, confidence]
            )

    rows = docs.select(*keep) if column == "text" else docs.select(*keep, F.col("text").alias(column))
    return rows.mapInArrow(score, f"{schema}, `{language}` string, `{confidence}` double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read_documents(spark, sf_dir, "doc_id", "text", "lang")
    held_out: Column = fold("doc_id", 3) == 1
    model = fit(docs.where(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
