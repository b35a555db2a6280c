"""Score texts with a bigram language model learned from the corpus itself.

The model is a trie of contexts and the words that follow them, split by context over
the tasks of a shuffle; every task builds its part from the word pairs sent to it and
answers for the same pairs, so no machine holds the whole model.  A part keeps two
compact, memory-mapped levels:

* for each context a pointer to its first follower, a monotone sequence in Elias-Fano form;
* for each follower its hash, sorted within the context, and its probability in 8 bits.

A pair is looked up by a successor search within its context's followers.  Word
probabilities under it are interpolated: ``(1 - g) * c(v, w) / c(v) + g * p(w)``, where
``g = BACKOFF * c(v) ** -FALL`` is the weight of the word's own probability.  Rounding is
always down, so probabilities never sum to more than one.  Every word seen has its own
``p(w)``; unseen words share what is left.  All tasks know the most frequent ``VOCABULARY``
words.  The others first go to the task that counts them, and from there on to their
context's part with their probability.

Tokens are words with A-Z folded, and one end for each text.  A null text is empty and
has its end only.  Without training texts every word is unknown.  Equal texts have equal
scores.  Rows that share a doc_id are scored as one text each and added up; rows without
a doc_id are left out.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.exchange import SCHEMA, Sender, bucket, from_planes, planes, received, shard_count
from reelrank.llm.words import find_words, fold, mix, read_documents, slices
from reelrank.session import checkpoint_root

START, END = np.uint64(1), np.uint64(2)
VOCABULARY = 500_000
ADDED = 0.1  # to each count of the unigram baseline
BACKOFF, FALL = 0.75, 0.15
LOWEST = -12.0  # log10 of the smallest probability that an 8-bit code stands for
STEPS = 1 << 28  # in which a log10 is counted, so that sums don't depend on their order
WORD_BITS = 40  # of a word's hash, enough to tell the followers of one context apart


def to_code(p: np.ndarray) -> np.ndarray:
    """8-bit codes of probabilities, evenly spaced in their logarithm and rounded down."""
    return np.clip(np.floor((np.log10(np.maximum(p, 1e-300)) / -LOWEST + 1) * 255), 0, 255).astype(np.uint8)


CODES = 10 ** (LOWEST * (1 - np.arange(256) / 255))


class EliasFano:
    """A non-decreasing sequence: low bits side by side, high bits as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) + 1
        self.low_bits = max(0, (top // n).bit_length() - 1)
        self.low = _mapped((values & ((1 << self.low_bits) - 1)).astype(np.min_scalar_type((1 << self.low_bits) - 1)))
        ones = (values >> self.low_bits) + np.arange(n)
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        self.high = _mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, i, "right") - 1
        rest, bits, place = i - self.before[word], self.high[word], np.zeros(len(i), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):  # the place of the one with ``rest`` ones before it
            ones = np.bitwise_count((bits >> place) & np.uint64((1 << width) - 1)).astype(np.int64)
            right = rest >= ones
            rest = np.where(right, rest - ones, rest)
            place += np.where(right, np.uint64(width), np.uint64(0))
        return ((word * 64 + place.astype(np.int64) - i) << self.low_bits) + self.low[i]


def _mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy in a temporary file that is gone once nothing refers to it."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(values).data)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class PairTrie:
    """Followers of contexts, built from sorted distinct (context, word) pairs and their counts."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, shares: np.ndarray):
        self.contexts, starts = np.unique(contexts, return_index=True)
        self.first = EliasFano(np.append(starts, len(words)))
        self.words = [_mapped(words.astype(np.uint32)), _mapped((words >> np.uint64(32)).astype(np.uint8))]
        self.codes = _mapped(to_code(shares))

    def _word(self, at: np.ndarray) -> np.ndarray:
        return self.words[0][at] | self.words[1][at].astype(np.uint64) << np.uint64(32)

    def shares(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The stored probability of each word after its context; 0 where they were not seen together."""
        node = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = self.contexts[node] == contexts
        low, end = self.first[node], self.first[node + 1]
        high = end.copy()
        while (open_ := np.flatnonzero(low < high)).size:  # the first follower that is not below the word
            middle = (low[open_] + high[open_]) // 2
            below = self._word(middle) < words[open_]
            low[open_] = np.where(below, middle + 1, low[open_])
            high[open_] = np.where(below, high[open_], middle)
        at = np.minimum(low, end - 1)
        return np.where(known & (low < end) & (self._word(at) == words), CODES[self.codes[at]], 0.0)


@dataclass
class Vocabulary:
    """The most frequent words with their counts and codes of their probabilities, the code of unseen words, and the corpus's totals."""

    words: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    other: int
    tokens: int
    distinct: int

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and ends, and the text that each belongs to."""
    words = find_words(part.column("text"))
    text = np.arange(part.num_rows)
    return np.insert(words.hashes, words.first[1:], END), np.insert(words.texts(), words.first[1:], text)


def count_words(training: DataFrame, shards: int) -> DataFrame:
    """Rows (word, n) with the count of every distinct token."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(shards)
        for part in slices(batches):
            found, n = np.unique(tokens(part)[0], return_counts=True)
            yield from sender.add(found, n.astype(np.int64), np.zeros(len(found), np.int64))
        yield from sender.flush()

    def add(table: pa.Table) -> pa.Table:
        keys, n, _ = received(table)
        found, first = np.unique(keys, return_index=True)
        return pa.table({"word": found.view(np.int64), "n": np.add.reduceat(n, first)})

    return training.select("text").mapInArrow(send, SCHEMA).groupBy("shard").applyInArrow(add, "word long, n long")


def choose_vocabulary(counts: DataFrame, size: int = VOCABULARY) -> Vocabulary:
    """The end of texts, and at most ``size`` words: all that occur more often than some number of times."""
    steps = np.array([[r.n, r.words] for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()], np.int64).reshape(-1, 2)
    steps = steps[np.argsort(-steps[:, 0])]
    total, distinct = int(steps.prod(axis=1).sum()), int(steps[:, 1].sum())
    fit = np.cumsum(steps[:, 1]) <= size
    least = int(steps[fit, 0].min()) if fit.any() else 1 << 62
    rows = counts.where((F.col("n") >= least) | (F.col("word") == int(END))).toPandas()
    words, n = rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    once = int(steps[steps[:, 0] == 1, 1].sum())
    left = BACKOFF * distinct / total if total else 1.0
    other = int(to_code(np.array([left / (once + 1)]))[0])
    return Vocabulary(words, n, to_code((n - BACKOFF) / max(total, 1)), other, total, distinct)


def baseline(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document n_tokens, n_known and the unigram score with ADDED to every count."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    scale = float(np.log10(vocabulary.tokens + ADDED * (vocabulary.distinct + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        logs = np.append(np.log10(own.counts + ADDED), 0.0)
        for part in slices(batches):
            hashes, text = tokens(part)
            at = own.places(hashes)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            rare = at < 0
            n = part.num_rows
            held = np.bincount(text[~rare], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([ids, ids[text[rare]]]).astype(np.int64)),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(hashes[rare].view(np.int64))]),
                    pa.array(np.concatenate([held, np.ones(rare.sum(), np.int64)])),
                    pa.array(np.concatenate([np.bincount(text, logs[at], n), np.zeros(rare.sum())])),
                ],
                ["doc_id", "word", "n", "logs"],
            )

    rows = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, word long, n long, logs double")
    known = counts.select("word", F.col("n").alias("count"))
    log = F.when(F.col("word").isNull(), F.col("logs")).otherwise(F.log10(F.coalesce("count", F.lit(0)) + ADDED))
    return (
        rows.join(known, "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(F.col("word").isNull() | F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(log).alias("logs"),
        )
        .select("doc_id", "n_tokens", "n_known", (F.col("logs") - F.col("n_tokens") * scale).alias("base_score"))
    )


def pair_scores(docs: DataFrame, vocabulary: Vocabulary, shards: int) -> DataFrame:
    """Per document the model's log10 probability; pairs of rows with ``held_out`` set are scored but not learned."""
    often = vocabulary.counts * 8 * shards > vocabulary.tokens  # contexts too frequent for one task, at most 8 * shards
    frequent, frequent_counts = vocabulary.words[often], vocabulary.counts[often]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    mask = np.uint64((1 << WORD_BITS) - 1)

    def pairs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's context, its document with a bit for learned ones, and its word."""
        words, text = tokens(part)
        before = np.concatenate(([START], words[:-1]))
        before[1:][text[1:] != text[:-1]] = START
        ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        learned = ~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        return before, (ids << 1 | learned)[text], words

    def weighed(words: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (mix(words) & mask).view(np.int64) << 8 | codes

    def part_of(before: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The part of the model that answers for each pair."""
        spread = before.copy()
        split = np.isin(before, frequent) | (before == START)
        spread[split] = mix(before[split] ^ (places[split] >> 8).view(np.uint64))
        return ((mix(spread) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sender = shared.value, Sender(shards)
        for part in slices(batches):
            before, owners, words = pairs(part)
            at = own.places(words)
            known = at >= 0
            places = weighed(words[known], own.codes[at[known]].astype(np.int64))
            yield from sender.add(before[known], owners[known], places, part_of(before[known], places))
        yield from sender.flush()

    def send_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sender = shared.value, Sender(max(1, shards // 4))  # fewer ranges, as each sends rows to every part of the model
        for part in slices(batches):
            before, owners, words = pairs(part)
            rare = own.places(words) < 0
            yield from sender.add(words[rare], owners[rare], before[rare].view(np.int64))
        yield from sender.flush()

    def weigh(table: pa.Table) -> pa.Table:
        words, owners, before = received(table)
        first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
        n = np.add.reduceat(owners & 1, first)
        codes = np.where(n > 0, to_code((n - BACKOFF) / max(all_tokens, 1)), other).astype(np.int64)
        places = weighed(words, np.repeat(codes, np.diff(np.append(first, len(words)))))
        before, sender = before.view(np.uint64), Sender(shards)
        return pa.Table.from_batches([*sender.add(before, owners, places, part_of(before, places)), *sender.flush()])

    def score(table: pa.Table) -> pa.Table:
        contexts, owners, places = received(table)
        words, codes = (places >> 8).view(np.uint64), places & 255
        order = np.lexsort((words, contexts))
        contexts, words, codes, owners = contexts[order], words[order], codes[order], owners[order]
        new = np.ones(len(words), bool)
        new[1:] = (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])
        first = np.flatnonzero(new)
        pair_contexts, pair_words = contexts[first], words[first]
        seen = np.add.reduceat(owners & 1, first)
        context_first = np.flatnonzero(np.concatenate(([True], pair_contexts[1:] != pair_contexts[:-1])))
        names, totals = pair_contexts[context_first], np.add.reduceat(seen, context_first)
        totals[names == START] = starts
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, names), len(frequent) - 1)
            totals = np.where(frequent[at] == names, frequent_counts[at], totals)
        total = np.repeat(totals, np.diff(np.append(context_first, len(first))))
        backoff = np.where(total > 0, BACKOFF * np.maximum(total, 1.0) ** -FALL, 1.0)
        learned = seen > 0
        shares = np.zeros(len(first))
        if learned.any():
            trie = PairTrie(pair_contexts[learned], pair_words[learned], ((1 - backoff) * seen / np.maximum(total, 1))[learned])
            shares = trie.shares(pair_contexts, pair_words)
        pair = np.cumsum(new) - 1
        logs = np.log10(shares[pair] + backoff[pair] * CODES[codes])
        documents, place = np.unique(owners >> 1, return_inverse=True)
        sums, to = np.rint(np.bincount(place, logs, len(documents)) * STEPS).astype(np.int64), bucket(documents, shards)
        order = np.argsort(to, kind="stable")
        documents, sums = documents[order], sums[order]
        to, first = np.unique(to[order], return_index=True)
        cuts = list(zip(first, [*first[1:], len(order)]))
        return pa.table(
            {
                "bucket": pa.array(to, pa.int32()),
                "documents": pa.array([planes(np.diff(documents[a:b], prepend=0)) for a, b in cuts], pa.binary()),
                "scores": pa.array([planes(sums[a:b]) for a, b in cuts], pa.binary()),
            }
        )

    def add(table: pa.Table) -> pa.Table:
        documents = np.concatenate([np.cumsum(from_planes(d).view(np.int64)) for d in table.column("documents").to_pylist()])
        sums = np.concatenate([from_planes(s).view(np.int64) for s in table.column("scores").to_pylist()])
        order = np.argsort(documents, kind="stable")
        documents, first = np.unique(documents[order], return_index=True)
        return pa.table({"doc_id": documents, "score": np.add.reduceat(sums[order], first) / STEPS})

    held = np.flatnonzero(vocabulary.words == END)
    starts = int(vocabulary.counts[held[0]]) if len(held) else 0  # every text has one start and one end
    all_tokens, other = vocabulary.tokens, vocabulary.other
    texts = docs.select("doc_id", "text", "held_out")
    rare = texts.mapInArrow(send_rare, SCHEMA).groupBy("shard").applyInArrow(weigh, SCHEMA)
    sent = texts.mapInArrow(send, SCHEMA).union(rare)
    parts = sent.groupBy("shard").applyInArrow(score, "bucket int, documents binary, scores binary")
    return parts.groupBy("bucket").applyInArrow(add, "doc_id long, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all rows of (doc_id, text, held_out) under the model of those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    spark, docs = docs.sparkSession, docs.where("doc_id is not null")
    checkpoint_root(spark)
    shards = shard_count(docs)
    counts = count_words(docs.where("not held_out"), shards).checkpoint()
    vocabulary = choose_vocabulary(counts)
    both = baseline(docs, counts, vocabulary).join(pair_scores(docs, vocabulary, shards), "doc_id")
    return (
        docs.select("doc_id", "held_out")
        .join(both, "doc_id")
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of them, chosen by id, is not learned from."""
    return score_texts(read_documents(spark, sf_dir, "doc_id", "text").withColumn("held_out", fold("doc_id", 10) == 0))
