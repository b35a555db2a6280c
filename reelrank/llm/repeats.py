"""Remove passages that an earlier document already has.

Every run of ``DEPTH`` consecutive words is the start of a suffix of its document.  The
suffixes are dealt out by their prefix: one word where that is rare, and two, four or
eight words where a shorter prefix has too many suffixes for one task.  All suffixes
below a prefix meet in one task, which sorts them into the subtree's deep nodes: the
suffixes that agree in at least DEPTH words.  A node with suffixes of several documents
is a repeat, and repeats at consecutive words make up the maximal one.  The trees end at
depth DEPTH, because what lies deeper is covered by the node's neighbours.

Within a task, only a node's earliest document is sent on; the others are repeats
already.  So a passage that a third of all documents share sends one suffix per task.

Null texts and texts without words have nothing to remove.  Words are compared as they
are; suffixes by 64-bit hashes of their words.  Documents that share a doc_id count as
one for what is earlier, and lose the words at the places where either repeats.  Rows
without a doc_id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.exchange import FLUSH, SCHEMA, Sender, bucket, from_planes, planes, received, shard_count
from reelrank.llm.words import Words, chain, find_words, mix, read_documents, slices, windows

DEPTH = 13
PREFIXES = (1, 2, 4, 8)


def frequent_prefixes(docs: DataFrame, shards: int) -> list[np.ndarray]:
    """For each length in PREFIXES the sorted hashes of those too frequent for one task.

    A prefix is frequent when it starts more than a quarter of a task's even share, so
    there are at most ``4 * shards`` of each length.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = find_words(part.column("text"), lower=False)
            rows = [(0, 0, len(words.hashes))]
            for size in PREFIXES:
                found, n = np.unique(chain(words.hashes, size), return_counts=True)
                often = n * 16 * shards > len(words.hashes)
                rows += zip([size] * int(often.sum()), found[often].view(np.int64).tolist(), n[often].tolist())
            size, prefix, n = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(size, pa.int32()), pa.array(prefix, pa.int64()), pa.array(n, pa.int64())], ["size", "prefix", "n"])

    counts = docs.select("text").mapInArrow(count, "size int, prefix long, n long").groupBy("size", "prefix").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    total = counts.where("size = 0").agg(F.sum("n")).first()[0] or 0
    rows = counts.where((F.col("size") > 0) & (F.col("n") * 4 * shards > total)).collect()
    return [np.sort(np.array([r.prefix for r in rows if r["size"] == size], np.int64).view(np.uint64)) for size in PREFIXES]


def _held(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def prefix_shard(words: Words, at: np.ndarray, frequent: list[np.ndarray], shards: int) -> np.ndarray:
    """The task for the suffix at each word ``at``, by its shortest prefix that isn't frequent."""
    prefix = chain(words.hashes, PREFIXES[0])[at]
    long = np.arange(len(at))
    for held, size in zip(frequent, (*PREFIXES[1:], DEPTH)):
        long = long[_held(prefix[long], held)]
        if not len(long):
            break
        prefix[long] = chain(words.hashes, size)[at[long]]
    return ((mix(prefix) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _later(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys is held by a smaller owner too."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    least = np.minimum.reduceat(owners, starts) if len(keys) else owners
    return owners > np.repeat(least, np.diff(np.append(starts, len(keys))))


def _packed(owners: np.ndarray, places: np.ndarray, shards: int) -> pa.RecordBatch:
    """Finds without keys, one row for each bucket of documents."""
    to = bucket(owners, shards)
    order = np.lexsort((places, owners, to))
    to, owners, places = to[order], owners[order], places[order]
    starts = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1]))) if len(to) else []
    rows = [(int(to[a]), b"", planes(np.diff(owners[a:b], prepend=0)), planes(np.diff(places[a:b], prepend=0))) for a, b in zip(starts, [*starts[1:], len(to)])]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["shard", "keys", "owners", "places"])


def find_repeats(docs: DataFrame, shards: int) -> DataFrame:
    """Packed (doc_id, first word) of all windows that start in an earlier document too, by bucket of documents."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_prefixes(docs, shards))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(shards)
        held: list[tuple[np.ndarray, ...]] = []

        def settle() -> Iterator[pa.RecordBatch]:
            keys, owners, places, shard = (np.concatenate(c) for c in zip(*held))
            held.clear()
            order = np.argsort(keys)
            keys, owners, places, shard = keys[order], owners[order], places[order], shard[order]
            later = _later(keys, owners)
            if later.any():
                yield _packed(owners[later], places[later], shards)
            first = ~later
            yield from sender.add(keys[first], owners[first], places[first], shard[first])
            yield from sender.flush()

        for part in slices(batches):
            words = find_words(part.column("text"), lower=False)
            at, keys = windows(words, DEPTH)
            text = words.texts()[at]
            ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            held.append((keys, ids[text], at - words.first[text], prefix_shard(words, at, frequent.value, shards)))
            if sum(len(h[0]) for h in held) >= FLUSH:
                yield from settle()
        if held:
            yield from settle()

    def subtree(table: pa.Table) -> pa.Table:
        known = np.array([not k for k in table.column("keys").to_pylist()], bool)
        out = [table.filter(pa.array(known))]
        if not known.all():
            keys, owners, places = received(table.filter(pa.array(~known)))
            later = _later(keys, owners)
            out.append(pa.Table.from_batches([_packed(owners[later], places[later], shards)]))
        return pa.concat_tables([t.cast(out[0].schema) for t in out]).drop_columns("keys")

    return docs.select("doc_id", "text").mapInArrow(send, SCHEMA).groupBy("shard").applyInArrow(subtree, "shard int, owners binary, places binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words of every document, joined by single spaces."""
    docs = docs.where("doc_id is not null")
    shards = shard_count(docs)
    found = find_repeats(docs, shards)

    def cut(texts: pa.Table, finds: pa.Table) -> pa.Table:
        columns = [[np.cumsum(from_planes(x).view(np.int64)) for x in finds.column(c).to_pylist()] for c in ("owners", "places")]
        owners, places = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order], places[order]
        ids = texts.column("doc_id").to_numpy()
        begins, ends = np.searchsorted(owners, ids), np.searchsorted(owners, ids, "right")
        rows = []
        for i, text, a, b in zip(ids.tolist(), texts.column("text"), begins, ends):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            if b > a:
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, places[a:b], 1)
                np.add.at(edge, np.minimum(places[a:b] + DEPTH, len(words)), -1)
                kept = list(compress(words, np.cumsum(edge[:-1]) == 0))
            else:
                kept = words
            rows.append((i, len(words), len(words) - len(kept), b" ".join(kept)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("doc_id", "n_words", "n_removed", "kept"), zip(*rows) if rows else [[]] * 4, kinds)})

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumn("shard", bucket(F.col("doc_id"), shards))
        .groupBy("shard")
        .cogroup(found.groupBy("shard"))
        .applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")
        .withColumn("kept", F.col("kept").cast("string"))
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once the passages of earlier documents are cut out, as a digest."""
    return remove_repeats(read_documents(spark, sf_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
