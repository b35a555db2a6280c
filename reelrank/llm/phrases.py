"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

The texts lie in a few shards, which are scanned in a cycle.  All words are counted from
the first scan on.  A longer phrase is counted from the scan after both of its subphrases
(without its last and without its first word) have reached the threshold, and for one full
cycle, so its count covers every text.  Phrases of all lengths are thus counted in the same
scans, and phrases with a rare part never are.

What reached the threshold, and in which scan, is broadcast as a table of ``SLOTS`` bytes
at most, whatever the size of the corpus.  Phrases that share a slot start early at worst: that costs
counters, and every count stays whole.  Between scans phrases are known by 64-bit keys of
language and words; a last scan names the frequent ones.

A null text has no words; a null language is ``und``.  Repeated rows count each time.
Columns beside doc_id, text and lang play no part.  An empty table has no phrases.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.words import mix, raw_bytes, read_documents, slices, span_hashes
from reelrank.session import fresh_path
from reelrank.sources.versioned import filesystem

SLOTS = 1 << 24
NEXT_SLOT = 24  # where the second slot's bits begin in a key
NEVER = 255
HELD = 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _STOPS.copy()
_BETWEEN[[0x20, 0x09]] = True


class Phrases:
    """The words of a text column, and the key of every phrase by its length and first word."""

    def __init__(self, text: pa.Array, lang: pa.Array, longest: int):
        data, at = raw_bytes(text)
        self.data = _LOWER[data]
        # a text's first byte begins a word whatever stands before it
        inside = ~_BETWEEN[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = at[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] |= inside[cuts]
        stops[cuts - 1] |= inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        words = span_hashes(self.data, _VALUES, self.starts, self.ends)
        self.text = np.searchsorted(at, self.starts, "right") - 1
        self.langs = ["und" if x is None else x for x in lang.to_pylist()]
        own = {x: np.uint64(int.from_bytes(hashlib.blake2b(x.encode("utf-8", "replace"), digest_size=8).digest())) for x in set(self.langs)}
        piece = np.concatenate(([0], np.cumsum(_STOPS[self.data])))[self.starts]
        joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        #: by length: places of the phrases' first words, and keys of the phrases at all places
        self.places = [np.arange(len(words))]
        self.keys = [mix(words ^ np.array([own[x] for x in self.langs], np.uint64)[self.text])]
        whole = np.ones(len(words), bool)
        for size in range(2, longest + 1):
            n = max(0, len(words) - size + 1)
            whole = whole[:n] & joined[size - 2 : size - 2 + n]
            self.places.append(np.flatnonzero(whole))
            self.keys.append(mix(self.keys[-1][:n] * _FACTOR + words[size - 1 :]))

    def spell(self, places: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words at the places, their words joined by one space."""
        first = places[:, None] + np.arange(size)
        first = first.ravel()
        room = self.ends[first] - self.starts[first] + 1
        to = np.cumsum(room)
        source = np.arange(to[-1] if len(to) else 0) + np.repeat(self.starts[first] - (to - room), room)
        out = self.data[np.minimum(source, len(self.data) - 1)]
        out[to - 1] = 0x20
        keep = np.ones(len(out), bool)
        keep[to[size - 1 :: size] - 1] = False
        offsets = np.concatenate(([0], to[size - 1 :: size] - np.arange(1, len(places) + 1))).astype(np.int32)
        return pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(out[keep].tobytes()))


def _slot(keys: np.ndarray, skip: int = 0) -> np.ndarray:
    return ((keys >> np.uint64(skip)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _slots_of(keyed: DataFrame, skip: int = 0) -> np.ndarray:
    """Whether any row's key, without its lowest ``skip`` bits, falls in each of the SLOTS slots; at most SLOTS bits reach the driver."""
    place = F.shiftrightunsigned("key", skip).bitwiseAND(F.lit(SLOTS - 1)) + 1
    parts = keyed.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(SLOTS, bool)
    for part, bits in parts.collect():
        own = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        out[(part - 1) * len(own) : part * len(own)] = own[: SLOTS - (part - 1) * len(own)]
    return out


def _share(spark: SparkSession, table: np.ndarray) -> Broadcast:
    """Broadcast a table of bytes, compressed: every worker keeps a copy on disk."""
    return spark.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))


def _shared(table: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table.value), np.uint8)


def _scan(texts: DataFrame, step: int, shards: int, longest: int, table: Broadcast) -> DataFrame:
    """Counts, from one shard, of all phrases that are being counted in this step.

    ``began`` is the step from which a phrase is counted: the one after its later
    subphrase reached the threshold, as the shared ``table`` says by slot.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = _shared(table)
        held: list[tuple[np.ndarray, ...]] = []

        def combined() -> pa.RecordBatch:
            keys, tags, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys, kind="stable")
            keys, tags, counts = keys[order], tags[order], counts[order]
            at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[at].view(np.int64)),
                    pa.array((tags[at] // 8).astype(np.int32)),
                    pa.array((tags[at] % 8).astype(np.int32)),
                    pa.array(np.add.reduceat(counts, at)),
                ],
                ["key", "began", "size", "n"],
            )

        for part in slices(batches):
            own = Phrases(part.column("text"), part.column("lang"), longest)
            for size in range(1, longest + 1):
                at = own.places[size - 1]
                began = np.zeros(len(at), np.int64)
                if size > 1:
                    reached = since[_slot(own.keys[size - 2])]
                    began = np.maximum(reached[at], reached[at + 1]).astype(np.int64)
                now = (began <= step) & (step < began + shards)
                keys, first, counts = np.unique(own.keys[size - 1][at[now]], return_index=True, return_counts=True)
                if len(keys):
                    held.append((keys, began[now][first] * 8 + size, counts))
            if sum(len(x[0]) for x in held) > HELD:
                yield combined()
        if held:
            yield combined()

    return texts.select("text", "lang").mapInArrow(count, "key long, began int, size int, n long")


def _named(texts: DataFrame, longest: int, frequent: Broadcast, every: int) -> DataFrame:
    """Language and words of frequent phrases, from one in ``every`` of their occurrences, once for each task.

    ``frequent`` says for two slots of a key whether a frequent phrase has them, so few
    others are named along, none with a rare part.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _shared(frequent)
        told = np.zeros(0, np.uint64)
        for part in slices(batches):
            own = Phrases(part.column("text"), part.column("lang"), longest)
            langs = pa.array(own.langs, pa.string())
            often = None
            for size in range(1, longest + 1):
                at, keys = own.places[size - 1], own.keys[size - 1]
                if often is not None and every > 1:  # else the parts have been named and aren't looked for
                    at = at[often[at] & often[at + 1]]
                at = at[(wanted[_slot(keys[at])] & 1 > 0) & (wanted[_slot(keys[at], NEXT_SLOT)] & 2 > 0)]
                often = np.zeros(len(keys) + 1, bool)
                often[at] = True
                at = at[(keys[at] + at.astype(np.uint64)) % np.uint64(every) == 0]
                new, first = np.unique(keys[at], return_index=True)
                fresh = ~np.isin(new, told, assume_unique=True)
                new, at = new[fresh], at[first[fresh]]
                if len(new):
                    told = np.concatenate([told, new])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(new.view(np.int64)), langs.take(pa.array(own.text[at])), own.spell(at, size)], ["key", "lang", "phrase"]
                    )

    return texts.select("text", "lang").mapInArrow(name, "key long, lang string, phrase string")


def _names(texts: DataFrame, found: DataFrame, longest: int, path: str) -> DataFrame:
    """Key and ``name`` (lang, phrase) of all found phrases.

    An eighth of the occurrences names nearly all phrases, so few tasks name the same
    one; a second scan looks at all occurrences of those that are left.
    """
    spark, schema = texts.sparkSession, "key long, name struct<lang string, phrase string>"
    left, paths = found, []
    for every in (8, 1):
        frequent = _slots_of(left) + 2 * _slots_of(left, NEXT_SLOT).astype(np.uint8)
        named = _named(texts, longest, _share(spark, frequent), every).groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("name"))
        paths.append(f"{path}-{len(paths)}")
        named.join(left.select("key"), "key", "left_semi").write.parquet(paths[-1])
        left = left.join(spark.read.schema(schema).parquet(paths[-1]), "key", "left_anti")
    return spark.read.schema(schema).parquet(*paths)


def _word_totals(texts: DataFrame) -> DataFrame:
    """Occurrences of all words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            own = Phrases(part.column("text"), part.column("lang"), 1)
            totals = np.bincount(own.text, minlength=len(own.langs))
            yield pa.RecordBatch.from_arrays([pa.array(own.langs, pa.string()), pa.array(totals)], ["lang", "n"])

    return texts.select("text", "lang").mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, threshold: int = 30, longest: int = 4, shards: int = 3) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``threshold`` times in texts of a language.

    Returns (lang, phrase, size, f) and the number of word occurrences (lang, n).  Texts are
    copied once, cut into ``shards``; counters go from scan to scan in the shared folder.
    """
    spark = docs.sparkSession
    root = fresh_path(spark, "phrases")
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int")
    docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"), shard.alias("shard")).write.partitionBy("shard").parquet(f"{root}/texts")
    texts = spark.read.schema("text string, lang string, shard int").parquet(f"{root}/texts")

    since = np.full(SLOTS, NEVER, np.uint8)
    counters = "key long, began int, size int, n long"
    open_counts, done, step, last = spark.createDataFrame([], counters), [], 0, 0
    while step < shards or step <= last + shards:
        table = _share(spark, since)
        scanned = _scan(texts.where(F.col("shard") == step % shards), step, shards, longest, table)
        counted = open_counts.union(scanned).groupBy("key", "began", "size").agg(F.sum("n").alias("n"))
        counted.where(f"n >= {threshold} or began + {shards} > {step} + 1").write.parquet(f"{root}/step-{step}")
        table.destroy()
        counted = spark.read.schema(counters).parquet(f"{root}/step-{step}")
        ended = F.col("began") + shards == step + 1
        counted.where(ended).write.parquet(f"{root}/done-{step}")
        done.append(f"{root}/done-{step}")
        new = _slots_of(counted.where(f"n >= {threshold} and size < {longest}")) & (since == NEVER)
        if new.any():
            since[new] = step + 1
            last = step
        open_counts = counted.where(~ended)
        if step:
            fs, path, _ = filesystem(spark, f"{root}/step-{step - 1}")
            fs.delete(path, True)
        step += 1

    found = spark.read.schema(counters).parquet(*done).select("key", "size", F.col("n").alias("f"))
    names = _names(texts, found, longest, f"{root}/names")
    return found.join(names, "key").select("name.lang", "name.phrase", "size", "f"), _word_totals(texts)


def collocations(phrases: DataFrame, totals: DataFrame, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two words or more by how seldom their parts occur apart.

    A phrase occurs ``a`` times.  Cut in two, its parts occur ``l`` and ``r`` times, and the
    score is 2,000,000 * a / (l + r), rounded down: a million where the parts never occur
    apart.  The cut with the lowest score counts.  A phrase is left out if a longer one that
    holds it has at least four fifths of its occurrences.  Ties go to the more frequent
    phrase, then to the first in byte order.
    """
    whole = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")
    cuts = (
        whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", "size", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
        .join(phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000bd) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # a phrase one word longer is at least as frequent as any longer one around it
    around = (
        whole.where("size > 2")
        .withColumn("phrase", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))))
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
    )
    own = (
        scored.join(around, ["lang", "phrase"], "left")
        .where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    phrases, totals = frequent_phrases(read_documents(spark, sf_dir, "doc_id", "text", "lang"))
    path = fresh_path(spark, "frequent-phrases")
    phrases.write.parquet(path)
    return collocations(spark.read.parquet(path), totals)
