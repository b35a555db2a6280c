"""Find documents that hold items of a benchmark.

The items are the indexed side: BM25 postings in item order, with every word's greatest
weight in each block of items.  How much a word tells comes from the number of searched documents
that hold it.  Every passage of every document is a query.  Weights are divided
by the score of the item's own text, so one threshold means the same for every item.

Passages are ``2 * s`` words long and start every ``s`` words, ``s`` being the length of
the longest indexed item, so each occurrence lies whole in one of them.  A passage whose
words' greatest weights reach the threshold in no block is dropped at once; block-max
WAND retrieves, for the others, all items above the threshold.  An item
counts as found when enough word triples of both its question and its answer are there.
The answer is the item's last sentence, or its last three words where that is shorter.

Null and empty texts hold nothing, and null or empty items are held by nothing.  Items
with equal texts are each found.  A document and item appear once, with the best passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import Words, chain, find_words, read_documents, slices

K1, B = 1.2, 0.75
SLACK = 1e-5  # for sums of single-precision weights
BLOCKS = 64
INDEX_ITEMS, INDEX_BYTES = 1024, 4 << 20


class Lookup:
    """Places of values in a sorted array, most misses being settled by a table of their low bits."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._low(values)] = True

    @staticmethod
    def _low(values: np.ndarray) -> np.ndarray:
        return (values & np.uint64((1 << 20) - 1)).astype(np.int64)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Each value's place, or the number of values where it is absent."""
        out = np.full(len(values), len(self.values))
        at = np.flatnonzero(self.maybe[self._low(values)])
        place = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        hit = self.values[place] == values[at]
        out[at[hit]] = place[hit]
        return out


class BenchmarkIndex:
    """BM25 over benchmark items, searched with block-max WAND.

    ``frequencies`` has, for each distinct word of the items in hash order, how many of
    the ``total`` searched documents hold it.
    """

    def __init__(self, ids: list, texts: list[str], frequencies: np.ndarray, total: int):
        self.ids = ids
        words = find_words(pc.utf8_lower(pa.array(texts, pa.string())))
        counts = np.diff(words.first)
        self.longest = max(int(counts.max(initial=0)), 8)
        owner = words.texts()
        pairs, tf = np.unique(np.stack([words.hashes, owner.astype(np.uint64)]), axis=1, return_counts=True)
        term, item = pairs[0], pairs[1].astype(np.int64)
        self.terms, starts, place = np.unique(term, return_index=True, return_inverse=True)
        df = frequencies[place]
        idf = np.log1p((total - df + 0.5) / (df + 0.5))
        weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * counts[item] / counts.mean()))
        weight /= np.bincount(item, weight, len(texts))[item]
        ends = np.append(starts[1:], len(term))
        self.postings = [(item[a:b].tolist(), weight[a:b].tolist()) for a, b in zip(starts, ends)]
        self.width = -(-len(texts) // BLOCKS)  # items in a block
        self.block_max = np.zeros((len(self.terms), -(-len(texts) // self.width)), np.float32)
        np.maximum.at(self.block_max, (place, item // self.width), weight.astype(np.float32))
        self.lookup = Lookup(self.terms)
        self.parts = [self._question_and_answer(t, words.hashes[a:b]) for t, a, b in zip(texts, words.first, words.first[1:])]

    @staticmethod
    def _question_and_answer(text: str, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sentences = re.split(r"(?<=[.!?])[ \t\r\n\f\v]+", text.strip(" \t\r\n\f\v"))
        answer = min(max(3, len(sentences[-1].split())), max(len(hashes) - 3, 0))
        cut = len(hashes) - answer
        return triples(hashes[:cut]), triples(hashes[cut:])

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for the distinct ``terms``."""
        found, slack = [], threshold - SLACK
        maxima = self.block_max[terms]
        greatest = maxima.max(axis=1).tolist()
        lists = [(self.postings[t][0][0], 0, i) for i, t in enumerate(terms)]  # item at hand, its place, term
        while True:
            lists.sort()
            bound, pivot = 0.0, 0
            while pivot < len(lists) and (bound := bound + greatest[lists[pivot][2]]) < slack:
                pivot += 1
            if pivot == len(lists):
                return found
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            ahead, block = lists[: pivot + 1], item // self.width
            target = item
            if maxima[[i for _, _, i in ahead], block].sum() < slack:  # nor can later items of the block, up to the next list's
                target = (block + 1) * self.width
                if pivot + 1 < len(lists):
                    target = min(target, lists[pivot + 1][0])
            elif ahead[0][0] == item:
                score = sum(self.postings[terms[i]][1][at] for _, at, i in ahead)
                if score >= slack:
                    found.append((item, score))
                target = item + 1
            moved = []
            for _, at, i in ahead:
                items = self.postings[terms[i]][0]
                at = bisect_left(items, target, at)
                if at < len(items):
                    moved.append((items[at], at, i))
            lists = moved + lists[pivot + 1 :]


def triples(hashes: np.ndarray) -> np.ndarray:
    """The distinct word triples; of fewer than eight words, the words."""
    return np.unique(chain(hashes, 3) if len(hashes) >= 8 else hashes)


def _share(part: np.ndarray, passage: np.ndarray) -> float:
    return float(np.isin(part, passage).mean()) if len(part) else 1.0


def _find(index: BenchmarkIndex, words: Words, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float, int]]:
    """Text, item, score, question and answer overlap, and first word of the best passage of each find."""
    step = index.longest
    counts = np.diff(words.first)
    blocks = -(-counts // step)
    if not blocks.sum():
        return
    text = np.repeat(np.arange(len(counts)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = words.first[text] + nth * step
    terms = index.lookup(words.hashes)
    known = np.flatnonzero(terms < len(index.terms))
    block = np.searchsorted(starts, known, "right") - 1
    once = np.unique(block * len(index.terms) + terms[known])  # a word counts once in a block
    block, first = np.unique(once // len(index.terms), return_index=True)
    bound = np.zeros((len(starts), index.block_max.shape[1]), np.float32)
    if len(once):
        bound[block] = np.add.reduceat(index.block_max[once % len(index.terms)], first)
    bound[:-1] += np.where((text[1:] == text[:-1])[:, None], bound[1:], 0)
    best: dict[tuple[int, int], tuple] = {}
    for w in np.flatnonzero(bound.max(axis=1) >= threshold - SLACK):
        begin, end = starts[w], min(starts[w] + 2 * step, words.first[text[w] + 1])
        held = np.unique(terms[begin:end])
        found = index.search(held[held < len(index.terms)].tolist(), threshold)
        if found:
            own = words.hashes[begin:end]
            passage = np.concatenate([chain(own, 3), own])
            for item, score in found:
                question, answer = (_share(p, passage) for p in index.parts[item])
                key = (int(text[w]), item)
                if min(question, answer) >= overlap and (key not in best or score > best[key][0]):
                    best[key] = (score, question, answer, int(begin - words.first[text[w]]))
    for key, value in best.items():
        yield *key, *value


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """How many texts hold each of the sorted word hashes ``terms``, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, total = Lookup(shared.value), np.zeros(len(terms) + 1, np.int64)
        for part in slices(batches):
            words = find_words(pc.utf8_lower(part.column("text")))
            at, text = places(words.hashes), words.texts()
            held = at < len(terms)
            total[:-1] += np.bincount(np.unique(text[held] * len(terms) + at[held]) % len(terms), minlength=len(terms))
            total[-1] += part.num_rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "texts"])

    shared = docs.sparkSession.sparkContext.broadcast(terms)
    out = np.zeros(len(terms) + 1)
    for term, texts in docs.select("text").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts")).collect():
        out[term] = texts
    return out[:-1], int(out[-1])


def _indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark's items in as many indexes as keep each to about INDEX_ITEMS items and INDEX_BYTES of text."""
    items = benchmark.select("item_id", "text")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(-(-count // INDEX_ITEMS), -(-size // INDEX_BYTES))
    for k in range(parts):
        rows = [r for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect() if r.text and r.text.strip(" \t\r\n\f\v")]
        rows.sort(key=lambda r: (r.text, str(r.item_id)))
        if rows:
            texts = [r.text for r in rows]
            terms = np.unique(find_words(pc.utf8_lower(pa.array(texts, pa.string()))).hashes)
            yield BenchmarkIndex([r.item_id for r in rows], texts, *document_frequencies(docs, terms))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """Pairs of doc_id and item_id with score, question_overlap, answer_overlap and the passage's first_word.

    ``threshold`` is the least BM25 score as a share of the item's own; ``overlap`` the
    least share of word triples of question and of answer.  A benchmark too large for one
    index is searched in several passes.
    """
    doc_type = dict(docs.dtypes)["doc_id"]
    item_type = dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double, first_word long"
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"]
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for part in slices(batches):
                rows = list(_find(own, find_words(pc.utf8_lower(part.column("text"))), threshold, overlap))
                if rows:
                    text, item, *rest = zip(*rows)
                    ids = pa.array([own.ids[i] for i in item], benchmark_type)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), ids, *map(pa.array, rest)], names)

        benchmark_type = pa.int64() if item_type == "bigint" else pa.int32() if item_type == "int" else pa.string()
        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def benchmark_items_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return find_benchmark_items(read_documents(spark, sf_dir), benchmark)
