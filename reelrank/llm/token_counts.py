"""Token counts that follow edits without encoding whole documents again.

A text is cut into pre-tokens, which a byte-pair encoding never joins.  Runs of them
are the leaves of a segment tree, whose nodes hold the characters and the tokens below
them.  An edit finds its leaf from the character sums, encodes again from there until
a pre-token ends where an old leaf began, and updates the sums above the changed
leaves.  A pre-token looks at most ``LOOKAHEAD`` characters past its start or end, so
the leaf to begin with starts at least that far before the edit.

A null text has no tokens and is edited like an empty one; null edits are no edits.
Edits apply in order, each to the text that the last one left; positions beyond the
text's end mean its end.  Other columns are passed on.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from reelrank.llm.words import slices

# The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = 3
LEAF = 16
REMEMBERED = 400_000


class _Counts(dict):
    """Token count of each pre-token, computed when first asked for."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, piece: str) -> int:
        n = self[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class Counter:
    """Pre-token lengths and token counts under one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PATTERN)
        self.counts = _Counts(tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))

    def measure(self, pieces: list[str]) -> np.ndarray:
        """Characters and tokens (two rows) of every pre-token."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        return np.array([list(map(len, pieces)), list(map(self.counts.__getitem__, pieces))], np.int64).reshape(2, -1)


class CountTree:
    """Segment tree over a text's leaves; ``sums`` has characters and tokens by node, node 1 being the root."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = sums.shape[1] // 2

    @classmethod
    def build(cls, text: str, counter: Counter) -> CountTree:
        measured = counter.measure(counter.split.findall(text))
        used = max(1, -(-measured.shape[1] // LEAF))
        leaves = 1 << (used - 1).bit_length()
        tree = cls(np.zeros((2, 2 * leaves), np.int64))
        tree._fill(0, used, measured)
        return tree

    def _fill(self, first: int, end: int, measured: np.ndarray) -> None:
        """Deal pre-tokens out over leaves first..end-1 and update the sums above those."""
        if measured.shape[1]:
            cuts = np.arange(end - first) * measured.shape[1] // (end - first)
            held = np.diff(np.append(cuts, measured.shape[1])) > 0
            self.sums[:, self.leaves + first : self.leaves + end] = 0
            self.sums[:, self.leaves + first + np.flatnonzero(held)] = np.add.reduceat(measured, cuts[held], axis=1)
        else:
            self.sums[:, self.leaves + first : self.leaves + end] = 0
        low, high = self.leaves + first, self.leaves + end - 1
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[:, low : high + 1] = self.sums[:, 2 * low : 2 * high + 2].reshape(2, -1, 2).sum(2)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where that leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.sums[0, node]:
                start += int(self.sums[0, node])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, end: int, new: str, counter: Counter) -> tuple[str, int]:
        """Replace text[start:end] by ``new``; returns the new text and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        changed = text[:start] + new + text[end:]
        shift = len(changed) - len(text)
        first, begin = self.leaf_at(max(0, start - LOOKAHEAD)) if start > LOOKAHEAD else (0, 0)
        after, at = self.leaf_at(end) if end < len(text) else (self.leaves, len(text))
        if after == first:  # the new pre-tokens go there, so what it held is encoded again
            after, at = first + 1, begin + int(self.sums[0, self.leaves + first])
        pieces, position = [], begin
        for match in counter.split.finditer(changed, begin):
            while after < self.leaves and at + shift < position:
                at += int(self.sums[0, self.leaves + after])
                after += 1
            if after < self.leaves and position == at + shift and position >= start + len(new):
                break
            pieces.append(match[0])
            position = match.end()
        else:
            after = self.leaves
        if len(pieces) > 8 * LEAF * (after - first):  # the leaves have become too long for quick edits
            rebuilt = CountTree.build(changed, counter)
            self.sums, self.leaves = rebuilt.sums, rebuilt.leaves
            return changed, len(changed)
        self._fill(first, after, counter.measure(pieces))
        return changed, position - begin


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _counter(ranks: tuple[tuple[bytes, int], ...]) -> Counter:
    return Counter(dict(ranks))


def _run(docs: DataFrame, step, schema: str, vocabulary_path: str | None) -> DataFrame:
    """Apply ``step(counter, batch)`` to small batches; the vocabulary travels with the job."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(path).items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks.value)
        for part in slices(batches):
            yield step(counter, part)

    return docs.mapInArrow(run, schema)


def _others(df: DataFrame, *own: str) -> tuple[list[str], str]:
    types = dict(df.dtypes)
    kept = [c for c in df.columns if c not in own]
    return kept, "".join(f"`{c}` {types[c]}, " for c in kept)


TREE = "text string, tree_chars array<long>, tree_tokens array<long>, n_tokens long"


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with each text's segment tree and token count, ready for ``apply_edits``.

    ``vocabulary_path`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    kept, schema = _others(docs, "text", "tree_chars", "tree_tokens", "n_tokens")

    def step(counter: Counter, part: pa.RecordBatch) -> pa.RecordBatch:
        trees = [CountTree.build(t or "", counter) for t in part.column("text").to_pylist()]
        return _batch(part, kept, part.column("text"), trees)

    return _run(docs.select(*kept, "text"), step, schema + TREE, vocabulary_path)


def _batch(part: pa.RecordBatch, kept: list[str], texts: pa.Array, trees: list[CountTree], **more: list[int]) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    own = {
        "text": texts,
        "tree_chars": pa.array([t.sums[0] for t in trees], longs),
        "tree_tokens": pa.array([t.sums[1] for t in trees], longs),
        "n_tokens": pa.array([t.tokens for t in trees], pa.int64()),
        **{name: pa.array(values, pa.int64()) for name, values in more.items()},
    }
    return pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *own.values()], [*kept, *own])


def apply_edits(counted: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Apply the column ``edits``, an array of (start, end, text), to rows that ``count_tokens`` made.

    Returns the rows without it, with text, tree and count brought up to date, and
    ``n_encoded``: the characters that had to be encoded again.
    """
    kept, schema = _others(counted, "text", "tree_chars", "tree_tokens", "n_tokens", "edits", "n_encoded")

    def step(counter: Counter, part: pa.RecordBatch) -> pa.RecordBatch:
        texts, trees, encoded = [], [], []
        columns = [part.column(c).to_pylist() for c in ("text", "edits")]
        stored = [part.column(c) for c in ("tree_chars", "tree_tokens")]
        for row, (text, edits) in enumerate(zip(*columns)):
            tree = CountTree(np.array([s[row].values.to_numpy() for s in stored]))
            total = 0
            for edit in edits or []:
                if edit:
                    text, n = tree.edit(text or "", edit["start"] or 0, edit["end"] or 0, edit["text"] or "", counter)
                    total += n
            texts.append(text)
            trees.append(tree)
            encoded.append(total)
        return _batch(part, kept, pa.array(texts, pa.string()), trees, n_encoded=encoded)

    columns = [*kept, "text", "tree_chars", "tree_tokens", "edits"]
    return _run(counted.select(*columns), step, f"{schema}{TREE}, n_encoded long", vocabulary_path)
