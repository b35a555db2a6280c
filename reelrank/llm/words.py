"""Words, shingles and their hashes for whole Arrow text columns at once.

A word is a maximal run of bytes other than the ASCII white space 0x20 and
0x09-0x0D.  Word hashes are polynomials over a random byte table modulo 2**64,
read off one running sum over the column's bytes, so the cost follows the
bytes and not the number of Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
STEP = 1 << 12  # places whose powers of the hash base are held; others are products

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED = _BYTES[_LOWER]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result serve as a hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


def span_hashes(data: np.ndarray, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data``, whose bytes count as their values in ``table``.

    The power of the base at a place is a product of two from short tables, since a table
    with one for every place would take many times the memory of the text.
    """
    steps = 1 << (max(len(data), SLICE_BYTES) // STEP).bit_length()
    low, high = _powers(_BASE, STEP), _powers(pow(_BASE, STEP, 1 << 64), steps)
    total = np.zeros(len(data) + 1, np.uint64)
    for i in range(0, len(data), STEP):
        part = total[i + 1 : i + 1 + STEP]
        np.multiply(table[data[i : i + STEP]], low[: len(part)], out=part)
        part *= high[i // STEP]
    np.cumsum(total, dtype=np.uint64, out=total)
    low, high = _powers(_INVERSE, STEP), _powers(pow(_INVERSE, STEP, 1 << 64), steps)
    return mix((total[ends] - total[starts]) * low[starts % STEP] * high[starts // STEP] + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Code point to its lower-case letter's code point, 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            table[c] = ord(s.lower()[0])
    return table


@dataclass
class Words:
    """The words of a text column: byte spans, hashes and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """For each word the place of its text in the column."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def raw_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; a null text is empty."""
    if text.null_count:
        text = text.fill_null("")
    text = text.cast(pa.string())
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(text: pa.Array, lower: bool = True) -> Words:
    """Split and hash the words of every text; ``lower`` folds A-Z in the hashes."""
    data, at = raw_bytes(text)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(at), np.int64))
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[cuts]
    stops[cuts - 1] |= inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(data, _FOLDED if lower else _BYTES, starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, at))


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by the place where it starts."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : n + i]
    return mix(out)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the ``size``-word windows that lie within one text."""
    runs = chain(words.hashes, size)
    counts = np.diff(words.first)
    room = np.maximum(counts - size + 1, 0)
    skip = np.repeat(words.first[:-1] - np.concatenate(([0], np.cumsum(room)[:-1])), room)
    at = np.arange(room.sum()) + skip
    return at, runs[at]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``size``-word shingles; a shorter text is one shingle."""
    _, hashes = windows(words, size)
    counts = np.diff(words.first)
    stops = np.cumsum(np.maximum(counts - size + 1, 0))
    out = []
    for i, n in enumerate(counts):
        if n >= size:
            out.append(np.unique(hashes[stops[i] - (n - size + 1) : stops[i]]))
        elif n:
            out.append(chain(words.hashes[words.first[i] : words.first[i + 1]], int(n)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        _, at = raw_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def fold(doc_id: str | Column, parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % parts


def read_documents(spark, sf_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a folder, or the named columns of it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs
