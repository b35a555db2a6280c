"""Send hashed keys to the task that owns their range, packed in arrays instead of rows.

Each task sorts its keys, cuts them by range and sends one row per range and flush.
The differences of sorted keys, written byte plane by byte plane, shrink well under the
shuffle's compression.  A range's keys meet in one Arrow function call, so its size is
the number of keys over ``shards``; hashed keys spread evenly over the ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLUSH = 1 << 20
SHARD_BYTES = 4 << 20  # of text, for each range
SCHEMA = "shard int, keys binary, owners binary, places binary"


def shard_count(docs: DataFrame) -> int:
    """Ranges for the texts of ``docs``, each small enough for a task to hold.

    A range may send a row to every group of documents, so their number follows the text
    and not the session's partitions.  It stops at four for each shuffle partition.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    needed = max(2 * spark.sparkContext.defaultParallelism, math.ceil(size / SHARD_BYTES))
    return min(needed, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def bucket(doc_id: Column | np.ndarray, shards: int):
    """The task that puts a document's finds together, alike for columns and arrays."""
    if isinstance(doc_id, np.ndarray):
        return (doc_id ^ (doc_id >> 17)) % shards
    return F.pmod(doc_id.bitwiseXOR(F.shiftright(doc_id, 17)), F.lit(shards)).cast("int")


def planes(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes first, then all second bytes, and so on."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class Sender:
    """Collects (key, owner, place) triples of a task and yields them as packed rows."""

    def __init__(self, shards: int):
        self.shards = shards
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, keys: np.ndarray, owners: np.ndarray, places: np.ndarray, shard: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """Hold the triples for the ranges of their keys, or for the given ``shard`` of each."""
        self.held.append((keys, owners, places, shard_of(keys, self.shards) if shard is None else shard))
        self.size += len(keys)
        if self.size >= FLUSH:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            keys, owners, places, shard = (np.concatenate(c) for c in zip(*self.held))
            self.held, self.size = [], 0
            order = np.lexsort((keys, shard))
            keys, owners, places, shard = keys[order], owners[order], places[order], shard[order]
            starts = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
            rows = []
            for a, b in zip(starts, [*starts[1:], len(keys)]):
                least = owners[a:b].min()
                rows.append(
                    (
                        int(shard[a]),
                        planes(np.diff(keys[a:b], prepend=np.uint64(0))),
                        planes(np.append(owners[a:b] - least, least)),
                        planes(places[a:b].astype(np.int64)),
                    )
                )
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "keys", "owners", "places"])


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The range, of ``shards`` equal ones, that each 64-bit key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys sent to a range in ascending order, with their owners and places."""
    keys = np.concatenate([np.cumsum(from_planes(k), dtype=np.uint64) for k in table.column("keys").to_pylist()])
    owners = [from_planes(o) for o in table.column("owners").to_pylist()]
    owners = np.concatenate([o[:-1] + o[-1] for o in owners])
    places = np.concatenate([from_planes(p) for p in table.column("places").to_pylist()])
    order = np.argsort(keys, kind="stable")
    return keys[order], owners[order].view(np.int64), places[order].view(np.int64)
