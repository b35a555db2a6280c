"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AT_ONCE = 500_000


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace every AT_ONCE edges or so by one from each node to the smallest node it is connected with by them."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    def stars() -> pa.RecordBatch:
        rows = [(x, r) for x in root if (r := find(x)) != x]
        root.clear()
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        if len(root) > AT_ONCE:
            yield stars()
    yield stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest node, for every node of the edges (``a``, ``b``).

    Every round each task first joins what its own edges connect.  Then each node joins
    its smallest neighbour, and the graph shrinks to the nodes that were joined, so rounds
    grow with the logarithm of the graph's size at most.  Edges and joins are
    checkpointed, so a lost executor repeats little.
    """
    labels, edges = None, edges.select("a", "b").where("a <> b").mapInArrow(_forests, "a long, b long").checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        if labels is None:
            labels = joined.toDF("node", "component")
        else:
            labels = labels.join(joined.withColumnRenamed("a", "component"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        left, right = joined.toDF("a", "a_to"), joined.toDF("b", "b_to")
        shrunk = edges.join(left, "a").join(right, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a <> b")
        edges = shrunk.mapInArrow(_forests, "a long, b long").checkpoint()
        if edges.isEmpty():
            return labels.checkpoint()
