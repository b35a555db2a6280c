"""Whitening of embedding vectors with Spark MLlib's distributed block matrices.

Entries become whole numbers first: an entry c is stored as floor(64 c) + 1,000,000, so
sums are exact.  The centred rows form a BlockMatrix; its transpose times itself gives the
scatter matrix, whose eigenvectors are found locally (it has one row for each dimension),
and a second multiplication projects all rows on them.

A vector that is null, or holds a null or a non-finite entry, is left out; so is one with
another length than most.  Repeated vectors and repeated or null ids count as rows of their
own.  Directions without variance aren't returned, so equal vectors alone, a single one or
an empty table give no rows.  Other columns play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.indexing import with_position
from reelrank.session import fresh_path

SCALE, OFFSET = 64, 1_000_000
BLOCK = 1024
BLOCKS_AT_ONCE = 32


@dataclass
class Whitened:
    """``rows`` (vec_id, deviation, whitened: one value for each component), and facts on the fit."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whole_entries(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the entries as whole numbers, of all usable vectors."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & usable)
    lengths = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is not None:
        kept = kept.where(F.size("embedding") == lengths["size"])
    return kept.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET).alias("x"))


def _transposed_times(left: BlockMatrix, right: BlockMatrix) -> np.ndarray:
    """``left`` transposed times ``right``, both tall: tasks take some row blocks each, and their products are summed."""
    turned = left.transpose()
    splits = -(-left.numRows() // (BLOCK * BLOCKS_AT_ONCE))
    product = turned._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def _blocks_of(spark: SparkSession, matrix: np.ndarray, rows_per_block: int) -> BlockMatrix:
    parts = [
        ((i, 0), Matrices.dense(len(own), own.shape[1], own.ravel("F")))
        for i, own in enumerate(matrix[at : at + rows_per_block] for at in range(0, len(matrix), rows_per_block))
    ]
    return BlockMatrix(spark.sparkContext.parallelize(parts), rows_per_block, matrix.shape[1], *matrix.shape)


def whiten(vectors: DataFrame, components: int = 32) -> Whitened | None:
    """Project all usable vectors on the strongest ``components`` directions, each scaled to variance 1.

    The sums of a row's squared deviations (``deviation``, times n squared) are exact; null
    beyond 64 bits.  Returns None if no vector has any variance.
    """
    spark = vectors.sparkSession
    path = fresh_path(spark, "vectors")
    with_position(whole_entries(vectors), ["vec_id"], "place").write.parquet(path)
    rows = spark.read.parquet(path)
    n = rows.count()
    sums = rows.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c").alias("total"))
    totals = sums.agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "total"))), lambda s: s["total"]).alias("totals"))
    size = sums.count()
    if not size:
        return None
    both = rows.crossJoin(F.broadcast(totals))  # one row
    centred = both.select("place", array_to_vector(F.zip_with("x", "totals", lambda x, s: x - s / F.lit(float(n)))).alias("row"))
    width = min(size, BLOCK)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row"), n, size).toBlockMatrix(BLOCK, width)

    covariance = _transposed_times(matrix, matrix) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    used = np.flatnonzero(values > max(values[0], 0) * size * 1e-13)[:components]
    if not len(used) or values[0] <= 0:
        return None
    projected = matrix.multiply(_blocks_of(spark, directions[:, used] / np.sqrt(values[used]), width))
    error = np.abs(_transposed_times(projected, projected) / n - np.eye(len(used))).max()

    whitened = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = spark.createDataFrame(whitened, "place long, whitened array<double>")
    square = lambda x, s: F.try_multiply(x * F.lit(n) - s, x * F.lit(n) - s)
    deviation = F.aggregate(F.zip_with("x", "totals", square), F.lit(0).cast("long"), lambda a, b: F.try_add(a, b))
    out = both.select("place", "vec_id", deviation.alias("deviation")).join(whitened, "place").drop("place")
    return Whitened(out, n, [float(v) for v in values[used] / np.trace(covariance)], float(error))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whitened components of every vector in ``embeddings``, one row for each."""
    found = whiten(spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return spark.createDataFrame([], schema)
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(found.explained), F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
