"""Gap-free positions in a global order without funnelling rows through one task.

``Window.orderBy(...)`` with no partitioning runs in a single task, which does
not survive a large table.  Instead the rows are range-partitioned on the sort
key and sorted inside each partition; each row's place in its partition comes
from ``monotonically_increasing_id`` (partition id in the high bits, position in
the low 33 bits); a tiny per-partition count table (one row per partition, so
its size is bounded by the partition count, not the data) gives each
partition's starting offset, and is broadcast back.

The numbered rows are checkpointed (to the shared checkpoint folder) before
the counts are taken: range bounds are sampled from the input, and an input
that comes out of a shuffle has no fixed row order, so two evaluations could
cut the ranges differently.  The checkpoint fixes one cut for both uses and
also survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import checkpoint_root, default_parallelism

_LOW_BITS = (1 << 33) - 1


def _as_sort_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def with_position(
    df: DataFrame,
    order: list[str | Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order``.

    ``order`` items are column names (ascending, nulls first) or sort
    expressions such as ``F.col('age').asc_nulls_last()``.  When the order has
    ties the positions of tied rows are still a gap-free permutation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or default_parallelism(spark)
    sort_cols = _as_sort_columns(order)
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rr_mid", F.monotonically_increasing_id())
        .withColumn("_rr_part", F.shiftright(F.col("_rr_mid"), 33))
        .withColumn("_rr_local", F.col("_rr_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint()
    )
    sizes = ranged.groupBy("_rr_part").agg(F.count(F.lit(1)).alias("_rr_n"))
    offsets = sizes.withColumn(
        "_rr_offset",
        F.coalesce(
            F.sum("_rr_n").over(
                Window.orderBy("_rr_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_rr_part", "_rr_offset")
    return (
        ranged.join(F.broadcast(offsets), "_rr_part")
        .withColumn(name, (F.col("_rr_offset") + F.col("_rr_local")).cast("long"))
        .drop("_rr_mid", "_rr_part", "_rr_local", "_rr_offset")
    )


def dense_dictionary(
    values: DataFrame, value_col: str, index_col: str = "idx", num_partitions: int | None = None
) -> DataFrame:
    """Distinct values of ``value_col`` indexed 0.. in ascending (code point) order."""
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    return with_position(distinct, [value_col], index_col, num_partitions)
