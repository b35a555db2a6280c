"""Approximate statistics for dashboards: distinct counts, medians, heavy hitters.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
  per-task sketches merge before the shuffle, so a hot film costs one fixed
  sketch, not a set of its raters.  Films with fewer rows are counted exactly.
* Medians use ``percentile_approx`` (a mergeable quantile summary) and return
  an actual rating value.
* Heavy hitters are found with an exact grouped count: Spark combines counts
  map-side, so the shuffle carries at most one row per film per task, which is
  already smaller than any counting sketch that could be merged instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import in_parts

RELATIVE_SD = 0.01
EXACT_UP_TO = 100
SKETCH_FROM = 100_000
MEDIAN_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: str, rsd: float = RELATIVE_SD) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-null values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def approx_distinct_per_key(
    df: DataFrame, key: str, column: str, rsd: float = RELATIVE_SD, exact_up_to: int = EXACT_UP_TO, sketch_from: int = SKETCH_FROM
) -> DataFrame:
    """Per key, the distinct count of ``column``: a sketch estimate for large keys, exact for all others.

    A sketch takes several kilobytes in every task that meets its key, so only keys with at
    least ``sketch_from`` rows get one; there are few of them, and they are broadcast.  The
    others are counted from their distinct (key, value) pairs, and so are keys whose estimate is
    within a safety margin of ``exact_up_to``.
    """
    margin = int(exact_up_to * (1 + 10 * rsd)) + 1
    large = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= sketch_from).select(key)
    sketched = (
        df.join(F.broadcast(large), key, "left_semi")
        .groupBy(key)
        .agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))
        .where(F.col("estimate") > margin)
    )
    rest = df.select(key, column).join(F.broadcast(sketched.select(key)), key, "left_anti")
    pairs = in_parts(rest, df.count(), key, column).distinct()
    exact = pairs.groupBy(key).agg(F.count(column).cast("double").alias("estimate"))
    return sketched.unionByName(exact)


def approx_medians(df: DataFrame, key: str, value: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per key: exact row count and an approximate median taken from the values."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias("median_rating"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts."""
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("est_count") >= F.lit(share) * F.col("_n"))
        .select(key, "est_count")
    )
