"""Loaders: typed, de-duplicated tables with quarantine side outputs.

Each loader takes DataFrames read with declared schemas and writes

* the typed table (overwritten on rerun, so reruns never append), and
* a quarantine table of rows that cannot be typed or validated, with a reason.

The rating loader merges new deliveries into a log-structured current-ratings
table (see ``reelrank.sources.ratings_log``): the current rating of a
(member, film) is the valid delivery with the greatest ``ts`` and then
``received_at``.  That choice is a max, so merging increments in any grouping
gives the same table as one pass over everything, a late delivery of an older
rating never overwrites a newer one, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.catalog import release_year
from reelrank.operators.ratings import quarantine, valid_ratings
from reelrank.session import in_parts
from reelrank.sources import ratings_log

MISSING_AGE = "missing age"


def load_members(members: DataFrame, out: str) -> DataFrame:
    """Distinct member rows with an age to ``<out>/members``; null ages quarantined.

    Values are kept exactly as stored (no range check on age, no trimming).
    """
    distinct = members.distinct()
    distinct.where(F.col("age").isNull()).withColumn("reason", F.lit(MISSING_AGE)).write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    distinct.where(F.col("age").isNotNull()).select(
        "user_id", "age", "gender", "occupation", "zip"
    ).write.mode("overwrite").parquet(f"{out}/members")
    return members.sparkSession.read.parquet(f"{out}/members")


def load_films(films: DataFrame, out: str) -> DataFrame:
    """The catalogue with ``release_year`` derived from the release date."""
    films.withColumn("release_year", release_year("release_date")).write.mode("overwrite").parquet(
        f"{out}/films"
    )
    return films.sparkSession.read.parquet(f"{out}/films")


def merge_ratings(deliveries: DataFrame, members: DataFrame, films: DataFrame, table: str) -> DataFrame:
    """Merge a batch of rating deliveries into the current-ratings table at ``table``.

    The batch's valid deliveries, reduced to the latest per pair, become the
    next log batch of the table (see ``reelrank.sources.ratings_log``), so a
    merge costs what the batch holds; invalid deliveries go to
    ``<table>/_quarantine/batch=<id>`` with a reason.  A run that stops before
    its batch is committed is redone under the same id.  Deliveries that the table or its
    quarantine already holds add no rows, so running a load again changes nothing.  Returns the current
    ratings with ``rated_at``.
    """
    spark = deliveries.sparkSession
    batch_id = ratings_log.next_batch_id(spark, table)
    n = deliveries.count()
    deliveries = in_parts(deliveries, n, "user_id")
    rejected = quarantine(deliveries, members, films)
    valid = valid_ratings(deliveries, members, films)
    if batch_id:
        pair, newness = ["user_id", "item_id"], F.struct("ts", "received_at")
        stored = ratings_log.read_current(spark, table).select(*pair, newness.alias("_stored"))
        valid = valid.join(stored, pair, "left").where(F.col("_stored").isNull() | (newness > F.col("_stored")))
        known = spark.read.parquet(*[f"{table}/_quarantine/batch={b}" for b in range(batch_id)]).select("user_id", "item_id", "ts").distinct()
        rejected = rejected.join(known, ["user_id", "item_id", "ts"], "left_anti")
    rejected.write.mode("overwrite").parquet(f"{table}/_quarantine/batch={batch_id}")
    ratings_log.write_batch(valid, table, batch_id, n)
    return current_table(spark, table)


def current_table(spark, table: str) -> DataFrame:
    """The current ratings of ``table`` with ``rated_at`` (``ts`` as a UTC timestamp)."""
    return ratings_log.read_current(spark, table).select(
        "user_id", "item_id", "rating", "ts", F.timestamp_seconds("ts").alias("rated_at"), "received_at"
    )
