"""Rating deliveries: validation, quarantine reasons and the current-ratings view.

A delivery is valid when its rating is present, within [1, 5] (half stars
allowed), and both its member and its film exist.  The current rating of a
(member, film) pair is its valid delivery with the greatest ``ts`` and then the
greatest ``received_at``: a late delivery of an older rating never replaces a
newer one, and repeated deliveries (identical rows) count once.

The latest-per-pair step is an aggregate (``max`` of a struct ordered by
``ts, received_at``), not a window.  Few deliveries repeat a pair, so combining them
before the shuffle would sort every task's input for nothing: rows are dealt into
parts of bounded size and grouped there.

Members are looked up in the same parts, dealt alike: a broadcast table of all members
would take memory in every task that grows with the service.  Films are never looked up
by dealing ratings by film, since one film can hold a tenth of them; ratings are compared
with the few rated films that the catalogue lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import in_parts

MIN_RATING = 1.0
MAX_RATING = 5.0

REASON_NULL = "null_rating"
REASON_RANGE = "out_of_range"
REASON_USER = "unknown_user"
REASON_FILM = "unknown_film"


def rating_in_range(rating: Column | None = None) -> Column:
    r = F.col("rating") if rating is None else rating
    return r.isNotNull() & (r >= MIN_RATING) & (r <= MAX_RATING)


def missing_films(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Ids of rated films that ``films`` lacks, kept in memory so that Spark knows how few they are."""
    missing = ratings.select("item_id").distinct().join(films.select("item_id"), "item_id", "left_anti").cache()
    missing.count()
    return missing


def in_member_parts(ratings: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ratings and the distinct member ids, dealt by member into the same parts of bounded size."""
    rows = ratings.count() + members.count()
    ids = in_parts(members.select("user_id"), rows, "user_id").distinct()
    return in_parts(ratings, rows, "user_id"), ids.hint("merge")


def with_membership_flags(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``film_known``: whether the member and the film exist."""
    dealt, ids = in_member_parts(ratings, members)
    return _flagged(dealt, ids, missing_films(ratings, films))


def _flagged(dealt: DataFrame, ids: DataFrame, missing: DataFrame) -> DataFrame:
    return (
        dealt.join(ids.withColumn("user_known", F.lit(True)).hint("merge"), "user_id", "left")
        .join(missing.withColumn("film_known", F.lit(False)), "item_id", "left")
        .withColumn("user_known", F.coalesce("user_known", F.lit(False)))
        .withColumn("film_known", F.coalesce("film_known", F.lit(True)))
    )


def rejection_reason() -> Column:
    """First failing check, in order: null rating, out of range, unknown member, unknown film."""
    r = F.col("rating")
    return (
        F.when(r.isNull(), F.lit(REASON_NULL))
        .when((r < MIN_RATING) | (r > MAX_RATING), F.lit(REASON_RANGE))
        .when(~F.col("user_known"), F.lit(REASON_USER))
        .when(~F.col("film_known"), F.lit(REASON_FILM))
    )


def valid_ratings(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Deliveries that pass every check (repeats not yet removed)."""
    in_range = ratings.where(rating_in_range())
    known_users = in_range.join(members.select("user_id"), "user_id", "left_semi")
    return known_users.join(films.select("item_id"), "item_id", "left_semi")


def latest_per_pair(valid: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per (user_id, item_id): the greatest ts, then greatest received_at.

    ``rows``: an upper bound of the rows, where one is known without counting them.
    """
    return _latest(in_parts(valid, valid.count() if rows is None else rows, "user_id", "item_id"))


def _latest(dealt: DataFrame) -> DataFrame:
    latest = dealt.groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "received_at", "rating")).alias("_latest")
    )
    return latest.select(
        "user_id",
        "item_id",
        F.col("_latest.rating").alias("rating"),
        F.col("_latest.ts").alias("ts"),
        F.col("_latest.received_at").alias("received_at"),
    )


def current_ratings(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """The current-ratings view: user_id, item_id, rating, ts, received_at."""
    dealt, ids = in_member_parts(ratings, members)
    # Membership depends only on the pair's ids, so the membership checks run on
    # the already de-duplicated pairs (fewer rows to join).
    latest = _latest(dealt.where(rating_in_range())).join(ids, "user_id", "left_semi")
    latest = latest.join(missing_films(ratings, films), "item_id", "left_anti")
    return latest.select("user_id", "item_id", "rating", "ts", "received_at")


def rating_triples(current: DataFrame) -> DataFrame:
    """(user_id, item_id, rating) for model training; the time columns dropped."""
    return current.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))


def quarantine(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Invalid deliveries with one ``reason`` each."""
    flagged = with_membership_flags(ratings, members, films)
    return (
        flagged.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("user_id", "item_id", "rating", "ts", "received_at", "reason")
    )


def delivery_reasons(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Counts of deliveries per data-quality reason.

    Each delivery gets the first reason that applies: 'repeat' (an identical
    delivery came before it), 'null_rating', 'out_of_range', 'unknown_user',
    'unknown_film', 'superseded' (a newer valid delivery exists for its pair) or
    'current'.  Identical deliveries are grouped by aggregation, so the number
    of repeats is ``copies - 1`` per distinct row and no ordering is needed.
    """
    cols = ["user_id", "item_id", "rating", "ts", "received_at"]
    dealt, ids = in_member_parts(ratings, members)
    distinct_rows = dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    flagged = _flagged(distinct_rows, ids, missing_films(ratings, films)).withColumn("reason", rejection_reason())
    # Distinct rows of one pair differ in ts (rows equal in member, film and ts
    # are copies), so each pair with n valid rows has one current row and
    # n - 1 superseded ones: a per-pair count, no join back.
    per_pair = flagged.where(F.col("reason").isNull()).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    first_copies = (
        flagged.where(F.col("reason").isNotNull())
        .select("reason", F.lit(1).cast("long").alias("n"))
        .unionByName(per_pair.select(F.lit("current").alias("reason"), F.lit(1).cast("long").alias("n")))
        .unionByName(per_pair.select(F.lit("superseded").alias("reason"), (F.col("_n") - 1).alias("n")))
    )
    repeats = distinct_rows.select(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("n"))
    return (
        first_copies.unionByName(repeats)
        .groupBy("reason")
        .agg(F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )
