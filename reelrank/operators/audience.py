"""What members watch: best-rated films per member, weekly charts, genres by occupation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators.indexing import with_position
from reelrank.operators.profile import attach_titles
from reelrank.operators.ratings import valid_ratings
from reelrank.session import in_parts

DAY = 86_400


def best_rated(current: DataFrame, films: DataFrame, n: int) -> DataFrame:
    """Each member's ``n`` highest current ratings, ties by film id, with titles."""
    order = Window.partitionBy("user_id").orderBy(F.desc("rating"), "item_id")
    top = current.select("user_id", "item_id", "rating").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return attach_titles(top, films).select("user_id", "rank", "item_id", "title", "rating")


def week_start(ts: str) -> Column:
    """The Monday (UTC) of a Unix time in seconds, whatever the session's time zone."""
    day = F.floor(F.col(ts) / DAY)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_chart(ratings: DataFrame, members: DataFrame, films: DataFrame, n: int) -> DataFrame:
    """The ``n`` most-rated films of each week and their place in the week before.

    Repeated deliveries count once; a re-rating counts again.  Weeks are ranked together by
    range partitioning, so a week's whole catalogue never has to fit in one task.
    """
    valid = valid_ratings(in_parts(ratings, ratings.count(), "user_id"), members, films)
    events = in_parts(valid.select("user_id", "item_id", "ts"), ratings.count(), "user_id", "item_id").distinct()
    counts = events.groupBy(week_start("ts").alias("week_start"), "item_id").agg(F.count("*").alias("n_ratings"))
    placed = with_position(counts, ["week_start", F.desc("n_ratings"), "item_id"], "place")
    first = placed.groupBy("week_start").agg(F.min("place").alias("first"))
    ranked = placed.join(first, "week_start").withColumn("rank", (F.col("place") - F.col("first") + 1).cast("int"))
    before = ranked.select(F.date_add("week_start", 7).alias("week_start"), "item_id", F.col("rank").alias("previous_rank"))
    chart = ranked.where(F.col("rank") <= n).join(before, ["week_start", "item_id"], "left")
    return attach_titles(chart, films).select("week_start", "rank", "item_id", "title", "n_ratings", "previous_rank")


def join_films(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Join by film, however many of the ratings one film holds.

    Ratings are joined in parts of bounded size.  The rows of films with more ratings than a
    part should have are broadcast; there are fewer such films than parts.
    """
    ratings = ratings.cache()
    rows = ratings.count() + films.count()
    busy = ratings.groupBy("item_id").count().where(F.col("count") > session.PART_ROWS).select("item_id").cache()
    often = ratings.join(F.broadcast(busy), "item_id", "left_semi")
    rest = ratings.join(F.broadcast(busy), "item_id", "left_anti")
    told = films.join(F.broadcast(busy), "item_id", "left_semi")
    return often.join(F.broadcast(told), "item_id").unionByName(
        in_parts(rest, rows, "item_id").join(in_parts(films, rows, "item_id").hint("merge"), "item_id")
    )


def taste_by_occupation(current: DataFrame, members: DataFrame, films: DataFrame, genres: DataFrame, occupations: DataFrame) -> DataFrame:
    """Members, ratings and mean rating of each genre by occupation.

    An occupation counts in lower case without outer spaces; one that ``occupations`` lacks
    is null, and so is a missing one.  Ratings are summed per member and genre first, which
    leaves no distinct count to do.
    """
    known = occupations.select("occupation").distinct().withColumn("known", F.lit(True))
    flags = films.select("item_id", F.posexplode("genre_flags").alias("genre_id", "flag")).where("flag = 1")
    film_genres = flags.join(genres, "genre_id").select("item_id", "genre")
    rated = join_films(current.select("user_id", "item_id", "rating"), film_genres)
    rows = rated.count() + members.count()
    jobs = (
        in_parts(members.select("user_id", "occupation"), rows, "user_id")
        .dropDuplicates(["user_id"])
        .select("user_id", F.lower(F.trim("occupation")).alias("occupation"))
        .join(known, "occupation", "left")
        .select("user_id", F.when(F.col("known"), F.col("occupation")).alias("occupation"))
    )
    per_member = in_parts(rated, rows, "user_id").groupBy("user_id", "genre").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    return (
        per_member.join(jobs.hint("merge"), "user_id")
        .groupBy("occupation", "genre")
        .agg(F.count("*").alias("n_members"), F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    )
