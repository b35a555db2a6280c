"""Profiles of the member, film and rating tables, and simple per-member views.

Statistics are aggregates with Spark's partial aggregation before the
shuffle.  Exact distinct counts of different columns are separate distinct
aggregations (a columnar scan reads only that column), and one-row results
are combined with a one-row by one-row cross join, which never multiplies data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.catalog import release_year, title_terms
from reelrank.operators.indexing import with_position

AS_OF_YEAR = 1998


def _distinct_values(df: DataFrame, column: str, count_name: str, list_name: str | None) -> DataFrame:
    """One row: the number of distinct non-null values (and optionally the sorted values)."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if list_name:
        aggs.append(F.sort_array(F.collect_list(column)).alias(list_name))
    return distinct.agg(*aggs)


def member_profile(members: DataFrame) -> DataFrame:
    """Member count, distinct genders and occupations, occupation and zip counts.

    Values are compared exactly as stored, so case and white space variants
    are separate values and the empty zip is a value.  Each column gets its
    own distinct aggregation (reading only that column) instead of one
    aggregate with several distinct counts, which Spark would plan by
    copying every row once per distinct column.
    """
    return (
        _distinct_values(members, "user_id", "n_users", None)
        .crossJoin(_distinct_values(members, "gender", "n_genders", "genders"))
        .crossJoin(_distinct_values(members, "occupation", "n_occupations", "occupations"))
        .crossJoin(_distinct_values(members, "zip", "n_zips", None))
        .select("n_users", "n_genders", "genders", "n_occupations", "occupations", "n_zips")
    )


def table_counts(members: DataFrame, films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Row counts of the three main tables."""
    return (
        members.agg(F.count(F.lit(1)).alias("n_members"))
        .crossJoin(films.agg(F.count(F.lit(1)).alias("n_films")))
        .crossJoin(ratings.agg(F.count(F.lit(1)).alias("n_ratings")))
    )


def with_release_year(films: DataFrame) -> DataFrame:
    return films.withColumn("release_year", release_year("release_date"))


def known_years(films: DataFrame) -> DataFrame:
    """Films whose release year can be read: item_id, release_year."""
    return (
        films.select("item_id", release_year("release_date").alias("release_year"))
        .where(F.col("release_year").isNotNull())
    )


def mean_release_year(films: DataFrame) -> DataFrame:
    """One row: the unrounded mean of the known release years."""
    return films.agg(F.avg(release_year("release_date")).alias("mean_release_year"))


def impute_year(films: DataFrame) -> DataFrame:
    """Every film's year as a double; missing years take the mean known year."""
    mean = mean_release_year(films)
    return (
        films.select("item_id", release_year("release_date").cast("double").alias("_year"))
        .crossJoin(F.broadcast(mean))
        .select("item_id", F.coalesce("_year", "mean_release_year").alias("year"))
    )


def item_age_distribution(films: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Films per age (as_of minus imputed year), ascending, with a 1-based rank."""
    ages = impute_year(films).select((F.lit(float(as_of)) - F.col("year")).alias("age"))
    counts = ages.groupBy("age").agg(F.count(F.lit(1)).alias("n_films"))
    ranked = with_position(counts, [F.col("age").asc_nulls_last()], "_pos")
    return ranked.select("age", "n_films", (F.col("_pos") + 1).cast("int").alias("rank"))


def film_profile(films: DataFrame) -> DataFrame:
    """Film count, known-year count and mean, and title-term vocabulary size."""
    years = films.agg(
        F.count(F.lit(1)).alias("n_films"),
        F.count(release_year("release_date")).alias("n_known_years"),
        F.avg(release_year("release_date")).alias("mean_release_year"),
    )
    terms = films.select(F.explode(title_terms("title")).alias("term")).agg(
        F.count_distinct("term").alias("n_terms")
    )
    return years.crossJoin(terms)


def rating_profile(current: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Count, max, min and mean of current ratings, and ratings per member and film.

    The divisors are the member and film counts, so members without ratings
    lower the per-member ratio.
    """
    stats = current.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.avg("rating").alias("mean_rating"),
    )
    n_users = members.agg(F.count_distinct("user_id").alias("_n_users"))
    n_items = films.agg(F.count_distinct("item_id").alias("_n_items"))
    return stats.crossJoin(n_users).crossJoin(n_items).select(
        "n_ratings",
        "max_rating",
        "min_rating",
        "mean_rating",
        F.try_divide(F.col("n_ratings").cast("double"), F.col("_n_users").cast("double")).alias(
            "ratings_per_user"
        ),
        F.try_divide(F.col("n_ratings").cast("double"), F.col("_n_items").cast("double")).alias(
            "ratings_per_item"
        ),
    )


def age_distribution(members: DataFrame) -> DataFrame:
    """Members per age (null ages form one row), ranked by ascending age, null last."""
    counts = members.groupBy("age").agg(F.count_distinct("user_id").alias("n_users"))
    ranked = with_position(counts, [F.col("age").asc_nulls_last()], "_pos")
    return ranked.select("age", "n_users", (F.col("_pos") + 1).cast("int").alias("rank"))


def occupation_distribution(members: DataFrame) -> DataFrame:
    """Members per occupation as stored, least common first, ties by value, null last."""
    counts = members.groupBy("occupation").agg(F.count_distinct("user_id").alias("n_users"))
    ranked = with_position(
        counts, [F.col("n_users").asc(), F.col("occupation").asc_nulls_last()], "_pos"
    )
    return ranked.select(
        "occupation", "n_users", (F.col("_pos") + 1).cast("int").alias("rank")
    )


def user_rating_lists(current: DataFrame) -> DataFrame:
    """Each member's current rating values, ascending, one per film rated."""
    return current.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.col("rating").cast("double"))).alias("ratings")
    )


def user_rating_counts(current: DataFrame) -> DataFrame:
    """Current ratings per member, ascending by member id."""
    return (
        current.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .orderBy("user_id")
    )


def user_item_sets(current: DataFrame) -> DataFrame:
    """The distinct films each member rated, ascending: ranking ground truth."""
    return (
        current.groupBy("user_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def attach_titles(df: DataFrame, films: DataFrame) -> DataFrame:
    """Left-join film titles by item_id; unknown films get a null title."""
    return df.join(films.select("item_id", "title"), "item_id", "left")


def user_history(current: DataFrame, films: DataFrame, user_id: int) -> DataFrame:
    """One member's current ratings, best first (ties by film id), with titles."""
    mine = current.where(F.col("user_id") == F.lit(user_id))
    ranked = with_position(mine, [F.col("rating").desc(), F.col("item_id").asc()], "_pos")
    return attach_titles(ranked, films).select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        "item_id",
        "title",
        "rating",
        "ts",
    )
