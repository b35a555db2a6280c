"""Profiling jobs over members and ratings, and simple per-member views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import profile
from reelrank.plans.common import current_ratings_of
from reelrank.sources.tables import read_film_ratings, read_films, read_members

DEFAULT_USER = 789


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members, which genders and occupations, how many zips."""
    return profile.member_profile(read_members(spark, data_dir))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes and mean of current ratings; ratings per member and film."""
    return profile.rating_profile(
        current_ratings_of(spark, data_dir),
        read_members(spark, data_dir),
        read_films(spark, data_dir),
    )


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per age, ascending by age."""
    return profile.age_distribution(read_members(spark, data_dir))


def occupation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per occupation, least common first."""
    return profile.occupation_distribution(read_members(spark, data_dir))


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's current rating values."""
    return profile.user_rating_lists(current_ratings_of(spark, data_dir))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings per member, ascending by member id."""
    return profile.user_rating_counts(current_ratings_of(spark, data_dir))


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of films each member rated: ground truth for ranking metrics."""
    return profile.user_item_sets(current_ratings_of(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """One member's current ratings, best first, with titles."""
    return profile.user_history(
        current_ratings_of(spark, data_dir), read_films(spark, data_dir), user_id
    )


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating delivery labelled with its film title (null when unknown)."""
    deliveries = read_film_ratings(spark, data_dir).select(
        "user_id", "item_id", "rating", "ts"
    )
    return profile.attach_titles(deliveries, read_films(spark, data_dir)).select(
        "user_id", "item_id", "rating", "ts", "title"
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the members, films and rating-delivery tables."""
    return profile.table_counts(
        read_members(spark, data_dir), read_films(spark, data_dir), read_film_ratings(spark, data_dir)
    )
