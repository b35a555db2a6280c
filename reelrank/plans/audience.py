"""Jobs for the service's pages and reports on what members watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import audience
from reelrank.plans.common import current_ratings_of
from reelrank.sources.tables import read_film_ratings, read_films, read_members, read_table

TOP_N = 10


def user_history_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's ten best-rated films, for their profile page."""
    return audience.best_rated(current_ratings_of(spark, data_dir), read_films(spark, data_dir), TOP_N)


def weekly_film_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated films of every week, as a front page for visitors without a history."""
    return audience.weekly_chart(read_film_ratings(spark, data_dir), read_members(spark, data_dir), read_films(spark, data_dir), TOP_N)


def taste_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genres each occupation watches, and how highly it rates them."""
    return audience.taste_by_occupation(
        current_ratings_of(spark, data_dir),
        read_members(spark, data_dir),
        read_films(spark, data_dir),
        read_table(spark, data_dir, "genres"),
        read_table(spark, data_dir, "occupations"),
    )
