"""Ingest jobs: typed members, films and current ratings, and a delivery-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.ratings import delivery_reasons
from reelrank.session import fresh_path
from reelrank.sources import loaders
from reelrank.sources.tables import read_film_ratings, read_films, read_members


def load_members(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed members table keyed by user; rows without an age quarantined."""
    return loaders.load_members(read_members(spark, data_dir), out_path or fresh_path(spark, "members"))


def load_films(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed films table with the release year read from the release date."""
    return loaders.load_films(read_films(spark, data_dir), out_path or fresh_path(spark, "films"))


def load_film_ratings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Validate deliveries, quarantine invalid ones and merge the current-ratings table."""
    return loaders.merge_ratings(
        read_film_ratings(spark, data_dir),
        read_members(spark, data_dir),
        read_films(spark, data_dir),
        table_path or fresh_path(spark, "current_ratings"),
    )


def rating_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per data-quality reason over every rating delivery."""
    return delivery_reasons(
        read_film_ratings(spark, data_dir), read_members(spark, data_dir), read_films(spark, data_dir)
    )
