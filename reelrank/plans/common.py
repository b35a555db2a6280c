"""Shared inputs of the jobs: typed tables and the current-ratings view."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.ratings import current_ratings
from reelrank.sources.tables import read_film_ratings, read_films, read_members

SQL_DIRS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def load_sql(name: str) -> str:
    """DuckDB SQL kept beside a job to state what it returns (used by tests)."""
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def current_ratings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings of a table folder (see ``operators.ratings``)."""
    return current_ratings(
        read_film_ratings(spark, data_dir),
        read_members(spark, data_dir),
        read_films(spark, data_dir),
    )
