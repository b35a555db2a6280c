"""Typed readers for the rating service's Parquet tables.

Every reader declares its schema instead of inferring it, so a column that
drifts in type fails at the scan rather than deep inside a job, and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEMBERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

FILMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("genre_flags", T.ArrayType(T.ByteType())),
    ]
)

FILM_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PAGE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("genre_id", T.IntegerType()),
    ]
)

OCCUPATIONS = T.StructType([T.StructField("occupation", T.StringType())])

SCHEMAS = {
    "members": MEMBERS,
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "page_lines": PAGE_LINES,
    "genres": GENRES,
    "occupations": OCCUPATIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def read_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def read_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_lines")
