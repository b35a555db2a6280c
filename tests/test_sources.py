"""Delimited text round trips: write a table in its export format, read it back."""

import tempfile

from pyspark.sql import functions as F

from reelrank.operators.features import page_examples
from reelrank.sources import delimited
from reelrank.sources.exports import column_report, short_value
from reelrank.sources.tables import read_film_ratings, read_films, read_members, read_page_lines
from tests.compare import data_dir, rows_of_spark


def _blank_to_null(df):
    """Text exports cannot tell an empty field from a missing one; both read back as null."""
    return df.select(
        *[
            F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def test_users_round_trip(spark):
    members = read_members(spark, data_dir("odd"))
    path = tempfile.mkdtemp(prefix="run-") + "/users"
    delimited.write_users(members, path)
    assert rows_of_spark(delimited.read_users(spark, path)) == rows_of_spark(_blank_to_null(members))


def test_items_round_trip(spark):
    films = read_films(spark, data_dir("odd"))
    path = tempfile.mkdtemp(prefix="run-") + "/items"
    delimited.write_items(films, path)
    assert rows_of_spark(delimited.read_items(spark, path)) == rows_of_spark(_blank_to_null(films))


def test_ratings_round_trip(spark):
    ratings = read_film_ratings(spark, data_dir("odd")).select("user_id", "item_id", "rating", "ts")
    path = tempfile.mkdtemp(prefix="run-") + "/ratings"
    delimited.write_ratings(ratings, path)
    back = delimited.read_ratings(spark, path)
    assert rows_of_spark(back.drop("rated_at")) == rows_of_spark(ratings)
    assert back.where(F.col("rated_at") != F.timestamp_seconds("ts")).count() == 0


def test_page_file_round_trip_keeps_line_order(spark):
    lines = read_page_lines(spark, data_dir("odd"))
    path = tempfile.mkdtemp(prefix="run-") + "/pages"
    delimited.write_page_file(lines, path)
    back = delimited.read_page_file(spark, path)
    assert rows_of_spark(back) == rows_of_spark(lines)


def test_labeled_page_file_parses_like_the_table(spark):
    lines = read_page_lines(spark, data_dir("odd"))
    path = tempfile.mkdtemp(prefix="run-") + "/pages"
    delimited.write_page_file(lines, path)
    assert rows_of_spark(delimited.read_labeled_pages(spark, path)) == rows_of_spark(page_examples(lines))


def test_columns_are_counted_by_short_values(spark):
    rows = [(n, f"{n} " * 50, n / 7) for n in (0, 1, 16, 255, 256, -1, -(2**63), 2**63 - 1)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "n long, text string, x double").withColumn("at", F.timestamp_micros(F.col("n") % 4096))
    short = table.select(*[short_value(c, kind).alias(c) for c, kind in table.dtypes])
    longest = short.agg(*[F.max(F.octet_length(c)).alias(c) for c in short.columns]).first()
    assert max(longest[c] for c in ("n", "at")) == 8 and longest["text"] == longest["x"] == 16
    found = {r.column_name: (r.n_rows, r.n_nulls, r.n_distinct) for r in column_report({"t": table}).collect()}
    assert found == {"n": (9, 1, 8), "text": (9, 1, 8), "x": (9, 1, 8), "at": (9, 1, 7)}
