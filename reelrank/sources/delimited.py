"""Headerless delimited text in the rating service's original export formats.

* users:   ``user_id|age|gender|occupation|zip``
* items:   ``item_id|title|release_date|video_release_date|url|f0|...|f18`` (19 genre flags)
* ratings: ``user_id<TAB>item_id<TAB>rating<TAB>ts`` (ts in Unix seconds)
* labelled pages: one raw tab-separated line per page (see ``reelrank.functions.pages``)

Fields are not quoted in these formats, so quoting is switched off and a ``"``
is an ordinary character, and white space around values is kept as stored.
An empty field reads as null.  Every reader declares
its schema; ``FAILFAST`` makes a non-numeric id or rating stop the read instead
of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.features import page_examples
from reelrank.operators.indexing import with_position
from reelrank.sources.tables import MEMBERS

N_GENRES = 19

ITEM_TEXT = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
    + [T.StructField(f"g{i}", T.ByteType()) for i in range(N_GENRES)]
)

RATING_TEXT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)


def _csv(spark: SparkSession, path: str, schema: T.StructType, sep: str, encoding: str = "UTF-8") -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _write_csv(df: DataFrame, path: str, sep: str) -> None:
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-delimited members; zip stays text (leading zeros and letters kept)."""
    return _csv(spark, path, MEMBERS, "|")


def write_users(df: DataFrame, path: str) -> None:
    _write_csv(df.select("user_id", "age", "gender", "occupation", "zip"), path, "|")


def read_items(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Pipe-delimited catalogue; the 19 flag columns become ``genre_flags``."""
    raw = _csv(spark, path, ITEM_TEXT, "|", encoding)
    return raw.select(
        "item_id",
        "title",
        "release_date",
        "video_release_date",
        "url",
        F.array(*[F.col(f"g{i}") for i in range(N_GENRES)]).alias("genre_flags"),
    )


def write_items(df: DataFrame, path: str) -> None:
    flags = [F.element_at("genre_flags", i + 1).alias(f"g{i}") for i in range(N_GENRES)]
    _write_csv(df.select("item_id", "title", "release_date", "video_release_date", "url", *flags), path, "|")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Tab-delimited ratings with ``rated_at`` derived from the Unix seconds."""
    return _csv(spark, path, RATING_TEXT, "\t").withColumn("rated_at", F.timestamp_seconds("ts"))


def write_ratings(df: DataFrame, path: str) -> None:
    _write_csv(df.select("user_id", "item_id", "rating", "ts"), path, "\t")


def read_page_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw page lines as (line_id, line), line_id being the 0-based position in the files.

    Spark packs file splits into tasks by size, not by position, so the order
    is rebuilt from the file name, the split's start offset and the line's
    place inside its split; ``with_position`` turns that order into gap-free
    positions.  Several files are taken in name order.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    return with_position(lines, ["_file", "_block", "_order"], "line_id").select("line_id", "line")


def write_page_file(df: DataFrame, path: str) -> None:
    """Lines in ``line_id`` order as part files whose name order is the line order."""
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (
        df.repartitionByRange(n, "line_id")
        .sortWithinPartitions("line_id")
        .select("line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def read_labeled_pages(spark: SparkSession, path: str) -> DataFrame:
    """The labelled page file parsed into line_id, url, category, features, label.

    Lines that do not parse (the header among them) are left out here; see
    ``reelrank.operators.features.page_quarantine`` for them.
    """
    return page_examples(read_page_file(spark, path))
