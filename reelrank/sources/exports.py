"""Import the service's text exports as the typed table folder that the jobs read.

Exports have one row per line and no header or quotes; empty fields are null.  Their
formats are those of ``reelrank.sources.delimited``, whose readers stop at a bad line;
here bad lines go to a quarantine table and the rest is imported.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.sources.delimited import ITEM_TEXT, N_GENRES, RATING_TEXT, read_page_file
from reelrank.sources.tables import GENRES, MEMBERS, OCCUPATIONS, SCHEMAS, read_table, table_path

FORMATS = {
    "members": ("|", MEMBERS),
    "films": ("|", ITEM_TEXT),
    "film_ratings": ("\t", RATING_TEXT),
    "genres": ("|", GENRES),
    "occupations": (None, OCCUPATIONS),
}


def parse_fields(lines: DataFrame, sep: str | None, schema: T.StructType) -> DataFrame:
    """``line``, the typed fields, and why the line can't be read (null if it can)."""
    fields = F.split("value", re.escape(sep), -1) if sep else F.array("value")
    texts = {f.name: F.nullif(F.get("_fields", F.lit(i)), F.lit("")) for i, f in enumerate(schema)}
    values = {f.name: texts[f.name].try_cast(f.dataType) for f in schema}
    unreadable = reduce(lambda a, b: a | b, [texts[n].isNotNull() & values[n].isNull() for n in texts])
    reason = F.when(F.size("_fields") != len(schema), "wrong field count").when(unreadable, "unreadable number")
    return lines.withColumn("_fields", fields).select(F.col("value").alias("line"), *[v.alias(n) for n, v in values.items()], reason.alias("reason"))


def _with_table_columns(parsed: DataFrame, name: str) -> DataFrame:
    """The table's own columns: flags as one array, and ratings received when they were given."""
    if name == "films":
        parsed = parsed.withColumn("genre_flags", F.array(*[f"g{i}" for i in range(N_GENRES)]))
    if name == "film_ratings":
        parsed = parsed.withColumn("received_at", F.timestamp_seconds("ts"))
    return parsed.select(*SCHEMAS[name].names)


def short_value(column: str, kind: str) -> Column:
    """At most 16 bytes that tell a column's values apart."""
    if kind in ("int", "bigint", "timestamp"):
        return F.unhex(F.hex(F.unix_micros(column) if kind == "timestamp" else F.col(column).cast("long")))
    return F.unhex(F.md5(F.col(column).cast("string")))


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct values of every column.

    Values are counted in one pass over each table: whole numbers by up to 8 bytes, and all others by
    the 16 bytes of their digests, so long texts aren't shuffled.  Timestamps are told apart by their
    microseconds, since two can read alike when clocks go back.
    """
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    found = []
    for name, df in tables.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), short_value(c, kind).alias("value")) for c, kind in df.dtypes])
        values = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        found.append(
            values.groupBy("column_name").agg(
                F.lit(name).alias("table_name"),
                F.sum("n").alias("n_rows"),
                F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_nulls"),
                F.count("value").alias("n_distinct"),
            )
        )
    counts = reduce(DataFrame.unionByName, found)
    return names.join(counts, ["table_name", "column_name"], "left").na.fill(0)


def import_exports(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Turn the exports, one file or folder for each table, into the table folder ``out``.

    Lines with a wrong field count or an unreadable number go to ``<out>/quarantine`` with
    the reason.  A rerun replaces the tables.  Returns what each column received.
    """
    for name, (sep, schema) in FORMATS.items():
        lines = spark.read.option("lineSep", "\n").text(f"{exports}/{name}")
        parsed = parse_fields(lines, sep, schema)
        parsed.where("reason is not null").select("line", "reason").write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        _with_table_columns(parsed.where("reason is null"), name).write.mode("overwrite").parquet(table_path(out, name))
    read_page_file(spark, f"{exports}/page_lines").write.mode("overwrite").parquet(table_path(out, "page_lines"))
    return column_report({name: read_table(spark, out, name) for name in SCHEMAS})
