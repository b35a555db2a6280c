"""Labelled pages: parsing, quarantine and feature encoding.

Feature vectors are ``array<double>`` columns.  Column statistics come from
``posexplode`` + ``groupBy(idx)``: each task pre-aggregates its rows into one
row per vector position before the shuffle, so the shuffle carries
``partitions x dimensions`` rows whatever the number of pages.  The fitted
statistics are a one-row table of dimension-length arrays, which is broadcast
(its size is bounded by the feature count, not the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import pages as P
from reelrank.operators.indexing import with_position


def parse_lines(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """line_id, the cleaned fields and a rejection reason (null when accepted)."""
    fields = P.page_fields("line")
    return lines.select("line_id", "line", fields.alias("fields")).withColumn(
        "reason", P.rejection_reason(F.col("fields"), labelled)
    )


def page_examples(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """Accepted lines as line_id, url, category, features (22 doubles), label."""
    parsed = parse_lines(lines, labelled).where(F.col("reason").isNull())
    f = F.col("fields")
    return parsed.select(
        "line_id",
        P.url(f).alias("url"),
        P.category(f).alias("category"),
        P.measures(f).alias("features"),
        P.label(f).alias("label"),
    )


def page_quarantine(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """Rejected lines (the header among them) with line_id, line and reason."""
    return parse_lines(lines, labelled).where(F.col("reason").isNotNull()).select(
        "line_id", "line", "reason"
    )


def value_dictionary(values: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` indexed 0.. in ascending code-point order."""
    distinct = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return with_position(distinct, ["value"], "idx").select(
        "value", F.col("idx").cast("int").alias("idx")
    )


def category_index(examples: DataFrame, members: DataFrame) -> DataFrame:
    """Dictionaries of page categories and member occupations, one per source."""
    pages = value_dictionary(examples, "category").withColumn("source", F.lit("page_category"))
    occupations = value_dictionary(members, "occupation").withColumn("source", F.lit("occupation"))
    return pages.unionByName(occupations).select("source", "value", "idx")


def one_hot(examples: DataFrame, dictionary: DataFrame, column: str = "category") -> DataFrame:
    """Add ``one_hot``: K doubles, 1.0 at the value's index (all zero when unseen).

    ``dictionary`` has columns value, idx; K is its size.  The size travels as
    a one-row broadcast table, so no count reaches the driver; the dictionary itself
    is broadcast only where Spark finds it small enough.
    """
    size = dictionary.agg(F.count(F.lit(1)).cast("int").alias("_k"))
    indexed = examples.join(
        dictionary.select(F.col("value").alias(column), F.col("idx").alias("_idx")), column, "left"
    ).crossJoin(F.broadcast(size))
    encoded = F.when(
        F.col("_k") > 0,
        F.transform(
            F.sequence(F.lit(0), F.col("_k") - 1),
            lambda i: F.when(i == F.col("_idx"), F.lit(1.0)).otherwise(F.lit(0.0)),
        ),
    ).otherwise(F.array().cast("array<double>"))
    return indexed.withColumn("one_hot", encoded).drop("_idx", "_k")


def assemble(examples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """features := one-hot category block followed by the 22 measures."""
    encoded = one_hot(examples, dictionary)
    return encoded.withColumn("features", F.concat("one_hot", "features")).drop("one_hot")


def column_stats(df: DataFrame, vector: str = "features") -> DataFrame:
    """Per-position summary: idx, n, mean, variance, min, max, non-zeros, L1, L2."""
    cells = df.select(F.posexplode(vector).alias("idx", "x"))
    return cells.groupBy("idx").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.when(F.count("x") > 1, F.var_samp("x")).alias("variance"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.count_if(F.col("x") != 0).alias("num_nonzeros"),
        F.sum(F.abs("x")).alias("norm_l1"),
        F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm_l2"),
    ).select(
        F.col("idx").cast("int").alias("idx"),
        "n",
        "mean",
        "variance",
        "min_value",
        "max_value",
        "num_nonzeros",
        "norm_l1",
        "norm_l2",
    )


def fit_scaler(df: DataFrame, vector: str = "features", stats: DataFrame | None = None) -> DataFrame:
    """One row: arrays ``mean`` and ``std`` (sample deviation, 0 when undefined).

    ``stats`` may pass an already computed ``column_stats`` table so the
    summary that is reported is also the one that scales.
    """
    stats = stats if stats is not None else column_stats(df, vector)
    moments = stats.select("idx", "mean", F.coalesce(F.sqrt("variance"), F.lit(0.0)).alias("std"))
    packed = moments.agg(F.sort_array(F.collect_list(F.struct("idx", "mean", "std"))).alias("_s"))
    return packed.select(
        F.transform("_s", lambda s: s["mean"]).alias("mean"),
        F.transform("_s", lambda s: s["std"]).alias("std"),
    )


def apply_scaler(df: DataFrame, scaler: DataFrame, vector: str = "features") -> DataFrame:
    """(x - mean) / std per position; 0.0 where std is 0."""
    joined = df.crossJoin(F.broadcast(scaler.select(F.col("mean").alias("_m"), F.col("std").alias("_s"))))
    scaled = F.transform(
        F.col(vector),
        lambda x, i: F.when(
            F.element_at("_s", i + 1) == 0, F.lit(0.0)
        ).otherwise((x - F.element_at("_m", i + 1)) / F.element_at("_s", i + 1)),
    )
    return joined.withColumn(vector, scaled).drop("_m", "_s")


def standardize(df: DataFrame, vector: str = "features") -> DataFrame:
    return apply_scaler(df, fit_scaler(df, vector), vector)


def clip_negative(df: DataFrame, vector: str = "features") -> DataFrame:
    """Replace every negative value by 0.0, as multinomial naive Bayes requires."""
    return df.withColumn(vector, F.transform(vector, lambda x: F.greatest(x, F.lit(0.0))))
