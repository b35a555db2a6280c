"""Prepare a ``documents`` table for training a language model.

Five stages, each over all rows that the one before it kept: drop texts without a known
language, keep one document of each near-duplicate group, drop documents that hold
benchmark items, replace personal data, and encode the texts into pieces.

The stages handle null and empty texts as their operators define: such texts have no
language and so go in the first stage.  Rows that share a doc_id are copies, of which
the second stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontaminate, language_id, near_duplicates, pieces, private_data
from reelrank.session import fresh_path


def _unused(name: str, docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have, in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised, and write it into ``lang``."""
    language, confidence = _unused("_language", docs), _unused("_confidence", docs)
    found = language_id.predict(docs, language_id.fit(docs), docs.columns, language, confidence)
    kept = found.where(F.col(language) != language_id.UNKNOWN)
    return kept.withColumn("lang", F.col(language)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group."""
    kept = near_duplicates.near_duplicate_groups(docs).where("doc_id = component_id")
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.find_benchmark_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in all texts and bring ``n_chars`` up to date."""
    replaced = private_data.replace_private_data(docs, private_data.KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all texts; the result has ``pieces`` in place of ``text``, and the number of them."""
    return pieces.encode(docs).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("private_data", with_surrogates),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
