"""Every operator gives its documented result on odd rows and on an empty table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import decontaminate, fingerprints, language_id, language_model, near_duplicates, pieces, private_data, quality, repeats, token_counts
from tests.llm.rows import SCHEMA, odd_documents


def _fit_and_score(docs):
    statistics = quality.text_statistics(docs).checkpoint()
    return quality.score(statistics, quality.fit(statistics.withColumn("quality", F.col("doc_id") % 2)))


EDITS = "array(named_struct('start', 2L, 'end', 500L, 'text', 'new'), null, named_struct('start', null, 'end', null, 'text', null))"
OPERATORS = {
    "language_model": lambda d, b: language_model.score_texts(d.withColumn("held_out", F.col("doc_id") == 1)),
    "repeats": lambda d, b: repeats.remove_repeats(d),
    "near_duplicates": lambda d, b: near_duplicates.near_duplicate_groups(d),
    "pieces": lambda d, b: pieces.decode(pieces.encode(d)),
    "language_id": lambda d, b: language_id.predict(d, language_id.fit(d)),
    "quality": lambda d, b: _fit_and_score(d),
    "fingerprints": lambda d, b: fingerprints.compare_with_edits(d, 3),
    "source_fingerprints": lambda d, b: fingerprints.group_fingerprints(d, "source"),
    "private_data": lambda d, b: private_data.replace_private_data(d, b"k"),
    "decontaminate": lambda d, b: decontaminate.find_benchmark_items(d, b),
    "token_counts": lambda d, b: token_counts.apply_edits(token_counts.count_tokens(d).withColumn("edits", F.expr(EDITS))),
}
# rows that come out: all 11, those with a doc_id, or what the comment says
ROWS = {"language_model": 10, "repeats": 10, "near_duplicates": 10, "fingerprints": 10, "source_fingerprints": 2}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame([(1, None), (None, "w1 w2 w3 w4."), (2, ""), (3, "w1 w2 w3 w4."), (3, "one")], "item_id long, text string")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, benchmark_items, name):
    rows = OPERATORS[name](odd_documents(spark), benchmark_items).collect()
    if name == "decontaminate":
        assert {(r.doc_id, r.item_id) for r in rows} >= {(6, 3)}
    elif name == "language_model":
        assert len(rows) >= ROWS[name]
    else:
        assert len(rows) == ROWS.get(name, 11)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, benchmark_items, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA), benchmark_items).collect() == []


def test_empty_benchmark(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_items(odd_documents(spark), none).collect() == []


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_stages(spark, tmp_path, rows):
    spark.createDataFrame([(1, "w1 w2 w3 w4.")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd_documents(spark) if rows == "odd" else spark.createDataFrame([], SCHEMA)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "pieces":
            assert docs.columns == columns
    ids = [r.doc_id for r in docs.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == ({1, 6, 7} if rows == "odd" else set())
