"""Languages of texts unlike those learned from.  All texts are made up."""

import random
import tracemalloc

from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import language_id
from tests.llm.rows import SCHEMA, words


def table(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 30), "en") for i in range(30)] + [(i, " ".join(rng.choices(["zza", "zzo", "zzu"], k=30)), "xx") for i in range(30, 40)]
    return spark.createDataFrame([(i, t, g, "web", len(t)) for i, t, g in rows], SCHEMA)


def test_letters_never_seen_have_a_learned_language(spark):
    odd = spark.createDataFrame([(1, "კარგი"), (2, "12 34"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.predict(odd, language_id.fit(table(spark))).collect()}
    assert found[1].lang_pred in ("en", "xx") and 0 < found[1].score < 1
    assert [found[i].lang_pred for i in (2, 3)] == [language_id.UNKNOWN] * 2


def test_stage_keeps_columns_that_look_like_its_own(spark):
    docs = table(spark).withColumns({"_language": F.lit("mine"), "_Confidence": F.lit(2)})
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["_language"], r["_Confidence"]) for r in kept.collect()} == {("mine", 2)} and kept.count() == 40


def test_training_rows_stay_out_of_python_objects(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    docs = spark.createDataFrame([(i, "".join(rng.choices(letters, k=6000)), "en") for i in range(200)], "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        assert language_id.fit(docs, epochs=1).languages == ["en"]
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
