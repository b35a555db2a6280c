"""Toxicity scores on held-out made-up texts.  The insults are made-up words, too."""

import random

from pyspark.sql import functions as F

from reelrank.llm import toxicity
from tests.llm.rows import SCHEMA, odd_documents

STEMS = ["glorm", "vexit", "pradd"]
SYLLABLES = ["ta", "re", "mi", "lo", "nu", "ser", "den", "pol"]


def text(rng, toxic):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
    for _ in range(toxic * rng.randint(1, 3)):
        words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(SYLLABLES))
    return " ".join(words)


def test_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 1000"))
    scores = {r.doc_id: r.score for r in toxicity.score(table.drop("toxic"), model).collect()}
    wrong = [i for i, _, toxic in rows[1000:] if (scores[i] >= 0.5) != bool(toxic)]
    assert len(scores) == 1500 and len(wrong) <= 5


def test_counts_are_of_distinct_grams_in_texts(spark):
    table = spark.createDataFrame([("abab ab", 1), ("AB", 1), ("ab", 0), (None, 0)], "text string, toxic int")
    counted = {r.bucket: (r.toxic, r.other) for r in toxicity.gram_counts(table).collect()}
    (own,) = toxicity._grams(["ab"])
    assert len(own) == 6  # with _ for an edge: _a, ab, b_, _ab, ab_, _ab_
    assert all(counted[b] == (2, 1) for b in own)


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, share in (([], 0.5), ([1, 1], 1.0), ([0], 0.0)):
        rows = spark.createDataFrame([("some text", x) for x in labels], "text string, toxic int")
        assert [r.score for r in toxicity.score(docs, toxicity.fit(rows)).collect()] == [share, share]


def test_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark).withColumn("toxic", F.expr("case when doc_id = 2 then 7 when doc_id = 3 then null else cast(doc_id % 2 as int) end"))
    model = toxicity.fit(docs)
    scores = [(r.doc_id, r.score) for r in toxicity.score(docs, model).collect()]
    assert len(scores) == 11 and all(0 <= s <= 1 for _, s in scores)
    by_id = dict(scores)
    assert by_id[3] == by_id[4] == by_id[5] and by_id[1] == by_id[2] == by_id[None]
    assert toxicity.score(spark.createDataFrame([], SCHEMA), model).collect() == []
