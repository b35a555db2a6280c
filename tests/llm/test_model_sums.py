"""A text's score is one sum, wherever its parts come from.  All texts are made up."""

import random

from pyspark.sql import functions as F

from reelrank.llm import language_model
from tests.llm.rows import documents, words


def test_scores_do_not_depend_on_how_rows_are_dealt(spark):
    rng = random.Random(9)
    docs = documents(spark, [(i, words(rng, 300)) for i in range(60)]).withColumn("held_out", F.col("doc_id") % 10 == 0)
    one, many = ({r.doc_id: r.score for r in language_model.score_texts(docs.repartition(n, "doc_id")).collect()} for n in (1, 7))
    assert one == many and len(one) == 60 and max(one.values()) < 0
