"""Ranges of hashed keys: their number follows the text.  All texts are made up."""

import random

from reelrank.llm.exchange import SHARD_BYTES, shard_count
from tests.llm.rows import documents, words


def test_small_tables_get_few_ranges_whatever_the_partitions(spark):
    rng = random.Random(8)
    docs = documents(spark, [(i, words(rng, 50)) for i in range(20)] + [(20, None)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "500")
        assert shard_count(docs) == shard_count(docs.where("text is null")) == 2 * spark.sparkContext.defaultParallelism
        large = docs.sparkSession.range(100).selectExpr("id as doc_id", f"repeat('x', {SHARD_BYTES}) as text")
        assert shard_count(large) == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
