"""Ratings are grouped in parts whose size doesn't grow with the table."""

from datetime import datetime

from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators.audience import join_films
from reelrank.operators.ratings import current_ratings, delivery_reasons, latest_per_pair


def _deliveries(spark, n):
    columns = [F.col("id") % 500, F.col("id") % 7, F.lit(3.0), F.col("id"), F.lit(datetime(2025, 1, 1))]
    return spark.range(n).select(*[c.alias(a) for c, a in zip(columns, ["user_id", "item_id", "rating", "ts", "received_at"])])


def test_more_ratings_make_more_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 100)
    latest = latest_per_pair(_deliveries(spark, 5000))
    assert latest.rdd.getNumPartitions() == 50
    assert latest.count() == 3500
    assert latest.agg(F.min("ts")).first()[0] == 1500


def test_every_delivery_has_one_reason(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 100)
    rows = _deliveries(spark, 5000)
    films, members = spark.range(6).withColumnRenamed("id", "item_id"), spark.range(500).withColumnRenamed("id", "user_id")
    found = {r.reason: r.n_rows for r in delivery_reasons(rows.union(rows.where("ts < 10")), members, films).collect()}
    assert found == {"repeat": 10, "unknown_film": 714, "current": 3000, "superseded": 1286}


def test_members_are_looked_up_in_parts_and_not_broadcast(spark):
    films, members = spark.range(6).withColumnRenamed("id", "item_id"), spark.range(400).withColumnRenamed("id", "user_id")
    current = current_ratings(_deliveries(spark, 5000), members, films)
    assert current.count() == 400 * 6
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [user_id" in plan and "BroadcastHashJoin [user_id" not in plan


def test_a_film_with_most_ratings_is_joined_without_gathering_them(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 100)
    rows = spark.range(1000).select(F.col("id").alias("user_id"), F.when(F.col("id") < 900, 7).otherwise(F.col("id") % 5).alias("item_id"))
    films = spark.createDataFrame([(7, "a"), (7, "b"), (1, "a"), (2, "b")], "item_id long, genre string")
    joined = join_films(rows, films)
    assert {(r.item_id, r.genre): r["count"] for r in joined.groupBy("item_id", "genre").count().collect()} == {
        (7, "a"): 900, (7, "b"): 900, (1, "a"): 20, (2, "b"): 20
    }
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Union") == 1
