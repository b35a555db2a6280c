"""Splits against SQL; factor-model jobs against their invariants."""

import math

import pytest
from pyspark.sql import functions as F

from reelrank.plans import recommender
from reelrank.plans.common import current_ratings_of, load_sql
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["kfold_split", "per_user_holdout"])
def test_split_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(recommender, name)(spark, folder), duck(folder), load_sql(name))


def test_kfold_partitions_ratings(spark):
    folds = recommender.kfold_split(spark, data_dir("sf0.001"))
    n = current_ratings_of(spark, data_dir("sf0.001")).count()
    per = folds.groupBy("user_id", "item_id").agg(
        F.count_if(F.col("split") == "test").alias("t"), F.count_if(F.col("split") == "train").alias("r")
    )
    assert per.count() == n
    assert per.where((F.col("t") != 1) | (F.col("r") != 4)).count() == 0
    sizes = [r["c"] for r in folds.where("split = 'test'").groupBy("fold").agg(F.count("*").alias("c")).collect()]
    assert max(sizes) - min(sizes) <= 1


def test_als_factors_invariants(spark):
    folder = data_dir("sf0.001")
    rows = recommender.als_factors(spark, folder).collect()
    current = current_ratings_of(spark, folder).toPandas()
    users = {r.id for r in rows if r.kind == "user"}
    items = {r.id for r in rows if r.kind == "item"}
    assert users == set(current.user_id) and items == set(current.item_id)
    assert len(rows) == len(users) + len(items)
    assert all(len(r.features) == 50 and all(math.isfinite(x) for x in r.features) for r in rows)
    uf = {r.id: r.features for r in rows if r.kind == "user"}
    itf = {r.id: r.features for r in rows if r.kind == "item"}
    preds = [sum(a * b for a, b in zip(uf[u], itf[i])) for u, i in zip(current.user_id, current.item_id)]
    rmse = math.sqrt(sum((p - r) ** 2 for p, r in zip(preds, current.rating)) / len(preds))
    mean = current.rating.mean()
    base = math.sqrt(((current.rating - mean) ** 2).mean())
    assert rmse < base


def test_recommend_ten_for_all_users_invariants(spark):
    folder = data_dir("sf0.001")
    recs = recommender.recommend_ten_for_all_users(spark, folder).toPandas()
    current = current_ratings_of(spark, folder).toPandas()
    assert set(recs.user_id) == set(current.user_id)
    n_items = current.item_id.nunique()
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, min(10, n_items) + 1))
        assert g.item_id.is_unique
        scores = list(g.score)
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_holdout_rmse_counts(spark):
    folder = data_dir("sf0.001")
    row = recommender.holdout_rmse(spark, folder).collect()[0]
    held = recommender.per_user_holdout(spark, folder).where("holdout = 'ua'").toPandas()
    train = held[held.split == "train"]
    test = held[held.split == "test"]
    scored = test[test.user_id.isin(set(train.user_id)) & test.item_id.isin(set(train.item_id))]
    assert row.n_test == len(test)
    assert row.n_scored == len(scored)
    assert math.isfinite(row.rmse) and row.rmse >= 0


def test_kfold_als_rmse_counts(spark):
    folder = data_dir("sf0.001")
    rows = {r.fold: r for r in recommender.kfold_als_rmse(spark, folder).collect()}
    current = current_ratings_of(spark, folder).toPandas().sort_values(["ts", "user_id", "item_id"])
    n = len(current)
    current["fold"] = [(i * 5 // n) + 1 for i in range(n)]
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert sum(r.n_test for r in rows.values()) == n
    for f, r in rows.items():
        test = current[current.fold == f]
        train = current[current.fold != f]
        scored = test[test.user_id.isin(set(train.user_id)) & test.item_id.isin(set(train.item_id))]
        assert r.n_test == len(test) and r.n_scored == len(scored)
        assert r.rmse is None or (math.isfinite(r.rmse) and r.rmse >= 0)


def test_holdout_map_at_10_bounds(spark):
    folder = data_dir("sf0.001")
    row = recommender.holdout_map_at_10(spark, folder).collect()[0]
    held = recommender.per_user_holdout(spark, folder).where("holdout = 'ua' AND split = 'test'").toPandas()
    assert row.n_users == held.user_id.nunique()
    assert 0.0 <= row.map_at_10 <= 1.0
