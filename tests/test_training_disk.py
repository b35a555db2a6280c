"""Training keeps the shuffle files of one iteration of one model."""

import time

import pytest
from pyspark.sql import functions as F

from reelrank.operators import recommend
from reelrank.plans import recommender


@pytest.fixture
def ratings(spark):
    rows = [(u, i, float(1 + (u * i) % 5), 100 * u + i) for u in range(12) for i in range(9) if (u + i) % 3]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")


def test_every_iteration_ends_with_a_checkpoint(ratings, monkeypatch):
    used = []

    class Watched(recommend.ALS):
        def fit(self, rows):
            used.append(self.getCheckpointInterval())
            return super().fit(rows)

    monkeypatch.setattr(recommend, "ALS", Watched)
    factors = recommend.als_factors(ratings, rank=2, max_iter=2)
    assert used == [1]
    assert factors.users.count() == 12 and factors.items.count() == 9


@pytest.mark.parametrize("job", ["kfold_als_rmse", "tune_recommender"])
def test_models_train_one_after_another(spark, ratings, monkeypatch, job):
    training, most = [], []

    def train(rows, **_):
        training.append(1)
        most.append(len(training))
        time.sleep(0.3)
        training.pop()
        vector = F.array(F.lit(1.0)).alias("features")
        return recommend.Factors(rows.select("user_id", vector).distinct(), rows.select("item_id", vector).distinct())

    monkeypatch.setattr(recommend, "als_factors", train)
    monkeypatch.setattr(recommender, "current_ratings_of", lambda *_: ratings)
    assert getattr(recommender, job)(spark, "").count() >= 5
    assert len(most) >= 5 and max(most) == 1


def test_members_vectors_go_to_few_blocks_of_films(ratings, monkeypatch):
    cut = []

    class Watched(recommend.ALS):
        def fit(self, rows):
            cut.append((self.getNumUserBlocks(), self.getNumItemBlocks()))
            return super().fit(rows)

    monkeypatch.setattr(recommend, "ALS", Watched)
    assert recommend.als_factors(ratings, rank=2, max_iter=1).users.count() == 12
    monkeypatch.setattr(recommend, "MEMBERS_PER_FILM_BLOCK", 2)
    assert recommend.als_factors(ratings, rank=2, max_iter=1).items.count() == 9
    assert cut == [(16, 4), (16, 6)]
