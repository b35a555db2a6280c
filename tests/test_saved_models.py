"""Models that are trained once, saved, and used later."""

import numpy as np
from pyspark.sql import functions as F

from reelrank.operators import recommend
from reelrank.plans import pages, recommender
from tests.compare import data_dir


def test_newcomer_vectors_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 5))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "item_id long, features array<double>")
    rated = [(u, int(i), float(rng.integers(1, 6))) for u in range(30) for i in rng.choice(45, size=1 + u, replace=False)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # members that span batches
    try:
        found = {r.user_id: r.features for r in recommend.newcomer_factors(spark.createDataFrame(rated, "user_id long, item_id long, rating double"), items).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for user in range(30):
        own = [(vectors[i], r) for u, i, r in rated if u == user and i < 40]
        assert (user in found) == bool(own)
        if own:
            v, r = np.array([x for x, _ in own]), np.array([x for _, x in own])
            assert np.allclose(found[user], np.linalg.solve(v.T @ v + 0.01 * len(r) * np.eye(5), v.T @ r))


def test_scores_of_new_pages(spark, tmp_path):
    folder = data_dir("sf0.01")
    scored = pages.score_new_pages(spark, folder, str(tmp_path)).cache()
    total = pages.read_page_lines(spark, folder).count()
    left_out = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert scored.count() + left_out == total - total * 4 // 5
    examples = pages.examples_of(spark, folder).join(scored.select("line_id"), "line_id", "left_semi")
    history = pages.examples_of(spark, folder).where(F.col("line_id") < scored.agg(F.min("line_id")).first()[0])
    direct = {r.line_id: r.margin for r in pages.fit_page_classifier(history).predict(examples).collect()}
    kept = {r.line_id: r.margin for r in scored.collect()}
    assert direct and all(abs(kept[i] - m) < 1e-9 for i, m in direct.items())


def test_tuning_chooses_the_lowest_error(spark, tmp_path):
    rows = recommender.tune_recommender(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    assert len(rows) == 6 and len({(r.n_scored, r.baseline_rmse) for r in rows}) == 1
    (best,) = [r for r in rows if r.chosen]
    assert best.rmse == min(r.rmse for r in rows)
    assert len(recommend.load_factors(spark, str(tmp_path / "model")).items.first().features) == best["rank"]
