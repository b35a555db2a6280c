"""Recommender jobs: splits, matrix factorisation, batch recommendations, evaluation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import metrics, profile, recommend, splits
from reelrank.plans.common import current_ratings_of
from reelrank.session import checkpoint_root, fresh_path
from reelrank.sources.tables import read_films, read_members

TOP_N = 10
DEFAULT_USER = 789
DEFAULT_ITEM = 567
RANKS = (10, 50)
REGULARIZATIONS = (0.01, 0.1, 1.0)


def kfold_split(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Five time-ordered folds of the current ratings, each test block with its training set.

    Every (fold, split) is written to its own folder, sorted by member then
    film; the written folds are returned.
    """
    out = out_path or fresh_path(spark, "kfold")
    folds = splits.kfold_split(current_ratings_of(spark, data_dir))
    splits.write_folds(folds, out, ["fold", "split"])
    return spark.read.parquet(out).select(
        F.col("fold").cast("int"), "split", "user_id", "item_id", "rating", "ts"
    )


def per_user_holdout(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Hold out each member's ratings 1-10 (ua) and 11-20 (ub) under a global cap.

    ua and ub train and test sets are written to their own folders.
    """
    out = out_path or fresh_path(spark, "holdout")
    held = splits.per_user_holdout(current_ratings_of(spark, data_dir))
    splits.write_folds(held, out, ["holdout", "split"])
    return spark.read.parquet(out).select("holdout", "split", "user_id", "item_id", "rating", "ts")


def _train(ratings: DataFrame) -> recommend.Factors:
    return recommend.als_factors(ratings.select("user_id", "item_id", "rating"))


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-50 ALS factors of every member and film with a current rating."""
    return recommend.factor_rows(_train(current_ratings_of(spark, data_dir)))


def recommend_ten_for_all_users(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Batch job: train ALS and write every member's ten best films with titles."""
    out = out_path or fresh_path(spark, "recommendations")
    factors = _train(current_ratings_of(spark, data_dir))
    top = recommend.top_k_for_users(factors, TOP_N)
    titled = profile.attach_titles(top, read_films(spark, data_dir)).select(
        "user_id", "rank", "item_id", "score", "title"
    )
    titled.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _ua_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    held = splits.per_user_holdout(current_ratings_of(spark, data_dir)).where(
        F.col("holdout") == "ua"
    ).checkpoint()
    train = held.where(F.col("split") == "train")
    test = held.where(F.col("split") == "test")
    return train, test


def _heldout_error(train: DataFrame, test: DataFrame) -> DataFrame:
    factors = _train(train)
    scored = recommend.predict_pairs(test.select("user_id", "item_id", "rating"), factors)
    n_test = test.agg(F.count(F.lit(1)).alias("n_test"))
    err = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
    )
    return n_test.crossJoin(err)


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE: train on the ua training set, score the ua test set."""
    train, test = _ua_split(spark, data_dir)
    return _heldout_error(train, test).select("n_test", "n_scored", "rmse")


def kfold_als_rmse(spark: SparkSession, data_dir: str, parallelism: int = 1) -> DataFrame:
    """Five-fold cross-validated RMSE over the time-ordered folds.

    ``parallelism`` folds train at a time (as in Spark ML's cross-validator).  Every model in
    training keeps its own shuffle files, many times the size of the ratings, so more than one
    pays only for ratings too few to fill the cluster.
    """
    checkpoint_root(spark)
    folded = splits.with_test_fold(current_ratings_of(spark, data_dir)).checkpoint()

    def one(f: int) -> DataFrame:
        train = folded.where(F.col("test_fold") != f)
        test = folded.where(F.col("test_fold") == f)
        res = _heldout_error(train, test).select(
            F.lit(f).cast("int").alias("fold"), "n_test", "n_scored", "rmse"
        )
        return res.checkpoint()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, range(1, splits.K_FOLDS + 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holdout_map_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAP@10: recommend unseen training films, score against test films."""
    train, test = _ua_split(spark, data_dir)
    factors = _train(train)
    truth = test.select("user_id", "item_id")
    test_users = truth.select("user_id").distinct()
    recs = recommend.top_k_for_users(
        factors, TOP_N, exclude=train.select("user_id", "item_id"), users=test_users
    )
    ap = metrics.average_precision_at_k(recs, truth, TOP_N).select("user_id", "ap_at_k")
    per_user = test_users.join(ap, "user_id", "left").select(
        "user_id", F.coalesce("ap_at_k", F.lit(0.0)).alias("ap_at_k")
    )
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), F.avg("ap_at_k").alias("map_at_10"))


def recommender_run(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """End to end: profile, train ALS, recommend, find similar films, measure.

    Writes the three profiles, member 789's top ten with titles, the ten films
    most similar to film 567 with titles, and the metric rows under
    ``out_path``; returns the metric rows (mse, rmse, map_at_10, map), all on
    the training ratings.  Independent outputs are written from parallel
    driver threads, so their jobs share the cluster instead of queueing.
    """
    out = out_path or fresh_path(spark, "recommender_run")
    members = read_members(spark, data_dir)
    films = read_films(spark, data_dir)
    current = current_ratings_of(spark, data_dir).checkpoint()

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{out}/{name}")

    def metric_rows(factors: recommend.Factors) -> None:
        err = metrics.regression_metrics(recommend.predict_pairs(current, factors))
        truth = current.select("user_id", "item_id")
        top = recommend.top_k_for_users(factors, TOP_N)
        map_k = metrics.map_at_k(metrics.average_precision_at_k(top, truth, TOP_N))
        full = metrics.mean_average_precision(recommend.truth_ranks(current, factors))
        rows = (
            err.select(F.lit("mse").alias("metric"), F.col("mse").alias("value"))
            .unionByName(err.select(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")))
            .unionByName(map_k.select(F.lit("map_at_10").alias("metric"), F.col("map_at_k").alias("value")))
            .unionByName(full.select(F.lit("map").alias("metric"), F.col("map").alias("value")))
        )
        write(rows, "metrics")

    with ThreadPoolExecutor(max_workers=4) as pool:
        jobs = [
            pool.submit(write, profile.member_profile(members), "member_profile"),
            pool.submit(write, profile.film_profile(films), "film_profile"),
            pool.submit(write, profile.rating_profile(current, members, films), "rating_profile"),
        ]
        factors = _train(current)
        recs = profile.attach_titles(recommend.recommend_for_user(factors, DEFAULT_USER, TOP_N), films)
        jobs += [
            pool.submit(write, recs, f"recommendations_{DEFAULT_USER}"),
            pool.submit(write, recommend.similar_items(factors.items, films, DEFAULT_ITEM, TOP_N), f"similar_{DEFAULT_ITEM}"),
            pool.submit(metric_rows, factors),
        ]
        for job in jobs:
            job.result()
    return spark.read.parquet(f"{out}/metrics")


def recommend_for_member(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER, model_path: str | None = None
) -> DataFrame:
    """Which ten films should this member see, with titles?

    Uses the factors saved under ``model_path``, or else trains on the current ratings.
    """
    factors = recommend.load_factors(spark, model_path) if model_path else _train(current_ratings_of(spark, data_dir))
    recs = recommend.recommend_for_user(factors, user_id, TOP_N)
    return profile.attach_titles(recs, read_films(spark, data_dir)).select(
        "rank", "item_id", "title", "score"
    )


def recommend_unseen(current: DataFrame, films: DataFrame, factors: recommend.Factors, n: int = TOP_N) -> DataFrame:
    """Each member's ``n`` best films that they haven't rated, from a trained model.

    Members whom the model lacks get a vector from their current ratings and are marked as
    newcomers; those who rated none of the model's films get no rows.
    """
    later = current.join(factors.users, "user_id", "left_anti")
    newcomers = recommend.newcomer_factors(later, factors.items).checkpoint()
    everyone = recommend.Factors(factors.users.unionByName(newcomers), factors.items)
    top = recommend.top_k_for_users(everyone, n, exclude=current.select("user_id", "item_id"))
    new = newcomers.select("user_id", F.lit(True).alias("newcomer"))
    return profile.attach_titles(top.join(new, "user_id", "left"), films).select(
        "user_id", "rank", "item_id", "score", "title", F.coalesce("newcomer", F.lit(False)).alias("newcomer")
    )


def recommend_from_saved_model(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Train on the earlier four fifths of the ratings and save; later load and recommend to everyone.

    Writes ``<out>/model`` and ``<out>/recommendations`` and returns the latter.
    """
    out = out_path or fresh_path(spark, "saved_model")
    current = splits.with_test_fold(current_ratings_of(spark, data_dir)).checkpoint()
    _train(current.where(F.col("test_fold") < splits.K_FOLDS)).save(f"{out}/model")
    recs = recommend_unseen(current, read_films(spark, data_dir), recommend.load_factors(spark, f"{out}/model"))
    recs.write.mode("overwrite").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def tune_recommender(spark: SparkSession, data_dir: str, out_path: str | None = None, parallelism: int = 1) -> DataFrame:
    """Choose rank and regularization by the error on the latest fifth of the ratings.

    Every setting is trained on the earlier ratings and scored on the later ones whose member
    and film it knows, beside the error of always predicting the mean training rating.  The
    best setting is trained on all ratings and saved as ``<out>/model``.  ``parallelism``
    settings train at a time, each with its own shuffle files.
    """
    out = out_path or fresh_path(spark, "tuned_model")
    current = splits.with_test_fold(current_ratings_of(spark, data_dir)).checkpoint()
    train = current.where(F.col("test_fold") < splits.K_FOLDS).select("user_id", "item_id", "rating")
    test = current.where(F.col("test_fold") == splits.K_FOLDS).select("user_id", "item_id", "rating")
    mean = train.agg(F.avg("rating")).first()[0]

    def error(setting: tuple[int, float]) -> tuple:
        rank, reg = setting
        scored = recommend.predict_pairs(test, recommend.als_factors(train, rank=rank, reg=reg))
        n, rmse, baseline = scored.agg(
            F.count("*"),
            F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)),
            F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)),
        ).first()
        return rank, reg, n, rmse, baseline

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(error, [(rank, reg) for rank in RANKS for reg in REGULARIZATIONS]))
    best = min(rows, key=lambda r: (float("inf") if r[3] is None else r[3], r[0], r[1]))
    recommend.als_factors(current.select("user_id", "item_id", "rating"), rank=best[0], reg=best[1]).save(f"{out}/model")
    schema = "rank int, reg_param double, n_scored long, rmse double, baseline_rmse double, chosen boolean"
    return spark.createDataFrame([(*r, r is best) for r in rows], schema)
