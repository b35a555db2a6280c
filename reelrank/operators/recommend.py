"""Matrix-factorisation recommendations, scoring and item similarity.

Factor tables are DataFrames ``(user_id, features)`` and ``(item_id,
features)`` with ``features`` an ``array<double>``; they come from ALS or from
any other model.  Scores are plain dot products (not clamped to the rating
range).  Per-member and per-film top-k lists are computed by the blocked
scorer in ``reelrank.operators.blocked``, so no job emits the full
member x film pair table unless the full ranking is itself the output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.vectors import cosine, dot, to_doubles
from reelrank.operators.blocked import all_pair_scores, target_ranks, top_k_pairs
from reelrank.operators.indexing import with_position
from reelrank.session import checkpoint_root

RANK = 50
ITERATIONS = 10
REG = 0.01
SEED = 42
BLOCKS = 16
FILM_BLOCKS = 4
MEMBERS_PER_FILM_BLOCK = 1_500_000


@dataclass
class Factors:
    users: DataFrame  # user_id, features
    items: DataFrame  # item_id, features

    def save(self, path: str) -> None:
        """Write both tables under ``path``, replacing a model saved there before."""
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.items.write.mode("overwrite").parquet(f"{path}/items")


def load_factors(spark: SparkSession, path: str) -> Factors:
    """A model written by ``Factors.save``."""
    return Factors(spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


def _id_dictionary(ids: DataFrame, column: str) -> DataFrame:
    """Dense 0-based int ids for ALS, which only takes 32-bit ids."""
    distinct = ids.select(column).distinct()
    return with_position(distinct, [column], "_dense").select(
        column, F.col("_dense").cast("int").alias("_dense")
    )


def film_blocks(n_members: int) -> int:
    """Blocks of films to train with, as few as leave each a bounded number of members' vectors."""
    return max(FILM_BLOCKS, math.ceil(n_members / MEMBERS_PER_FILM_BLOCK))


def als_factors(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = ITERATIONS,
    reg: float = REG,
    seed: int = SEED,
    blocks: int = BLOCKS,
) -> Factors:
    """Explicit-feedback ALS on (user_id, item_id, rating) with 64-bit ids.

    ``blocks`` cuts the members.  Their starting factors are seeded by block, so a seed gives
    the same model on any cluster as long as ``blocks`` is the same; raise it with the data,
    not with the cores.

    Spark's ALS scales the regularisation by each member's and film's rating
    count.  Ids are mapped to dense ints first and mapped back afterwards;
    the factor tables are checkpointed so later jobs do not retrain.

    Every iteration sends each member's vector to all blocks of films that the member
    rated, which is many times the size of the ratings.  Members far outnumber films, so
    films are cut into few blocks (see ``film_blocks``).  Spark keeps those shuffle files
    until the next checkpoint, so each iteration ends with one: the disk then holds one
    iteration's vectors instead of several, and a lost executor costs one iteration.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    ratings = ratings.select("user_id", "item_id", "rating").cache()
    users = _id_dictionary(ratings, "user_id").cache()
    items = _id_dictionary(ratings, "item_id").cache()
    triples = (
        ratings.join(users, "user_id")
        .select(F.col("_dense").alias("u"), "item_id", "rating")
        .join(items, "item_id")
        .select("u", F.col("_dense").alias("i"), F.col("rating").cast("float").alias("r"))
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=film_blocks(users.count()),
        checkpointInterval=1,
    )
    model = als.fit(triples)
    user_f = (
        model.userFactors.join(users, model.userFactors["id"] == users["_dense"])
        .select("user_id", to_doubles("features").alias("features"))
        .checkpoint()
    )
    item_f = (
        model.itemFactors.join(items, model.itemFactors["id"] == items["_dense"])
        .select("item_id", to_doubles("features").alias("features"))
        .checkpoint()
    )
    for used in (ratings, users, items):
        used.unpersist()
    return Factors(user_f, item_f)


def factor_rows(factors: Factors) -> DataFrame:
    """kind ('user' or 'item'), id, features."""
    return factors.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features").unionByName(
        factors.items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features")
    )


def newcomer_factors(ratings: DataFrame, items: DataFrame, reg: float = REG) -> DataFrame:
    """Vectors of members that a trained model lacks, from their ratings of its films.

    A member's u minimises ``sum((r - u.v)^2) + reg * n * |u|^2`` over their n ratings r of
    films with a vector v, the same step as in training.  Members without such a rating get
    no row.  Rows arrive sorted by member and are summed as they pass, so a member with very
    many ratings takes no more memory than any other.
    """

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        member, n, squares, target = None, 0, None, None

        def solved() -> tuple[int, np.ndarray]:
            return member, np.linalg.solve(squares + reg * n * np.eye(len(target)), target)

        for batch in batches:
            ids, stars, vectors = batch["user_id"].to_numpy(), batch["rating"].to_numpy(), np.stack(batch["features"])
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            done = []
            for start, end in zip(starts, np.append(starts[1:], len(ids))):
                if ids[start] != member:
                    if n:
                        done.append(solved())
                    member, n, squares, target = ids[start], 0, 0.0, 0.0
                own = vectors[start:end]
                n, squares, target = n + len(own), squares + own.T @ own, target + own.T @ stars[start:end]
            yield pd.DataFrame(done, columns=["user_id", "features"])
        if n:
            yield pd.DataFrame([solved()], columns=["user_id", "features"])

    rated = ratings.select("user_id", "item_id", "rating").join(items, "item_id").select("user_id", "rating", "features")
    return rated.repartition("user_id").sortWithinPartitions("user_id").mapInPandas(solve, "user_id long, features array<double>")


def predict_pairs(pairs: DataFrame, factors: Factors) -> DataFrame:
    """Add ``prediction`` = user factors . item factors; pairs without factors drop out."""
    u = factors.users.select("user_id", F.col("features").alias("_u"))
    i = factors.items.select("item_id", F.col("features").alias("_i"))
    return pairs.join(u, "user_id").join(i, "item_id").withColumn("prediction", dot("_u", "_i")).drop("_u", "_i")


def top_k_for_users(
    factors: Factors, k: int, exclude: DataFrame | None = None, users: DataFrame | None = None
) -> DataFrame:
    """Each member's ``k`` best films by score, ties by item id: user_id, rank, item_id, score.

    ``exclude``: optional (user_id, item_id) pairs to leave out (films already
    rated).  ``users``: optional subset of user_id to rank for.
    """
    left = factors.users
    if users is not None:
        left = left.join(users.select("user_id").distinct(), "user_id", "left_semi")
    exclude_col = None
    if exclude is not None:
        seen = exclude.groupBy("user_id").agg(F.collect_set("item_id").alias("_seen"))
        left = left.join(seen, "user_id", "left")
        exclude_col = "_seen"
    top = top_k_pairs(
        left,
        factors.items,
        k,
        left_id="user_id",
        right_id="item_id",
        left_vec="features",
        right_vec="features",
        kernel="dot",
        exclude_col=exclude_col,
        sizes=(factors.users.count() if users is None else None, factors.items.count()),
    )
    return top.select(
        F.col("left_id").alias("user_id"), "rank", F.col("right_id").alias("item_id"), "score"
    )


def rank_all_items(factors: Factors) -> DataFrame:
    """Every film ranked for every member: user_id, rank, item_id, score.

    The output is the full member x film table by definition; scores are
    computed block by block and ranked per member.
    """
    pairs = all_pair_scores(
        factors.users,
        factors.items,
        left_id="user_id",
        right_id="item_id",
        left_vec="features",
        right_vec="features",
    )
    return pairs.select(
        F.col("left_id").alias("user_id"), "rank", F.col("right_id").alias("item_id"), "score"
    )


def recommend_for_user(factors: Factors, user_id: int, n: int) -> DataFrame:
    """Top ``n`` films for one member, rated films included: rank, item_id, score."""
    member = factors.users.where(F.col("user_id") == F.lit(user_id)).select(F.col("features").alias("_u"))
    scored = factors.items.crossJoin(F.broadcast(member)).select("item_id", dot("_u", "features").alias("score"))
    best = [F.desc("score"), F.asc("item_id")]
    return scored.orderBy(*best).limit(n).select(F.row_number().over(Window.orderBy(*best)).alias("rank"), "item_id", "score")


def factor_lookup(item_factors: DataFrame, item_id: int) -> DataFrame:
    """One film's factor vector as rows item_id, dim, value."""
    return item_factors.where(F.col("item_id") == F.lit(item_id)).select(
        "item_id", F.posexplode("features").alias("dim", "value")
    ).select("item_id", F.col("dim").cast("int"), F.col("value").cast("double"))


def factor_lookup_many(item_factors: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Factor vectors of many films at once: a semi-join on the requested ids."""
    return item_factors.join(item_ids.select("item_id").distinct(), "item_id", "left_semi")


def item_cosine(item_factors: DataFrame, query_item: int) -> DataFrame:
    """Cosine of every film's factors to one query film's (null for zero vectors).

    The query vector is a one-row table, broadcast to every task.
    """
    query = item_factors.where(F.col("item_id") == F.lit(query_item)).select(
        F.col("features").alias("_q")
    )
    return item_factors.crossJoin(F.broadcast(query)).select(
        "item_id", cosine("features", "_q").alias("cosine")
    )


def similar_items(item_factors: DataFrame, films: DataFrame, query_item: int, n: int) -> DataFrame:
    """The ``n`` films most similar to the query film (itself included), with titles."""
    scored = item_cosine(item_factors, query_item)
    top = scored.orderBy(F.col("cosine").desc_nulls_last(), F.col("item_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("cosine").desc_nulls_last(), F.col("item_id").asc())),
    )
    return ranked.join(films.select("item_id", "title"), "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", "title", "cosine"
    )


def similar_items_for_all(item_factors: DataFrame, k: int) -> DataFrame:
    """Each film's ``k`` nearest other films by factor cosine (non-null cosines only)."""
    top = top_k_pairs(
        item_factors,
        item_factors,
        k,
        left_id="item_id",
        right_id="item_id",
        left_vec="features",
        right_vec="features",
        kernel="cosine",
        exclude_self=True,
    )
    return top.select(
        F.col("left_id").alias("item_id"),
        "rank",
        F.col("right_id").alias("other_item_id"),
        F.col("score").alias("cosine"),
    )


def watched_vs_recommended(
    current: DataFrame, factors: Factors, films: DataFrame, user_id: int, n: int = 10
) -> DataFrame:
    """A member's ``n`` best-rated films beside their ``n`` top recommendations."""
    mine = current.where(F.col("user_id") == F.lit(user_id))
    watched = (
        with_position(mine, [F.col("rating").desc(), F.col("item_id").asc()], "_pos")
        .where(F.col("_pos") < n)
        .select(
            F.lit("watched").alias("kind"),
            (F.col("_pos") + 1).cast("int").alias("rank"),
            "item_id",
            F.col("rating").cast("double").alias("value"),
        )
    )
    recommended = recommend_for_user(factors, user_id, n).select(
        F.lit("recommended").alias("kind"), "rank", "item_id", F.col("score").alias("value")
    )
    both = watched.unionByName(recommended)
    return both.join(films.select("item_id", "title"), "item_id", "left").select(
        "kind", "rank", "item_id", "title", "value"
    )


def truth_ranks(current: DataFrame, factors: Factors) -> DataFrame:
    """Rank of each rated film in its member's full ranking: user_id, item_id, rank.

    Only the ranks of rated films are produced; the full ranking never exists
    as rows.
    """
    truth = current.select("user_id", "item_id").distinct()
    scored = predict_pairs(truth, factors)
    packed = scored.groupBy("user_id").agg(
        F.collect_list(F.struct("item_id", "prediction")).alias("_t")
    )
    left = factors.users.join(packed, "user_id").select(
        "user_id",
        "features",
        F.transform("_t", lambda e: e["item_id"]).alias("_targets"),
        F.transform("_t", lambda e: e["prediction"]).alias("_target_scores"),
    )
    ranks = target_ranks(
        left,
        factors.items,
        left_id="user_id",
        right_id="item_id",
        left_vec="features",
        right_vec="features",
        targets="_targets",
        target_scores="_target_scores",
        sizes=(factors.users.count(), factors.items.count()),
    )
    return ranks.select(F.col("left_id").alias("user_id"), F.col("target_id").alias("item_id"), "rank")


def recs_with_truth(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """Pair each member's ranked list with the films they rated.

    ``recs``: user_id, rank, item_id; ``truth``: user_id, item_id.
    """
    lists = recs.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "item_id"))), lambda e: e["item_id"]).alias(
            "recommended"
        )
    )
    sets = truth.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("truth"))
    return lists.join(sets, "user_id").select("user_id", "recommended", "truth")
