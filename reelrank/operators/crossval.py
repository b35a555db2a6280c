"""K-fold training of the page classifier with every fold fitted in the same passes.

Each example is copied once into the training set of every fold it does not
test (``k - 1`` copies, tagged ``train_fold``).  Category dictionaries,
column statistics and gradient steps are then grouped by ``train_fold``: one
grouped aggregate per gradient step serves all folds, instead of one job per
fold per step.  Per-fold models are small (one weight vector and one scaler
row per fold) and travel as broadcast tables or literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, literal_vector, mean_vector, scale, stable_sigmoid
from reelrank.operators.classify import STEPS, TOLERANCE


def _fold_dictionaries(train: DataFrame) -> DataFrame:
    """train_fold, category, _idx (code-point order within the fold), _k (fold's size)."""
    distinct = train.select("train_fold", "category").where(F.col("category").isNotNull()).distinct()
    by_fold = Window.partitionBy("train_fold")
    return distinct.select(
        "train_fold",
        "category",
        (F.row_number().over(by_fold.orderBy("category")) - 1).cast("int").alias("_idx"),
        F.count(F.lit(1)).over(by_fold).cast("int").alias("_k"),
    )


def _assemble(rows: DataFrame, dictionaries: DataFrame) -> DataFrame:
    sizes = dictionaries.select("train_fold", "_k").distinct()
    keyed = rows.join(dictionaries.select("train_fold", "category", "_idx"), ["train_fold", "category"], "left")
    keyed = keyed.join(F.broadcast(sizes), "train_fold", "left").withColumn("_k", F.coalesce("_k", F.lit(0)))
    block = F.transform(
        F.sequence(F.lit(0), F.col("_k") - 1),
        lambda i: F.when(i == F.col("_idx"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return keyed.withColumn(
        "features", F.concat(F.when(F.col("_k") > 0, block).otherwise(F.array().cast("array<double>")), "features")
    ).drop("_idx", "_k")


def _fold_scalers(train: DataFrame) -> DataFrame:
    """train_fold, _m, _s: per-position mean and sample deviation of each fold's training rows."""
    cells = train.select("train_fold", F.posexplode("features").alias("idx", "x"))
    stats = cells.groupBy("train_fold", "idx").agg(
        F.avg("x").alias("m"), F.coalesce(F.stddev_samp("x"), F.lit(0.0)).alias("s")
    )
    packed = stats.groupBy("train_fold").agg(F.sort_array(F.collect_list(F.struct("idx", "m", "s"))).alias("_p"))
    return packed.select(
        "train_fold",
        F.transform("_p", lambda e: e["m"]).alias("_m"),
        F.transform("_p", lambda e: e["s"]).alias("_s"),
    )


def _scale(rows: DataFrame, scalers: DataFrame) -> DataFrame:
    joined = rows.join(F.broadcast(scalers), "train_fold")
    scaled = F.transform(
        "features",
        lambda x, i: F.when(F.element_at("_s", i + 1) == 0, F.lit(0.0)).otherwise(
            (x - F.element_at("_m", i + 1)) / F.element_at("_s", i + 1)
        ),
    )
    return joined.withColumn("features", scaled).drop("_m", "_s")


def _weights_column(weights: dict[int, list[float]]) -> Column:
    pairs = []
    for fold, w in weights.items():
        pairs += [F.lit(fold), literal_vector(w)]
    return F.element_at(F.create_map(*pairs), F.col("train_fold"))


def _norm(v: list[float]) -> float:
    return math.sqrt(sum(x * x for x in v))


def fold_accuracy(examples: DataFrame, k: int, steps: int = STEPS, tol: float = TOLERANCE) -> DataFrame:
    """Held-out accuracy per fold of the page classifier.

    ``examples`` has line_id, category, features (22 measures), label and
    ``fold`` (1..k).  For each fold the category index (code-point order of
    the categories seen in training), the scaler and ``steps`` logistic
    gradient steps are fitted on the other folds; test rows of an unseen
    category get an all-zero category block.  Returns fold, n_test,
    n_correct, accuracy.
    """
    base = examples.select("line_id", "category", "features", F.col("label").cast("double").alias("label"), "fold")
    train = base.withColumn("train_fold", F.explode(F.sequence(F.lit(1), F.lit(k)))).where(
        F.col("train_fold") != F.col("fold")
    )
    test = base.withColumn("train_fold", F.col("fold"))
    dictionaries = _fold_dictionaries(train).cache()
    train_a = _assemble(train, dictionaries)
    scalers = _fold_scalers(train_a).cache()
    data = _scale(train_a, scalers).select("train_fold", "features", "label").persist()
    try:
        dims = {r["train_fold"]: r["d"] for r in data.groupBy("train_fold").agg(F.max(F.size("features")).alias("d")).collect()}
        weights = {f: [0.0] * d for f, d in dims.items()}
        active = set(weights)
        for t in range(1, steps + 1):
            if not active:
                break
            live = data.where(F.col("train_fold").isin(sorted(active)))
            c = stable_sigmoid(dot(_weights_column({f: weights[f] for f in active}), F.col("features"))) - F.col("label")
            grads = (
                live.select("train_fold", "features", c.alias("_c"))
                .groupBy("train_fold")
                .agg(mean_vector(scale("features", F.col("_c"))).alias("g"))
                .collect()
            )
            step = 1.0 / math.sqrt(t)
            for r in grads:
                f = r["train_fold"]
                w = weights[f]
                new = [wi - step * gi for wi, gi in zip(w, r["g"])]
                diff = _norm([a - b for a, b in zip(new, w)])
                weights[f] = new
                if diff < tol * max(_norm(new), 1.0):
                    active.discard(f)
    finally:
        data.unpersist()
    scored = _scale(_assemble(test, dictionaries), scalers).withColumn(
        "margin", dot(_weights_column(weights), F.col("features"))
    )
    predicted = scored.withColumn("prediction", (F.col("margin") > 0).cast("double"))
    return predicted.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct").cast("double") / F.col("n_test").cast("double"))
