"""Binary classifiers over ``array<double>`` features.

Gradient-descent models (logistic regression and a linear hinge-loss SVM)
follow the classic full-batch recurrence: start from w = 0 with no intercept,
and at step t (1-based, step size 1)

    w := w * (1 - reg / sqrt(t)) - g / sqrt(t)

where g is the mean per-example gradient.  Each step is one distributed
aggregate over the cached examples: the margin is computed in the JVM from the
current weights (one constant), one vector-valued aggregate averages the
per-row gradients with map-side partial aggregation, and only the weight vector
(dimension-sized) reaches the driver.  The plan is as small for thousands of
features as for two.  Training stops early when the change in w has norm below ``tol * max(norm(w), 1)``.

Naive Bayes is a closed-form aggregate; the decision tree is Spark ML's.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, literal_vector, mean_vector, scale, stable_sigmoid

STEPS = 10
TOLERANCE = 0.001
SVM_REG = 0.01


def _margin(w: list[float], features: str = "features") -> Column:
    return dot(literal_vector(w), F.col(features))


def _logistic_multiplier(w: list[float]) -> Column:
    return stable_sigmoid(_margin(w)) - F.col("label")


def _hinge_multiplier(w: list[float]) -> Column:
    z = F.col("label") * 2.0 - 1.0
    return F.when(z * _margin(w) < 1.0, -z).otherwise(F.lit(0.0))


def _norm(v: list[float]) -> float:
    return math.sqrt(sum(x * x for x in v))


def feature_dimension(examples: DataFrame) -> int:
    row = examples.agg(F.max(F.size("features")).alias("d")).collect()[0]
    return int(row["d"] or 0)


def _multiplier(loss: str, w: list[float]) -> Column:
    return _logistic_multiplier(w) if loss == "logistic" else _hinge_multiplier(w)


def gradient_descent_many(
    examples: DataFrame,
    losses: list[str],
    steps: int = STEPS,
    regs: list[float] | None = None,
    tol: float = TOLERANCE,
) -> list[list[float]]:
    """Fit several linear models on the same examples, one pass per step for all.

    Each step is one global aggregate with a mean gradient for every still-active
    model (one row per task is shuffled), so fitting k models costs the scans of one.  Models stop
    independently when their update becomes small.
    """
    if regs is None:
        regs = [0.0 if loss == "logistic" else SVM_REG for loss in losses]
    data = examples.select("features", F.col("label").cast("double").alias("label")).persist()
    try:
        dim = feature_dimension(data)
        ws = [[0.0] * dim for _ in losses]
        active = [dim > 0] * len(losses)
        for t in range(1, steps + 1):
            live = [m for m in range(len(losses)) if active[m]]
            if not live:
                break
            # Each model's multiplier is computed once per row, then scales the row's vector.
            scaled = data.select("features", *[_multiplier(losses[m], ws[m]).alias(f"_c{m}") for m in live])
            row = scaled.agg(*[mean_vector(scale("features", F.col(f"_c{m}"))).alias(f"g{m}") for m in live]).collect()[0]
            step = 1.0 / math.sqrt(t)
            for m in live:
                shrink = 1.0 - regs[m] * step
                new = [wi * shrink - step * gi for wi, gi in zip(ws[m], row[f"g{m}"])]
                diff = _norm([a - b for a, b in zip(new, ws[m])])
                ws[m] = new
                if diff < tol * max(_norm(new), 1.0):
                    active[m] = False
        return ws
    finally:
        data.unpersist()


def gradient_descent(
    examples: DataFrame,
    loss: str = "logistic",
    steps: int = STEPS,
    reg: float | None = None,
    tol: float = TOLERANCE,
) -> list[float]:
    """Fit weights by full-batch gradient steps; ``loss`` is 'logistic' or 'hinge'.

    ``examples`` needs ``features`` (array<double>) and ``label`` (0.0/1.0).
    The default regularisation is 0 for logistic and 0.01 (L2) for hinge.
    """
    regs = None if reg is None else [reg]
    return gradient_descent_many(examples, [loss], steps=steps, regs=regs, tol=tol)[0]


def weights_frame(spark, weights: list[float]) -> DataFrame:
    """idx, weight rows of a fitted weight vector (model-sized)."""
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(weights)], "idx int, weight double"
    )


def linear_predictions(examples: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``margin`` = w.x and ``prediction`` = 1.0 when the margin is above 0."""
    return examples.withColumn("margin", _margin(weights)).withColumn(
        "prediction", (F.col("margin") > 0).cast("double")
    )


def naive_bayes(examples: DataFrame, smoothing: float = 1.0, n_classes: int = 2) -> DataFrame:
    """Multinomial naive Bayes: label, log_prior, theta (array per feature).

    log_prior = ln((n_c + s) / (n + classes * s)) and
    theta_cj  = ln((s_cj + s) / (s_c + d * s)), with s the smoothing.
    Features must be non-negative (see ``features.clip_negative``).
    """
    per_class = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    total = examples.agg(F.count(F.lit(1)).alias("n"))
    sums = (
        examples.select("label", F.posexplode("features").alias("idx", "x"))
        .groupBy("label", "idx")
        .agg(F.sum("x").alias("s_cj"))
    )
    packed = sums.groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("idx", "s_cj"))).alias("_s")
    )
    s = float(smoothing)
    return (
        per_class.join(packed, "label")
        .crossJoin(F.broadcast(total))
        .select(
            F.col("label").cast("double").alias("label"),
            F.ln((F.col("n_c") + s) / (F.col("n") + n_classes * s)).alias("log_prior"),
            F.transform(
                "_s",
                lambda e: F.ln(
                    (e["s_cj"] + s)
                    / (
                        F.aggregate("_s", F.lit(0.0), lambda acc, y: acc + y["s_cj"])
                        + F.size("_s") * s
                    )
                ),
            ).alias("theta"),
        )
    )


def naive_bayes_predictions(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the label with the larger log_prior + theta.x (ties go to 0)."""
    cls = model.select("label", "log_prior", "theta")
    packed = cls.agg(F.collect_list(F.struct("label", "log_prior", "theta")).alias("_nb"))
    scored = examples.crossJoin(F.broadcast(packed)).withColumn(
        "_scores",
        F.transform(
            "_nb",
            lambda c: F.struct(
                (c["log_prior"] + dot(c["theta"], F.col("features"))).alias("score"),
                (-c["label"]).alias("neg_label"),
            ),
        ),
    )
    best = F.array_max("_scores")
    return scored.withColumn("prediction", -best["neg_label"]).drop("_nb", "_scores")


def decision_tree(
    examples: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 42
) -> tuple[object, DataFrame]:
    """Entropy tree of Spark ML; returns the model and line-level predictions.

    The prediction is 1.0 when the predicted probability of class 1 is above 0.5.  When
    every label is 0 the model knows no class 1, whose probability is then 0.
    """
    data = examples.withColumn("_vec", array_to_vector("features")).withColumn(
        "label", F.col("label").cast("double")
    )
    model = DecisionTreeClassifier(
        featuresCol="_vec",
        labelCol="label",
        impurity="entropy",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    ).fit(data)
    scored = model.transform(data).withColumn(
        "prediction",
        (F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0)) > 0.5).cast("double"),
    )
    return model, scored.drop("_vec", "rawPrediction", "probability")


def accuracy(predictions: DataFrame) -> DataFrame:
    """n_examples, n_correct and their ratio."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).withColumn(
        "accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_examples").cast("double"))
    )


def fit_linear(examples: DataFrame, loss: str = "logistic", solver: str = "gd", steps: int = STEPS) -> list[float]:
    """Weights of a linear model without intercept; ``loss`` is 'logistic' or 'hinge'.

    ``solver='gd'`` runs the full-batch recurrence above.  ``solver='ml'`` fits
    Spark ML's ``LogisticRegression`` (no regularisation) or ``LinearSVC``
    (L2 0.01) with the same step budget; those optimisers (L-BFGS and OWL-QN)
    converge further per step, so their weights differ from the recurrence.
    """
    if solver == "gd":
        return gradient_descent(examples, loss, steps=steps)
    if solver != "ml":
        raise ValueError(f"unknown solver {solver!r}")
    from pyspark.ml.classification import LinearSVC, LogisticRegression

    data = examples.select(array_to_vector("features").alias("_vec"), F.col("label").cast("double").alias("label"))
    if loss == "logistic":
        est = LogisticRegression(
            featuresCol="_vec", labelCol="label", maxIter=steps, regParam=0.0, fitIntercept=False, standardization=False
        )
    else:
        est = LinearSVC(
            featuresCol="_vec", labelCol="label", maxIter=steps, regParam=SVM_REG, fitIntercept=False, standardization=False
        )
    return [float(x) for x in est.fit(data).coefficients.toArray()]
