"""Gradient steps over wide vectors equal a plain computation."""

import numpy as np
from pyspark.sql import functions as F

from reelrank.operators.classify import gradient_descent_many


def plain_steps(x, y, hinge, steps=10):
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        margin = x @ w
        z = 2 * y - 1
        c = np.where(z * margin < 1, -z, 0.0) if hinge else 1 / (1 + np.exp(-margin)) - y
        new = w * (1 - (0.01 if hinge else 0) / t**0.5) - (c @ x) / len(x) / t**0.5
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    return w


def test_five_thousand_categories(spark):
    rng = np.random.default_rng(6)
    category, x = rng.integers(0, 5000, 300), np.zeros((300, 5003))
    x[np.arange(300), category] = 1
    x[:, 5000:] = rng.normal(size=(300, 3))
    y = (x[:, 5000] + (category % 2) > 0.5).astype(float)
    rows = spark.createDataFrame([(int(c), v.tolist(), float(t)) for c, v, t in zip(category, x[:, 5000:], y)], "c int, m array<double>, label double")
    hot = F.transform(F.sequence(F.lit(0), F.lit(4999)), lambda i: F.when(i == F.col("c"), 1.0).otherwise(0.0))
    found = gradient_descent_many(rows.select(F.concat(hot, "m").alias("features"), "label"), ["logistic", "hinge"])
    for weights, hinge in zip(found, (False, True)):
        np.testing.assert_allclose(weights, plain_steps(x, y, hinge), rtol=1e-9, atol=1e-12)


def test_no_examples_give_no_weights(spark):
    assert gradient_descent_many(spark.createDataFrame([], "features array<double>, label double"), ["logistic"]) == [[]]
