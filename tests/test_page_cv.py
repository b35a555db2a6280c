"""Five-fold page classifier accuracy against a direct NumPy computation."""

import numpy as np
import pandas as pd

from reelrank.plans import pages
from tests.compare import data_dir


def _fit_predict(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    cats = sorted(set(train.category), key=lambda s: s.encode("utf-8"))
    index = {c: i for i, c in enumerate(cats)}

    def encode(df):
        block = np.zeros((len(df), len(cats)))
        for r, c in enumerate(df.category):
            if c in index:
                block[r, index[c]] = 1.0
        return np.hstack([block, np.stack(df.features.values)])

    xtr, xte = encode(train), encode(test)
    mean = xtr.mean(axis=0)
    std = xtr.std(axis=0, ddof=1) if len(xtr) > 1 else np.zeros(xtr.shape[1])
    safe = np.where(std == 0, 1.0, std)
    ztr = np.where(std == 0, 0.0, (xtr - mean) / safe)
    zte = np.where(std == 0, 0.0, (xte - mean) / safe)
    y = train.label.to_numpy()
    w = np.zeros(ztr.shape[1])
    for t in range(1, 11):
        m = ztr @ w
        p = np.where(m >= 0, 1 / (1 + np.exp(-m)), np.exp(m) / (1 + np.exp(m)))
        g = ((p - y)[:, None] * ztr).mean(axis=0)
        new = w - g / np.sqrt(t)
        diff = np.linalg.norm(new - w)
        w = new
        if diff < 0.001 * max(np.linalg.norm(w), 1.0):
            break
    return (zte @ w > 0).astype(float)


def test_cv_matches_direct_computation(spark):
    folder = data_dir("sf0.01")
    got = {r.fold: r for r in pages.page_classifier_cv(spark, folder).collect()}
    ex = pages.examples_of(spark, folder).toPandas().sort_values("line_id").reset_index(drop=True)
    n = len(ex)
    ex["fold"] = (np.arange(n) * 5 // n) + 1
    for f in range(1, 6):
        train, test = ex[ex.fold != f], ex[ex.fold == f]
        pred = _fit_predict(train, test)
        correct = int((pred == test.label.to_numpy()).sum())
        assert got[f].n_test == len(test)
        assert got[f].n_correct == correct
        assert abs(got[f].accuracy - correct / len(test)) < 1e-12
