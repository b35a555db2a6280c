"""Array arithmetic kept inside the JVM (no Python per row).

Vectors are ``array<double>`` columns.  Sums run left to right over the
positions, so a dot product is ``((a0*b0 + a1*b1) + a2*b2) + ...``; every
blocked NumPy scorer in this package accumulates in the same order, which keeps
scores bit-identical however they are computed and so keeps tie order stable.
"""

from __future__ import annotations

import json

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column) -> Column:
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm2(a: str | Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine of two vectors; null when either has zero length."""
    denom = norm2(a) * norm2(b)
    return F.when(denom != 0, dot(a, b) / denom)


def scale(a: str | Column, factor: Column) -> Column:
    return F.transform(_col(a), lambda x: x * factor)


def to_doubles(a: str | Column) -> Column:
    return F.transform(_col(a), lambda x: x.cast("double"))


def literal_vector(values) -> Column:
    """One constant of the plan, however many values it has."""
    return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")


def mean_vector(a: str | Column) -> Column:
    """Aggregate: the mean of vectors of one length, position by position.

    Each task keeps one running vector, so neither the plan nor the rows shuffled grow with
    the number of positions.
    """
    return vector_to_array(Summarizer.mean(array_to_vector(_col(a))))


def stable_sigmoid(margin: Column) -> Column:
    """1 / (1 + exp(-m)) without overflow for large |m|."""
    return F.when(margin >= 0, 1.0 / (1.0 + F.exp(-margin))).otherwise(
        F.exp(margin) / (1.0 + F.exp(margin))
    )
