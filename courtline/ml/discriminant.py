"""Linear and quadratic discriminant analysis.

Fitting needs per-class counts, means and scatter matrices, which one
grouped Spark aggregate provides. Scoring is expressed as Spark column
arithmetic (a linear form for LDA, a sum of squared linear forms for QDA),
so predictions stay inside generated code with no Python in the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.scalar import double_literal, linear_form, linear_form_sql
from courtline.ml.moments import Moments, class_moments


class SingularCovariance(ValueError):
    """A covariance matrix has no inverse, so discriminant scores are undefined."""


def _check(cov: np.ndarray, what: str) -> None:
    if not np.all(np.isfinite(cov)) or np.linalg.matrix_rank(cov) < cov.shape[0]:
        raise SingularCovariance(f"{what} covariance is singular")


@dataclass
class DiscriminantModel:
    features: list[str]
    score_diff: Column

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Add ``prediction``: 1.0 when class 1 scores strictly higher, else 0.0."""
        return df.withColumn(prediction, F.when(self.score_diff > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def class_pair(df: DataFrame, label: str, features: Sequence[str]) -> tuple[Moments, Moments]:
    """Moments of class 0 and class 1 of ``label``, from one pair of Spark passes."""
    per = class_moments(df, label, features)
    if set(per) != {0.0, 1.0}:
        raise ValueError("discriminant analysis needs both classes 0 and 1 in the training rows")
    return per[0.0], per[1.0]


def fit_lda(df: DataFrame, label: str, features: Sequence[str]) -> DiscriminantModel:
    """Shared covariance: within-class scatter / (n - 2); priors from class shares."""
    return lda_from_moments(*class_pair(df, label, features), features)


def lda_from_moments(m0: Moments, m1: Moments, features: Sequence[str]) -> DiscriminantModel:
    """LDA from the moments of class 0 and class 1."""
    n = m0.n + m1.n
    cov = (m0.scatter + m1.scatter) / (n - 2)
    _check(cov, "pooled")
    inv = np.linalg.inv(cov)
    w = inv @ (m1.mean - m0.mean)
    const = (-0.5 * (m1.mean @ inv @ m1.mean - m0.mean @ inv @ m0.mean)
             + math.log(m1.n / n) - math.log(m0.n / n))
    return DiscriminantModel(list(features), linear_form(w, features, const))


def _quadratic_score(mean: np.ndarray, cov: np.ndarray, prior: float,
                     features: Sequence[str]) -> Column:
    chol = np.linalg.cholesky(cov)
    whiten = np.linalg.inv(chol)
    logdet = 2.0 * float(np.sum(np.log(np.diag(chol))))
    squares = []
    for row in whiten:
        z = linear_form_sql(row, features, -float(row @ mean))
        squares.append(f"{z} * {z}")
    return F.expr(f"{double_literal(math.log(prior) - 0.5 * logdet)} - (0.5D) * ("
                  + " + ".join(squares) + ")")


def fit_qda(df: DataFrame, label: str, features: Sequence[str]) -> DiscriminantModel:
    """One covariance per class: its scatter / (n_c - 1)."""
    return qda_from_moments(*class_pair(df, label, features), features)


def qda_from_moments(m0: Moments, m1: Moments, features: Sequence[str]) -> DiscriminantModel:
    """QDA from the moments of class 0 and class 1."""
    n = m0.n + m1.n
    scores = []
    for m, name in ((m0, "class 0"), (m1, "class 1")):
        if m.n < 2:
            raise SingularCovariance(f"{name} has fewer than two rows")
        cov = m.scatter / (m.n - 1)
        _check(cov, name)
        scores.append(_quadratic_score(m.mean, cov, m.n / n, features))
    return DiscriminantModel(list(features), scores[1] - scores[0])
