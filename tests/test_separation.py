"""Logistic fits exist only where no function of the predictors separates the classes."""

import numpy as np
import pytest

from courtline.ml import logistic, separation

X = np.arange(12.0)


def frame(spark, x, y, *more):
    columns = [np.asarray(c, float).tolist() for c in (y, x, *more)]
    return spark.createDataFrame(list(zip(*columns)), ["y", "x", "z"][:len(columns)])


@pytest.mark.parametrize("y, x", [
    (X > 5, X),  # Complete separation.
    (X > 5, [0, 1, 2, 3, 4, 5, 5, 7, 8, 9, 10, 11]),  # Both classes on the border.
    (X % 2, np.where(X < 10, 0, X % 2)),  # A value that only one class has.
    (X > 5, 1e-6 * X + 1000),
])
def test_separated_classes_have_no_fit(spark, y, x):
    with pytest.raises(logistic.Separated):
        logistic.fit(frame(spark, x, y), "y", ["x"])


def test_large_finite_coefficients_are_found(spark):
    x = np.concatenate([X, [5.001, 5.0]])
    y = np.concatenate([X > 5, [0, 1]])
    got = logistic.fit(frame(spark, x, y), "y", ["x"])
    p = 1 / (1 + np.exp(-(got.coefficients[0] + got.coefficients[1] * x)))
    assert abs(got.coefficients[1]) > 5
    assert abs((y - p).sum()) < 1e-4 and abs(((y - p) * x).sum()) < 1e-4


def test_collinear_predictors_share_their_effect(spark):
    y = np.array([0, 0, 1, 0, 1, 0, 1, 1, 0, 1, 1, 1])
    one = logistic.fit(frame(spark, X, y), "y", ["x"])
    two = logistic.fit(frame(spark, X, y, 3 * X + 1), "y", ["x", "z"])
    assert two.deviance == pytest.approx(one.deviance)
    assert two.coefficients[1] + 3 * two.coefficients[2] == pytest.approx(one.coefficients[1])


def test_one_separated_subset_is_named(spark):
    y = X > 5
    with pytest.raises(logistic.Separated, match="x"):
        logistic.fit_many(frame(spark, X, y, [1, 2] * 6), "y", [["z"], ["x", "z"]])


def test_existence_tells_why_there_is_no_fit(spark):
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(2, 200))
    noisy = a + b + draw.normal(size=200) > 0
    border = np.where(a > 0.5, True, np.where(a < 0.5, False, noisy))
    cases = [
        (noisy, a, b, "none", False), (a + 2 * b > 0.3, a, b, "complete", False), (noisy, a, 1e6 - 3 * a, "none", True),
        (np.append(a > 0, [True, False]), np.append(a, [0, 0]), np.append(b, [1, 1]), "partial", False),
        (border, np.where(abs(a) < 1, 0.5, a), b, None, False), (np.ones(5), a[:5], b[:5], "complete", False),
        ([1, 0], [2, 2], [1, 1], "none", True), ([], [], [], None, True), (np.tile(noisy, 3), 1e-4 * np.tile(a, 3) + 7, np.tile(b, 3), "none", False),
    ]
    rows = [(g, float(y), float(u), float(v)) for g, (ys, us, vs, *_) in enumerate(cases) for y, u, v in zip(ys, us, vs)]
    df = spark.createDataFrame(rows, "g int, y double, a double, b double").repartition(3).cache()
    found = separation.fit_existence(df, "y", ["a", "b"], "g", len(cases))
    fits = logistic.fit_groups(df, "y", ["a", "b"], "g", len(cases))
    for k, (case, got, fitted) in enumerate(zip(cases, found, fits)):
        if k != 4:
            assert (k, got.n, got.separation, got.dependent) == (k, len(case[0]), *case[3:])
        # Collinear predictors have a fit, but not a single one.
        assert (k, fitted is not None) == (k, got.separation == "none")
