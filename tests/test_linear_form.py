"""Scores handed to Spark as SQL text keep every double exactly."""

import pytest
from pyspark.sql import functions as F

from courtline.functions.scalar import double_literal, linear_form

TRICKY = [0.1, 1 / 3, -2.5e17, 1e-300, 5e-324, 1.7976931348623157e308, -0.0, 123456789.0]


def test_double_literals_parse_back_exactly(spark):
    row = spark.range(1).select(*[F.expr(double_literal(v)).alias(f"v{i}")
                                  for i, v in enumerate(TRICKY)]).first()
    assert [row[f"v{i}"] for i in range(len(TRICKY))] == TRICKY


def test_non_finite_weights_are_refused():
    with pytest.raises(ValueError):
        double_literal(float("nan"))
    with pytest.raises(ValueError):
        double_literal(float("inf"))


def test_linear_form_equals_python_arithmetic(spark):
    weights, const = [0.1, -1 / 3, 2.5], 0.7
    df = spark.createDataFrame([(1, 2.0, 3), (4, -5.5, 0)], "a int, `b c` double, d long")
    got = [r[0] for r in df.select(linear_form(weights, ["a", "b c", "d"], const)).collect()]
    want = [const + 0.1 * 1 + (-1 / 3) * 2.0 + 2.5 * 3, const + 0.1 * 4 + (-1 / 3) * -5.5 + 0.0]
    assert got == pytest.approx(want, rel=1e-15)
