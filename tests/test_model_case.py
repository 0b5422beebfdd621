"""A twelve-row model case whose fits were worked out independently.

The rows are made up for the test: two predictors and a 0/1 label. The
expected residual sums of squares, BIC values, logistic deviances,
coefficients, standard errors, dominance values and class probabilities were
computed outside this library and are given to six decimals.
"""

import math

import pytest

from courtline.ml import discriminant, dominance, logistic, selection, tree
from courtline.ml.moments import moments

LABEL_0 = [(-3, 1), (-2, -1), (-2, 2), (-1, 0), (0, 3), (2, 1)]
LABEL_1 = [(-1, 1), (0, -2), (1, 2), (2, -1), (3, 0), (4, -2)]
TEST_ROWS = [(-2, 0), (1, 3), (0, -1), (3, 1)]

# Subset: RSS, BIC (None for the empty model), logistic deviance, McFadden R².
SUBSETS = {
    (): (3.0, None, 16.635532, 0.0),
    ("x1",): (1.923445, -0.364120, 11.657975, 0.299212),
    ("x2",): (2.441860, 2.499589, 14.249582, 0.143425),
    ("x1", "x2"): (1.744387, 0.948213, 10.454159, 0.371577),
}

# Probability of label 1 on the test rows: logistic, LDA, QDA.
PROBABILITIES = [(0.194486, 0.194373, 0.151973), (0.335772, 0.319663, 0.257012),
                 (0.660429, 0.614332, 0.659126), (0.873842, 0.833841, 0.807979)]

TOL = dict(abs=2e-6)


@pytest.fixture(scope="module")
def train(spark):
    rows = [(float(a), float(b), 0.0) for a, b in LABEL_0] + \
        [(float(a), float(b), 1.0) for a, b in LABEL_1]
    return spark.createDataFrame(rows, "x1 double, x2 double, label double").repartition(3)


@pytest.fixture(scope="module")
def test_rows(spark):
    return spark.createDataFrame([(float(a), float(b)) for a, b in TEST_ROWS],
                                 "x1 double, x2 double").coalesce(1)


def test_least_squares_subsets_and_bic(train):
    m = moments(train, ["label", "x1", "x2"])
    tss = selection.rss_of(m, "label", [])
    assert tss == pytest.approx(3.0, **TOL)
    for cols, (rss, bic, _, _) in SUBSETS.items():
        assert selection.rss_of(m, "label", list(cols)) == pytest.approx(rss, **TOL)
        if bic is not None:
            got = selection.bic(m.n, selection.rss_of(m, "label", list(cols)), tss, len(cols))
            assert got == pytest.approx(bic, **TOL)
    path = selection.best_subsets(m, "label", ["x1", "x2"])
    assert [s.predictors for s in path] == [["x1"], ["x1", "x2"]]
    assert selection.select_by_bic(path).predictors == ["x1"]


def test_logistic_fits_of_every_subset(train):
    for cols, (_, _, deviance, r2) in SUBSETS.items():
        if not cols:
            continue
        fit = logistic.fit(train, "label", list(cols))
        assert fit.deviance == pytest.approx(deviance, **TOL)
        assert fit.null_deviance == pytest.approx(SUBSETS[()][2], **TOL)
        assert fit.r2_mcfadden == pytest.approx(r2, **TOL)
    full = logistic.fit(train, "label", ["x1", "x2"])
    assert list(full.coefficients) == pytest.approx([0.133970, 0.777544, -0.531236], **TOL)
    assert list(full.std_errors) == pytest.approx([0.816418, 0.489296, 0.521481], **TOL)


def test_general_dominance(train):
    result = dominance.analyse(train, "label", ["x1", "x2"])
    assert result.general("x1") == pytest.approx(0.263682, **TOL)
    assert result.general("x2") == pytest.approx(0.107895, **TOL)
    assert [r[0] for r in sorted(result.ranking(), key=lambda r: r[2])] == ["x1", "x2"]


def _sigmoid(v: float) -> float:
    return 1.0 / (1.0 + math.exp(-v))


def test_class_probabilities_of_the_three_models(train, test_rows):
    cols = ["x1", "x2"]
    logit = logistic.fit(train, "label", cols)
    lda = discriminant.fit_lda(train, "label", cols)
    qda = discriminant.fit_qda(train, "label", cols)
    got = test_rows.select(logit.probability().alias("logistic"),
                           lda.score_diff.alias("lda"), qda.score_diff.alias("qda")).collect()
    for row, (p_logit, p_lda, p_qda) in zip(got, PROBABILITIES):
        assert row["logistic"] == pytest.approx(p_logit, **TOL)
        assert _sigmoid(row["lda"]) == pytest.approx(p_lda, **TOL)
        assert _sigmoid(row["qda"]) == pytest.approx(p_qda, **TOL)


def test_tree_finds_the_split_that_parts_the_labels(spark):
    # The label is 1 from x1 = 20 on; x2 says nothing about it.
    rows = [(float(x), float(x % 2), float(x >= 20)) for x in range(40)]
    train = spark.createDataFrame(rows, "x1 double, x2 double, label double").repartition(3)
    fit = tree.fit_tree(train, "label", ["x1", "x2"])
    assert (fit.depth, fit.num_nodes) == (1, 3)
    new = spark.createDataFrame([(-5.0, 1.0), (19.0, 0.0), (20.0, 1.0), (99.0, 0.0)], "x1 double, x2 double")
    assert {r["x1"]: r["prediction"] for r in fit.transform(new).collect()} == {-5.0: 0, 19.0: 0, 20.0: 1, 99.0: 1}
