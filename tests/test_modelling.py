"""Modelling jobs against brute-force NumPy, independent MLlib fits and SQL."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from courtline import jobs
from courtline.ml import discriminant, dominance, logistic, selection
from courtline.ml.moments import class_moments, moments
from courtline.operators.sampling import exact_split
from courtline.plans import modelling
from tests.frames import assert_matches_sql


def _random_rows(seed: int, n: int, p: int):
    """Made-up predictors and a 0/1 label drawn from a logistic model."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) * np.arange(1, p + 1)
    eta = 0.3 + x @ np.linspace(0.8, -0.5, p)
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(float)
    return x, y


def _frame(spark, x, y, partitions=3):
    names = [f"x{i}" for i in range(x.shape[1])]
    rows = [(float(yy), *map(float, xx)) for xx, yy in zip(x, y)]
    return spark.createDataFrame(rows, ["label", *names]).repartition(partitions), names


def test_moments_match_numpy(spark):
    x, y = _random_rows(1, 300, 4)
    df, names = _frame(spark, x, y)
    m = moments(df, ["label", *names])
    data = np.column_stack([y, x])
    centred = data - data.mean(axis=0)
    assert m.n == 300
    np.testing.assert_allclose(m.mean, data.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(m.scatter, centred.T @ centred, rtol=1e-10)
    per = class_moments(df, "label", names)
    for cls in (0.0, 1.0):
        part = x[y == cls]
        c = part - part.mean(axis=0)
        assert per[cls].n == len(part)
        np.testing.assert_allclose(per[cls].scatter, c.T @ c, rtol=1e-10)


def _rss(x, y, cols):
    a = np.column_stack([np.ones(len(y))] + [x[:, i] for i in cols])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    r = y - a @ beta
    return float(r @ r)


def test_best_subsets_and_forward_match_brute_force(spark):
    x, y = _random_rows(2, 250, 6)
    df, names = _frame(spark, x, y)
    m = moments(df, ["label", *names])
    path = selection.best_subsets(m, "label", names)
    tss = float(((y - y.mean()) ** 2).sum())
    for step in path:
        best = min(itertools.combinations(range(6), step.k), key=lambda c: _rss(x, y, c))
        assert step.predictors == [names[i] for i in best]
        assert step.rss == pytest.approx(_rss(x, y, best), rel=1e-9)
        assert step.bic == pytest.approx(
            250 * math.log(step.rss / tss) + (step.k + 1) * math.log(250), rel=1e-9)
    chosen = []
    for step in selection.forward_selection(m, "label", names):
        rest = [i for i in range(6) if i not in chosen]
        nxt = min(rest, key=lambda i: _rss(x, y, chosen + [i]))
        chosen.append(nxt)
        assert step.added == names[nxt]
        assert step.rss == pytest.approx(_rss(x, y, chosen), rel=1e-9)


def test_stacked_subset_scores_equal_single_solves():
    """Made-up moments with one predictor an exact copy of another."""
    rng = np.random.default_rng(5)
    data = rng.normal(size=(80, 5))
    data[:, 4] = data[:, 2]
    centred = data - data.mean(axis=0)
    names = ["label", "a", "b", "c", "c_copy"]
    m = selection.Moments(names, 80, data.mean(axis=0), centred.T @ centred)
    for k in range(1, 5):
        combos = list(itertools.combinations(names[1:], k))
        stacked = selection.rss_of_many(m, "label", combos)
        for combo, got in zip(combos, stacked):
            single = selection.rss_of(m, "label", combo)
            if single is None:
                assert got is None, combo
            else:
                assert got == pytest.approx(single, rel=1e-12, abs=1e-12)


def test_best_subsets_do_not_depend_on_chunk_size(monkeypatch):
    """Made-up moments with ties broken by candidate order."""
    rng = np.random.default_rng(8)
    data = rng.normal(size=(60, 8))
    centred = data - data.mean(axis=0)
    names = ["label"] + [f"x{i}" for i in range(7)]
    m = selection.Moments(names, 60, data.mean(axis=0), centred.T @ centred)
    whole = selection.best_subsets(m, "label", names[1:])
    monkeypatch.setattr(selection, "SCORE_CHUNK", 3)
    chunked = selection.best_subsets(m, "label", names[1:])
    assert [(s.k, s.predictors, s.rss) for s in chunked] == \
        [(s.k, s.predictors, s.rss) for s in whole]


def test_least_squares_coefficients_match_numpy(spark):
    x, y = _random_rows(3, 200, 3)
    df, names = _frame(spark, x, y)
    m = moments(df, ["label", *names])
    coefs = selection.least_squares(m, "label", names)
    a = np.column_stack([np.ones(200), x])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    got = [coefs["(Intercept)"]] + [coefs[n] for n in names]
    np.testing.assert_allclose(got, beta, rtol=1e-9, atol=1e-12)


def test_bic_choice_prefers_smallest_size_on_ties():
    steps = [selection.Step(k, [], 1.0, b, 10) for k, b in ((1, -3.0), (2, -5.0), (3, -5.0))]
    assert selection.select_by_bic(steps).k == 2


def _glr(df, names):
    assembled = VectorAssembler(inputCols=names, outputCol="f").transform(df)
    return GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label",
                                       featuresCol="f", maxIter=100, tol=1e-12).fit(assembled)


def test_logistic_matches_mllib(spark):
    x, y = _random_rows(4, 400, 3)
    df, names = _frame(spark, x, y)
    fit = logistic.fit(df, "label", names)
    ref = _glr(df, names)
    assert fit.converged
    np.testing.assert_allclose(fit.coefficients[1:], ref.coefficients.toArray(), rtol=1e-6)
    assert fit.coefficients[0] == pytest.approx(ref.intercept, rel=1e-6)
    summary = ref.summary
    # MLlib lists the intercept last.
    se = summary.coefficientStandardErrors
    np.testing.assert_allclose(fit.std_errors, [se[-1]] + se[:-1], rtol=1e-5)
    assert fit.deviance == pytest.approx(summary.deviance, rel=1e-8)
    assert fit.null_deviance == pytest.approx(summary.nullDeviance, rel=1e-8)
    assert fit.aic == pytest.approx(summary.aic, rel=1e-8)
    pv = summary.pValues
    rows = fit.summary_rows()
    np.testing.assert_allclose([r[4] for r in rows], [pv[-1]] + pv[:-1], rtol=1e-5, atol=1e-12)


def test_batched_fits_equal_separate_fits(spark):
    x, y = _random_rows(5, 300, 3)
    df, names = _frame(spark, x, y)
    subsets = [[names[0]], [names[1], names[2]], names]
    together = logistic.fit_many(df, "label", subsets)
    for subset, fit in zip(subsets, together):
        alone = logistic.fit(df, "label", subset)
        np.testing.assert_allclose(fit.coefficients, alone.coefficients, rtol=1e-9)
        assert fit.deviance == pytest.approx(_glr(df, subset).summary.deviance, rel=1e-8)


def test_dominance_sums_to_full_r2(spark):
    x, y = _random_rows(6, 300, 4)
    df, names = _frame(spark, x, y)
    result = dominance.analyse(df, "label", names)
    full = 1 - _glr(df, names).summary.deviance / _glr(df, names).summary.nullDeviance
    assert sum(result.general(n) for n in names) == pytest.approx(full, rel=1e-8)
    # One submodel checked against a separate MLlib fit.
    sub = _glr(df, names[:2]).summary
    assert result.r2[frozenset(names[:2])] == pytest.approx(1 - sub.deviance / sub.nullDeviance,
                                                            rel=1e-7)
    ranks = [r[2] for r in result.ranking()]
    assert sorted(ranks) == [1, 2, 3, 4]


def _qda_scores(x, y, point, pooled: bool):
    scores = []
    n = len(y)
    s_pool = sum(((x[y == c] - x[y == c].mean(0)).T @ (x[y == c] - x[y == c].mean(0)))
                 for c in (0.0, 1.0)) / (n - 2)
    for c in (0.0, 1.0):
        part = x[y == c]
        mu = part.mean(0)
        cov = s_pool if pooled else np.cov(part, rowvar=False)
        d = point - mu
        score = math.log(len(part) / n) - 0.5 * d @ np.linalg.solve(cov, d)
        if not pooled:
            score -= 0.5 * np.linalg.slogdet(cov)[1]
        scores.append(score)
    return 1.0 if scores[1] > scores[0] else 0.0


@pytest.mark.parametrize("kind", ["lda", "qda"])
def test_discriminant_predictions_match_numpy(spark, kind):
    x, y = _random_rows(7, 300, 3)
    df, names = _frame(spark, x, y)
    fitter = discriminant.fit_lda if kind == "lda" else discriminant.fit_qda
    model = fitter(df, "label", names)
    tx, ty = _random_rows(8, 80, 3)
    test, _ = _frame(spark, tx, ty, partitions=2)
    got = [r["prediction"] for r in model.transform(test).orderBy(*names).collect()]
    order = np.lexsort(tx.T[::-1])
    expected = [_qda_scores(x, y, tx[i], kind == "lda") for i in order]
    assert got == expected


def test_singular_covariance_is_refused(spark):
    rows = [(float(i % 2), float(i), 2.0 * i) for i in range(20)]
    df = spark.createDataFrame(rows, ["label", "a", "b"])
    with pytest.raises(discriminant.SingularCovariance):
        discriminant.fit_lda(df, "label", ["a", "b"])


MODEL_SQL = [
    ("difference_features", modelling.DIFFERENCE_FEATURES_SQL, ["match_id"]),
    ("individual_features", modelling.INDIVIDUAL_FEATURES_SQL, ["match_id"]),
    ("train_test_split", modelling.TRAIN_TEST_SPLIT_SQL, ["match_id"]),
]


@pytest.mark.parametrize("name,statement,key", MODEL_SQL, ids=[c[0] for c in MODEL_SQL])
def test_model_inputs_match_sql(spark, sf001, name, statement, key):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), statement, sf001, key)


def test_split_is_exact_and_independent_of_partitioning(spark):
    ids = spark.createDataFrame([(f"m{i:05d}",) for i in range(1001)], ["match_id"])
    a = {r["match_id"]: r["is_train"] for r in
         exact_split(ids.repartition(7), "match_id", 0.8, "10000").collect()}
    b = {r["match_id"]: r["is_train"] for r in
         exact_split(ids.coalesce(1), "match_id", 0.8, "10000").collect()}
    assert a == b
    assert sum(a.values()) == 800
    hinted = exact_split(ids, "match_id", 0.8, "10000")
    shuffled = exact_split(ids, "match_id", 0.8, "10000", max_broadcast_buckets=1)

    def forced_broadcast(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert forced_broadcast(hinted) and not forced_broadcast(shuffled)
    assert {r["match_id"]: r["is_train"] for r in shuffled.collect()} == a


def test_selection_jobs_agree_with_moments_on_training_rows(spark, sf001):
    best = jobs.best_subsets(spark, sf001).orderBy("k").collect()
    assert [r["k"] for r in best] == list(range(1, 14))
    assert all(r["predictors"] == [p for p in modelling.DIFFERENCE_PREDICTORS
                                   if p in r["predictors"]] for r in best)
    assert all(a["rss"] >= b["rss"] - 1e-9 for a, b in zip(best, best[1:]))
    coefs = jobs.select_by_bic(spark, sf001).collect()
    k = min(best, key=lambda r: (r["bic"], r["k"]))["k"]
    assert {r["k"] for r in coefs} == {k}
    assert len(coefs) == k + 1


def test_final_model_report_and_dominance(spark, sf001):
    report = jobs.final_model_report(spark, sf001).toPandas()
    assert list(report["term"]) == ["(Intercept)"] + modelling.FINAL_PREDICTORS
    r2_full = 1 - report["residual_deviance"][0] / report["null_deviance"][0]
    assert report["aic"][0] == pytest.approx(report["residual_deviance"][0] + 14)
    dom = jobs.predictor_dominance(spark, sf001).toPandas()
    assert dom["dominance"].sum() == pytest.approx(r2_full, rel=1e-6)
    assert sorted(dom["rank"]) == list(range(1, 7))


def test_classifier_errors_agree_with_predictions(spark, sf001):
    errors = jobs.final_model_errors(spark, sf001).first()
    preds = jobs.logistic_predictions(spark, sf001).toPandas()
    assert errors["n_test"] == len(preds)
    assert errors["Logistic"] == pytest.approx(
        round(float((preds["prediction"] != preds["label"]).mean()), 5))
    lda = jobs.lda_fit(spark, sf001).toPandas()
    assert errors["LDA"] == pytest.approx(round(float((lda["prediction"] != lda["label"]).mean()), 5))
    assert 0.0 <= errors["DecisionTree"] <= 1.0


def test_feature_set_comparison_shape(spark, sf001):
    rows = {r["feature_set"]: r for r in jobs.feature_set_comparison(spark, sf001).collect()}
    assert set(rows) == {"Difference Only", "Individual Stats"}
    assert 1 <= rows["Difference Only"]["nVar"] <= 13
    assert 1 <= rows["Individual Stats"]["nVar"] <= 26
    for r in rows.values():
        for c in ("Logistic", "LDA", "QDA", "DecisionTree"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0
