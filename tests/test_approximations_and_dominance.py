"""Approximate results keep their bounds, and dominance reports agree with cases worked by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.ml.dominance import Dominance
from courtline.plans import cleaning, exploration, modelling


def test_approximate_match_counts_are_within_five_percent(spark):
    sizes = {"2014": 20_000, "2016": 300, "2019": 1}
    ids = [spark.range(n).select(F.concat(F.lit(f"{year}0101-M-"), F.col("id")).alias("match_id")) for year, n in sizes.items()]
    points = ids[0].union(ids[1]).union(ids[2]).select("match_id", F.lit(1).alias("point_seq"), F.lit("GM").alias("PtsAfter"), F.lit(None).cast("string").alias("Notes"))
    found = {r.year: r.n_matches_approx for r in cleaning.matches_per_year_approx(points.union(points)).collect()}
    assert found.keys() == sizes.keys()
    for year, n in sizes.items():
        assert abs(found[year] - n) <= 0.05 * n


def test_approximate_quartiles_have_nearly_exact_ranks(spark):
    draw = np.random.default_rng(1)
    aces = [np.sort(draw.lognormal(size=4_000)) for _ in range(2)]
    rows = [(f"m{i}", "W" if i % 2 else "L", float(aces[i % 2][i // 2])) for i in range(8_000)]
    outcomes = spark.createDataFrame(rows, "match_id string, WL string, aces double").repartition(7)
    for accuracy in (100, 10_000):
        for r in exploration.outcome_quartiles_approx(outcomes, ["aces"], accuracy).collect():
            values = aces[r.WL == "W"]
            assert r.n == len(values)
            for share, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                assert got in values
                assert abs(np.searchsorted(values, got) + 1 - share * len(values)) <= len(values) / accuracy + 1


def test_full_dominance_report_of_a_worked_case(spark, monkeypatch):
    r2 = {"": 0.0, "a": 0.30, "b": 0.20, "c": 0.25, "ab": 0.40, "ac": 0.45, "bc": 0.50, "abc": 0.60}
    worked = Dominance(["a", "b", "c"], {frozenset(k): v for k, v in r2.items()})
    monkeypatch.setattr(modelling.dominance, "analyse", lambda *_: worked)
    rows = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0)], "label double, a double, b double, c double")
    found = {(r.predictor, r.other): r for r in modelling.dominance_pairs(spark, rows, ["a", "b", "c"]).collect()}
    assert len(found) == 6
    # Mean gains with no, one and two other predictors.
    gains = {"a": [0.30, (0.20 + 0.20) / 2, 0.10], "b": [0.20, (0.10 + 0.25) / 2, 0.15], "c": [0.25, (0.15 + 0.30) / 2, 0.20]}
    for (x, y), r in found.items():
        assert r.conditional == pytest.approx(gains[x]) and r.other_conditional == pytest.approx(gains[y])
        assert r.general_dominance == pytest.approx(sum(gains[x]) / 3)
        assert r.generally_dominates == (sum(gains[x]) > sum(gains[y]))
    verdicts = {pair: (r.conditionally_dominates, r.subsets_won, r.subsets, r.completely_dominates) for pair, r in found.items()}
    assert verdicts == {("a", "b"): (False, 1, 2, False), ("b", "a"): (False, 1, 2, False), ("a", "c"): (False, 1, 2, False),
                        ("c", "a"): (False, 1, 2, False), ("b", "c"): (False, 0, 2, False), ("c", "b"): (True, 2, 2, True)}
