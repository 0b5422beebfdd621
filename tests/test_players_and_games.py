"""Strength, form, games and lineage on small cases made up for the tests, and against their SQL."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.ml import logistic
from courtline.plans import games, lineage, modelling, players
from courtline.sources.schemas import MATCH_INFO_SCHEMA
from tests.frames import assert_frames_match, assert_matches_sql


def described(spark, matches):
    """Current match descriptions for (id, player 1, player 2, date)."""
    return spark.createDataFrame(matches, "match_id string, player1 string, player2 string, match_date string")


def exact_strength(results):
    names = sorted({p for pair in results for p in pair})
    at, n = {p: i for i, p in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for winner, loser in results:
        passed[at[winner], at[loser]] += 1
    lost = passed.sum(axis=0)
    passed = np.where(lost > 0, passed / np.maximum(lost, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("results", [
    [("a", "b")], [("a", "b"), ("b", "a")], [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("a", "d")],
    [("á", "b"), ("a", "b"), ("b", "c"), ("b", "c"), ("e", "f")],
    [tuple(random.Random(k).sample(range(30), 2)) for k in range(90)],
])
def test_strength_solves_its_equations(spark, results):
    results = [(f"p{w}", f"p{l}") for w, l in results]
    rows = [(f"m{i}", f" {w} ", l, "20150101") if i % 2 else (f"m{i}", l, w, "20150101") for i, (w, l) in enumerate(results)]
    winners = spark.createDataFrame([(f"m{i}", 1 if i % 2 else 2) for i in range(len(rows) + 2)], "match_id string, winner int")
    same = (f"m{len(rows)}", "self", "self ", "20150101")
    found = players.player_strength(winners, described(spark, [*rows, same])).collect()
    exact = exact_strength(results)
    assert {r.player for r in found} == set(exact)
    for r in found:
        assert r.strength == pytest.approx(exact[r.player], rel=1e-4)
        assert r.n_wins == sum(w == r.player for w, _ in results)
        assert r.n_matches == sum(r.player in pair for pair in results)
    assert [r.rank for r in sorted(found, key=lambda r: (-r.strength, r.player))] == list(range(1, len(found) + 1))


def test_strength_of_nobody(spark):
    winners = spark.createDataFrame([], "match_id string, winner int")
    assert players.player_strength(winners, described(spark, [])).count() == 0


def test_form_ignores_the_same_day(spark):
    stats = list(players.FORM_STATISTICS.values())
    # A player's side statistics are all the same number here.
    table = [("m1", 1, 10, 20), ("m2", 2, 30, None), ("m3", 1, 50, 60), ("m4", 2, 1, 1), ("m5", 1, 5, 5)]
    schema = "match_id string, winner int, " + ", ".join(f"{s}1 double, {s}2 double" for s in stats)
    rows = [(m, w, *[None if x is None else float(x) for _ in stats for x in (a, b)]) for m, w, a, b in table]
    info = described(spark, [("m1", "Ann", "Bo", "20150101"), ("m2", "Bo ", "Ann", "20150102"), ("m3", "Ann", "bo", "20150102"),
                             ("m4", "Bo", " Ann", "20150103")])
    found = {r.match_id: r for r in players.prematch_form(spark.createDataFrame(rows, schema), info).collect()}
    assert sorted(found) == ["m1", "m2", "m3", "m4"]
    assert [(found[m].n_prior1, found[m].n_prior2) for m in sorted(found)] == [(0, 0), (1, 1), (1, 0), (2, 3)]
    assert found["m1"].winDiff is None and found["m2"].winDiff == 10 and found["m3"].winDiff is None
    assert found["m4"].UEdiff == (20 + 30) / 2 - (10 + 50) / 2 and found["m4"].label == 0.0


def test_split_in_order_is_exact(spark):
    rows = [(f"{k:02d}é" if k % 2 else f"{k:02d}", f"2015010{k % 3}") for k in range(23)]
    df = spark.createDataFrame(rows, "match_id string, match_date string")
    for n in (0, 1, 2, 5, 22, 23):
        part = df.where(F.col("match_id") < f"{n:02d}")
        split = modelling.split_in_order(part, "match_date", "match_id")
        order = sorted(rows[:n], key=lambda r: (r[1], r[0].encode()))
        assert {r.match_id for r in split.train.collect()} == {r[0] for r in order[:int(0.8 * n)]}
        assert split.test.count() == n - int(0.8 * n)


def test_groups_are_fitted_as_if_alone(spark):
    draw = np.random.default_rng(2)
    rows = []
    for group, n in ((0, 60), (1, 90), (3, 8)):
        for _ in range(n):
            a, b = draw.normal(size=2) * (group + 1) + 5
            rows.append((group, float(a + draw.normal() * 3 > 5), float(a), float(b)))
    rows += [(4, 1.0, 1.0, 2.0), (4, 1.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "g int, label double, a double, b double")
    fits = logistic.fit_groups(df, "label", ["a", "b"], "g", 5)
    assert fits[2] is None and fits[4] is None
    for g in (0, 1):
        alone = logistic.fit(df.where(F.col("g") == g), "label", ["a", "b"])
        assert fits[g].coefficients == pytest.approx(alone.coefficients, rel=1e-6) and fits[g].n == alone.n
    split = modelling.Split(df, df)
    errors = modelling.grouped_errors(split, ["a", "b"], "g", 5)
    for g in (0, 1):
        own = df.where(F.col("g") == g)
        assert errors[g] == modelling.classifier_errors(modelling.Split(own, own), ["a", "b"])
    assert errors[2] == {"n_train": 0, "n_test": 0, "Logistic": None, "LDA": None, "QDA": None, "DecisionTree": None}
    assert errors[4]["Logistic"] is None and errors[4]["LDA"] is None and errors[4]["DecisionTree"] in (None, 0.0)


def duck(**tables):
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toPandas())
    return con


@pytest.mark.parametrize("stretch", [3, 4096])
def test_games_return_and_cross_stretches(spark, stretch):
    draw = random.Random(stretch)
    rows, seq = [], {}
    for k in range(300):
        match = draw.choice(["20150101-M-A", "20160101-M-NextGen_Finals"])
        seq[match] = seq.get(match, 0) + draw.choice([1, 1, 5])
        rows.append([match, seq[match], draw.choice([0, 0, 0, 0, 1]), draw.choice([None, 0]), 0, draw.choice([1, 1, 1, 2]), 0, draw.choice([1, 2]),
                     draw.choice([1, 2]), draw.choice(["15-0", "40-40", "40-AD", "GM", "15–0", "", None, "0-0"]), None])
    rows += [[m, n + 9, 0, 0, 0, 1, 0, 1, 1, "GM", None] for m, n in seq.items()]
    points = spark.createDataFrame(rows, "match_id string, point_seq long, TB int, Set1 int, Set2 int, Gm1 int, Gm2 int, Svr int, PtWinner int, "
                                         "PtsAfter string, Notes string").repartition(4)
    runs = {(r.match_id, r.point_seq): r.run for r in games.with_runs(points, ["TB", "Set1", "Set2", "Gm1", "Gm2"], "run", stretch).collect()}
    last = {}
    for row in sorted(rows, key=lambda r: r[:2]):
        state, start = last.get(row[0], (None, None))
        last[row[0]] = (row[2:7], start if state == row[2:7] else row[1])
        assert runs[row[0], row[1]] == last[row[0]][1]
    want = duck(points=points).execute(games.HOLD_SHARE_BY_SCORE_SQL).fetchdf()
    assert len(want) > 6
    assert_frames_match(games.hold_share_by_score(points).toPandas(), want, ["no_ad", "score"])


@pytest.mark.parametrize("name, sql", [
    ("match_source_audit", lineage.MATCH_SOURCE_AUDIT_SQL), ("hold_share_by_score", games.HOLD_SHARE_BY_SCORE_SQL)])
def test_jobs_equal_their_sql(spark, odd_dir, sf001, name, sql):
    for folder in (odd_dir, sf001):
        assert_matches_sql(getattr(jobs, name)(spark, folder), sql, folder, ["match_id"] if "audit" in name else ["no_ad", "score"])


def test_modelling_jobs_equal_their_sql(spark, sf001):
    assert_matches_sql(jobs.prematch_form(spark, sf001), players.PREMATCH_FORM_SQL, sf001, ["match_id"])
    corrected = jobs.individual_features_corrected(spark, sf001)
    assert len(corrected.columns) == 30
    assert_matches_sql(corrected, modelling.INDIVIDUAL_FEATURES_CORRECTED_SQL, sf001, ["match_id"])
    by_surface = jobs.surface_model_errors(spark, sf001).collect()
    assert sum(r.n_test for r in by_surface) == jobs.final_model_errors(spark, sf001).first().n_test


def test_a_match_may_lack_statistics(spark):
    points = spark.createDataFrame(
        [("20150101-M-A", 1, 0, 1, 1, 1, None, "GM", None), ("20150101-M-B", 1, 0, 1, 1, 1, 1, "GM", None), ("20150101-M-C", 1, 1, 1, 1, 1, 1, "GM", None),
         ("20150101-M-D", 1, 0, 1, 1, 0, 1, "GM", None), ("20150101-M-E", 1, 0, 1, 1, 1, 1, "GM", "He RETIRED")],
        "match_id string, point_seq long, TB int, Svr int, PtWinner int, X1stIn int, X2ndIn int, PtsAfter string, Notes string")
    net = spark.createDataFrame([("20150101-M-C", "NetPoints"), ("20150101-M-X", "Approach"), ("20150101-M-X", None)], "match_id string, row string")
    found = lineage.match_source_audit(points, net, spark.createDataFrame([], MATCH_INFO_SCHEMA))
    assert {r.match_id[-1]: (r.in_net, r.status, r.lost_at) for r in found.collect()} == {
        "A": (False, "kept", "second_serve_won"), "B": (False, "kept", "net_points"), "C": (True, "kept", "break_points"),
        "D": (False, "kept", "first_serve_won"), "E": (False, "retired", None), "X": (False, None, None)}
