"""Status histories, replayed scores, ratings, best subsets and new matches, on cases made up for the tests and against their SQL."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.ml import subsets
from courtline.plans import cleaning, games, history, modelling, players, statistics
from tests.frames import assert_frames_match, assert_matches_sql
from tests.test_players_and_games import described, duck


@pytest.mark.parametrize("name, sql, key", [
    ("match_status_history", history.MATCH_STATUS_HISTORY_SQL, ["match_id", "valid_from"]),
    ("score_replay_audit", games.SCORE_REPLAY_AUDIT_SQL, ["match_id"])])
def test_jobs_equal_their_sql(spark, odd_dir, sf001, name, sql, key):
    for folder in (odd_dir, sf001):
        assert_matches_sql(getattr(jobs, name)(spark, folder), sql, folder, key)


def test_history_follows_the_days_of_loading(spark):
    def at(day, hour=12):
        return dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)

    rows = [("20150101-M-A", 1, "GM", None, at(1, 23)), ("20150101-M-A", 2, "15-0", None, at(2, 0)), ("20150101-M-A", 4, "GM", None, at(4)),
            ("20150101-M-A", 3, "GM", "retired", at(5)), ("20150101-M-A", 5, "30-0", None, at(6, 1)), ("20150101-M-A", 6, "GM", None, at(6, 2)),
            ("20150101-M-A", 7, "0-15", "He Retired", at(7)), ("20120101-M-B", 1, "0-15", None, at(1)), ("20120101-M-B", 2, "GM", None, at(2))]
    points = spark.createDataFrame(rows, "match_id string, point_seq long, PtsAfter string, Notes string, ingested_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # Days stay those of UTC.
        found = {(r.match_id[-1], r.valid_from.day): (r.status, r.n_points) for r in history.match_status_history(points).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {("A", 1): ("kept", 1), ("A", 2): ("unfinished", 2), ("A", 4): ("kept", 3), ("A", 7): ("retired", 7), ("B", 1): ("out_of_years", 1)}


def made_up_points(spark):
    rows = spark.range(40).selectExpr("concat('2017-match-', id % 3) AS match_id", "id AS point_seq", "0 AS TB", "1 AS Svr", "1 AS PtWinner",
                                      "'15-0' AS PtsAfter", "'' AS Notes", "timestamp_seconds(id * 9000) AS ingested_at")
    return rows.localCheckpoint()


def test_history_does_not_sort_all_points(spark):
    plan = history.match_status_history(made_up_points(spark))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_points_are_not_sorted_to_join_what_stretches_carry(spark):
    points = made_up_points(spark)
    for found in (games.replayed_points(points, 4), games.with_runs(points, ["TB"], "game", 4)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_tasks_that_sort_points_grow_in_number(spark, monkeypatch):
    points = spark.range(400).selectExpr("'20150101-M-A' AS match_id", "id AS point_seq", "int(id / 9) AS TB")
    monkeypatch.setattr(games, "POINTS_TOGETHER", 10)
    plan = games.with_previous(points, ["TB"], "before", 4)._jdf.queryExecution().executedPlan().toString()
    assert ", 40), REPARTITION_BY_NUM" in plan


def test_scores_of_games_are_collected_without_sorting(spark):
    points = made_up_points(spark).selectExpr("*", "0 AS Set1", "0 AS Set2", "0 AS Gm1", "0 AS Gm2")
    plan = games.hold_share_by_score(points)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_rules_of_a_game():
    usual, no_ad = games.scores_after(False), games.scores_after(True)
    assert len(usual) == 36 and len(no_ad) == 32
    assert usual["0-0", True] == "15-0" and usual["30-15", False] == "30-30" and usual["40-30", True] == usual["15-40", False] == "GM"
    assert usual["40-40", True] == "AD-40" and usual["40-40", False] == "40-AD" and usual["40-AD", True] == usual["AD-40", False] == "40-40"
    assert no_ad["40-40", True] == no_ad["40-40", False] == "GM" and no_ad["30-40", True] == "40-40"


@pytest.mark.parametrize("stretch", [3, 4096])
def test_scores_are_replayed_across_stretches(spark, stretch):
    draw = random.Random(stretch)
    scores = [*games.GAME_SCORES, "GM", "GM", "15–0", "", None]
    rows, seq = [], {}
    for _ in range(500):
        match = draw.choice(["20150101-M-A", "20160101-M-NextGen_Finals", "20150101-M-Laver_Cup"])
        seq[match] = seq.get(match, 0) + draw.choice([1, 1, 5])
        rows.append((match, seq[match], draw.choice([0, 0, 0, 1]), draw.choice([1, 2]), draw.choice([1, 2]), draw.choice(scores), draw.choice([None, "let"])))
    points = spark.createDataFrame(rows, "match_id string, point_seq long, TB int, Svr int, PtWinner int, PtsAfter string, Notes string").repartition(4)
    want = duck(points=points).execute(games.SCORE_REPLAY_AUDIT_SQL).fetchdf()
    assert want.n_judged.min() > 20 and (want.n_wrong < want.n_judged).all()
    assert_frames_match(games.score_replay_audit(games.replayed_points(points, stretch)).toPandas(), want, ["match_id"])


def exact_shares(pairs):
    """Serve and return shares from the normal equations of all points."""
    names = sorted({p for server, receiver, *_ in pairs for p in (server, receiver)})
    at, n = {p: i for i, p in enumerate(names)}, len(names)
    mean = sum(won for *_, won in pairs) / sum(count for *_, count, _ in pairs)
    left, right = 100.0 * np.eye(2 * n), np.zeros(2 * n)
    for server, receiver, count, won in pairs:
        row = np.zeros(2 * n)
        row[at[server]], row[n + at[receiver]] = 1, -1
        left += count * np.outer(row, row)
        right += (won - mean * count) * row
    effects = np.linalg.solve(left, right)
    return {p: (100 * (mean + effects[i]), 100 * (1 - mean + effects[n + i])) for p, i in at.items()}


def test_serve_and_return_solve_their_equations(spark, sf001):
    names = [("20150101-M-A", "Ann", "Bo "), ("20150101-M-B", "Bo", "Cé"), ("20150101-M-C", "Cé", " Ann"), ("20150101-M-D", "Di", "Di "), ("20150101-M-E", "Ce", "Bo")]
    draw = random.Random(4)
    rows = [(m, k, draw.choice([1, 1, 2]) if m[-1] != "E" else 1, 1 if draw.random() < 0.7 else 2, "GM", None)
            for m in [*(m for m, *_ in names), "20150101-M-F"] for k in range(draw.choice([3, 400]))]
    points = spark.createDataFrame(rows, "match_id string, point_seq long, Svr int, PtWinner int, PtsAfter string, Notes string")
    info = described(spark, [(*row, "20150101") for row in names])
    for log, known in ((points, info), (jobs.points_table(spark, sf001), jobs._info_current(spark, sf001))):
        pairs = [tuple(r) for r in players.served_points(log, known).collect()]
        exact = exact_shares(pairs)
        found = players.player_serve_return(log, known).collect()
        assert {r.player for r in found} == set(exact)
        for r in found:
            assert (r.serve_pct, r.return_pct) == pytest.approx(exact[r.player], rel=1e-4)
            assert r.n_served == sum(p[2] for p in pairs if p[0] == r.player) and r.n_returned == sum(p[2] for p in pairs if p[1] == r.player)
    of_points = {(r.server, r.receiver): r.n for r in players.served_points(points, info).collect()}
    assert ("Ce", "Bo") in of_points and ("Bo", "Ce") not in of_points and ("Di", "Di") not in of_points
    assert players.player_serve_return(points.limit(0), info).count() == 0


@pytest.mark.parametrize("rows, dependent", [(200, False), (200, True), (7, False)])
def test_bounded_search_equals_all_subsets(rows, dependent):
    p = 13
    draw = np.random.default_rng(rows + dependent)
    x = draw.normal(size=(rows, p)) @ (np.eye(p) + 0.3 * draw.normal(size=(p, p)))
    if dependent:
        x[:, 3], x[:, 5] = x[:, 1] + x[:, 2], 7.0
    y = x[:, ::3].sum(axis=1) + 4 * draw.normal(size=rows) > 0
    data = np.column_stack([x, y])
    corr = subsets.correlations(np.cov(data.T))
    # The order in which predictors are tried must not matter.
    for path in (list(range(p)), list(draw.permutation(p))):
        found = subsets.best_of_each_size(corr, path)
        for k, chosen in enumerate(found, 1):
            assert len(set(chosen)) == k
            best = max(subsets.r_squared(corr, s) for s in itertools.combinations(range(p), k)) if k in (1, 2, 3, 6, 12, 13) else None
            assert best is None or subsets.r_squared(corr, chosen) == pytest.approx(best, abs=1e-9)


def test_selection_loss(spark, sf001):
    rows = jobs.forward_selection_loss(spark, sf001).orderBy("k").collect()
    steps = jobs.forward_selection(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 27)) and all(len(set(r.best_predictors)) == r.k for r in rows)
    assert all(r.r2_best >= r.r2_forward for r in rows) and all(a.r2_best <= b.r2_best for a, b in itertools.pairwise(rows))
    assert rows[0].r2_best == rows[0].r2_forward and rows[-1].r2_best == rows[-1].r2_forward
    total = steps[0].rss / (1 - rows[0].r2_forward)
    assert [r.r2_forward for r in rows] == pytest.approx([1 - s.rss / total for s in steps], abs=1e-8)
    one_class = spark.createDataFrame([(1.0, 2.0, 3.0), (1.0, 5.0, 4.0)], "label double, a double, b double")
    for train in (one_class, one_class.limit(0)):
        assert [tuple(r) for r in modelling.selection_loss(spark, train, ["a", "b"]).collect()] == [(1, None, None, ["a"]), (2, None, None, ["a", "b"])]


def test_predictions_of_new_matches(spark, sf001):
    found = {r.match_id: r for r in jobs.export_match_predictions(spark, sf001).collect()}
    points = jobs.points_csv_ingest(spark, sf001)
    assert set(found) == {r.match_id for r in cleaning.match_status(points).where("status = 'kept'").collect()}
    estimates = {r.term: r.estimate for r in jobs.final_model_report(spark, sf001).collect()}
    values = {}
    for block in statistics.final_blocks():
        for r in statistics.block_table(points, block).collect():
            values.setdefault(r.match_id, {}).update(r.asDict())
    for match, r in found.items():
        own = [values[match].get(c) for c in modelling.FINAL_PREDICTORS]
        assert r.label == (values[match]["winner"] == 1)
        if None in own:
            assert r.probability is None and r.prediction is None
        else:
            score = estimates["(Intercept)"] + sum(estimates[c] * v for c, v in zip(modelling.FINAL_PREDICTORS, own))
            assert r.probability == pytest.approx(1 / (1 + np.exp(-score)), abs=1e-9) and r.prediction == (r.probability > 0.5)


def test_no_predictions_without_a_unique_fit(spark, sf001):
    draw = np.random.default_rng(3)
    rows = [(float(draw.random() < 0.5), *map(float, draw.normal(size=6))) for _ in range(60)]
    train = spark.createDataFrame(rows, ["label", *modelling.FINAL_PREDICTORS])
    points = jobs.points_csv_ingest(spark, sf001)
    dependent = train.withColumn("UEdiff", F.col("winDiff") * 2 + 1)
    for rows, fits in ((train, True), (dependent, False), (train.where("label = 1"), False), (train.withColumn("UEdiff", F.col("label")), False)):
        found = modelling.new_match_predictions(rows, points)
        assert (found.where("probability IS NOT NULL").count() > 0) == fits and found.count() > 0
