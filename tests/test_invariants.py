"""Properties the match table must have whatever the input."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.plans.match_table import MATCH_TABLE_COLUMNS, SIDE_STEMS, match_features
from courtline.sources.schemas import NET_STATS_SCHEMA, POINTS_SCHEMA

SCORES = ["0-15", "15-0", "15-15", "30-15", "15-30", "40-15", "15-40", "30-40", "40-30",
          "40-40", "AD-40", "40-AD", "0-40", "30-30"]


def _made_up_log(seed: int, matches: int = 12):
    """Invented point and net rows: random serves and outcomes, every match finished."""
    rng = np.random.default_rng(seed)
    loaded = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    points, net = [], []
    for m in range(matches):
        no_ad = m % 4 == 0
        event = "NextGen_Finals" if no_ad else "Test_Open"
        match_id = f"2016{m + 1:02d}01-M-{event}-R32-Player_A{m}-Player_B{m}"
        for seq in range(1, int(rng.integers(40, 90)) + 1):
            first_in = int(rng.integers(0, 2))
            second = None if first_in else int(rng.integers(0, 2))
            flags = rng.integers(0, 2, size=6).astype(bool).tolist()
            score = "GM" if rng.uniform() < 0.2 else str(rng.choice(SCORES))
            points.append({
                "match_id": match_id, "point_seq": seq, "Pt": seq, "Set1": 0, "Set2": 0,
                "Gm1": 0, "Gm2": 0, "TB": int(rng.uniform() < 0.05),
                "Svr": int(rng.integers(1, 3)), "first_serve": "6", "second_serve": None,
                "X1stIn": first_in, "X2ndIn": second, "isAce": flags[0], "isUnret": flags[1],
                "isRallyWinner": flags[2], "isForced": flags[3], "isUnforced": flags[4],
                "isDouble": flags[5], "rallyCount": int(rng.integers(1, 20)),
                "PtWinner": int(rng.integers(1, 3)), "PtsAfter": score, "Notes": None,
                "ingested_at": loaded})
        points[-1]["PtsAfter"] = "GM"
        for player in (1, 2):
            played = int(rng.integers(1, 30))
            net.append({"match_id": match_id, "player": player, "row": "NetPoints",
                        "net_pts": played, "pts_won": int(rng.integers(0, played + 1)),
                        "net_winner": 0, "induced_forced": 0, "net_unforced": 0,
                        "passed_at_net": 0, "passing_shot_induced_forced": 0,
                        "total_shots": played * 3, "ingested_at": loaded})
    return points, net


def _frames(spark, points, net):
    p = spark.createDataFrame([tuple(r[f.name] for f in POINTS_SCHEMA.fields) for r in points],
                              POINTS_SCHEMA)
    n = spark.createDataFrame([tuple(r[f.name] for f in NET_STATS_SCHEMA.fields) for r in net],
                              NET_STATS_SCHEMA)
    return p, n


def _swap_sides(points, net):
    other = {1: 2, 2: 1}
    swapped_points = [dict(r, Svr=other[r["Svr"]], PtWinner=other[r["PtWinner"]])
                      for r in points]
    swapped_net = [dict(r, player=other[r["player"]]) for r in net]
    return swapped_points, swapped_net


def _by_match(df):
    return {r["match_id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_swapping_sides_swaps_columns_and_negates_differences(spark, seed):
    points, net = _made_up_log(seed)
    table = _by_match(match_features(*_frames(spark, points, net)))
    swapped = _by_match(match_features(*_frames(spark, *_swap_sides(points, net))))
    assert table and set(table) == set(swapped)
    diffs = [c for c in MATCH_TABLE_COLUMNS if c.lower().endswith("diff")]
    for match_id, row in table.items():
        other = swapped[match_id]
        for stem in SIDE_STEMS:
            for a, b in ((1, 2), (2, 1)):
                assert row[f"{stem}{a}"] == pytest.approx(other[f"{stem}{b}"], nan_ok=True), \
                    (match_id, stem)
        for col in diffs:
            if row[col] is not None:
                assert row[col] == pytest.approx(-other[col], abs=1e-9), (match_id, col)
        assert (row["winner"], row["loser"]) == (other["loser"], other["winner"])


def test_duplicated_columns_and_winner_pairs(spark, sf001):
    rows = jobs.match_table_build(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["winner"] + r["loser"] == 3
        assert r["retFstWondiff"] == pytest.approx(r["fstSvWonDiff"], nan_ok=True)
        assert r["retSndWondiff"] == pytest.approx(r["sndSvWonDiff"], nan_ok=True)
        assert r["bkWonDiff"] == pytest.approx(r["bkSaveDiff"], nan_ok=True)


def test_repartitioning_does_not_change_the_table(spark, sf0001):
    points = jobs.points_table(spark, sf0001)
    net = jobs.net_stats_table(spark, sf0001)
    a = sorted(tuple(r) for r in match_features(points, net).collect())
    b = sorted(tuple(r) for r in match_features(points.repartition(13, "Pt"),
                                                net.repartition(5)).collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return (x != x and y != y) or abs(x - y) <= 1e-9 * max(1.0, abs(x))
    return x == y


def test_match_table_plan_scans_points_once_without_python(spark, sf001):
    plan = jobs.match_table_build(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("points.parquet") == 1
    assert "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan


def test_cleaning_filters_reach_the_scan(spark, sf001):
    plan = jobs.season_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "StartsWith(match_id,2014)" in scan.replace(" ", "")
    assert "ReadSchema: struct<match_id:string,point_seq:bigint>" in scan


def test_label_matches_winner(spark, sf001):
    feats = jobs.difference_features(spark, sf001)
    table = jobs.match_table_build(spark, sf001).select("match_id", "winner")
    bad = feats.join(table, "match_id").where(
        (F.col("label") == 1.0) != (F.col("winner") == 1))
    assert bad.count() == 0


def test_corrected_match_table_differs_only_in_break_point_conventions(spark, sf001):
    original = jobs.match_table_build(spark, sf001).toPandas().set_index("match_id").sort_index()
    corrected = jobs.match_table_corrected(spark, sf001).toPandas().set_index("match_id") \
        .sort_index()
    assert list(corrected.columns) == list(original.columns)
    assert list(corrected.index) == list(original.index)
    break_cols = {"bkPtsSave1", "bkPtsSave2", "bkSavePct1", "bkSavePct2", "bkPtsWon1",
                  "bkPtsWon2", "bkWonDiff", "bkSaveDiff"}
    same = [c for c in original.columns if c not in break_cols]
    pd.testing.assert_frame_equal(corrected[same], original[same])
    no_ad = corrected.index.str.contains("NextGen_")
    for i, j in ((1, 2), (2, 1)):
        faced = corrected[f"bkPtFc{i}"]
        none = faced == 0
        assert corrected.loc[none, f"bkSavePct{i}"].isna().all()
        assert (corrected.loc[none, f"bkPtsSave{i}"] == 0).all()
        some = (faced > 0) & faced.notna()
        pd.testing.assert_series_equal(corrected.loc[some, f"bkSavePct{i}"],
                                       original.loc[some, f"bkSavePct{i}"])
        has_share = corrected[f"bkSavePct{j}"].notna()
        np.testing.assert_allclose(corrected.loc[has_share, f"bkPtsWon{i}"],
                                   100 - corrected.loc[has_share, f"bkSavePct{j}"])
    pd.testing.assert_frame_equal(corrected.loc[no_ad], original.loc[no_ad])
