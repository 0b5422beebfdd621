"""A hand-worked case: two short matches whose 62 statistics were computed by hand.

The point and net rows below are made up for the test. Match A uses
advantage scoring and B no-ad scoring; C to I are rejected by cleaning, one
for each rule. Every expected value was worked out from the rules, not taken
from a run of this code.
"""

import csv
import datetime as dt
import io
import math

import pytest

from courtline.plans.cleaning import match_status
from courtline.plans.match_table import match_features
from courtline.sources.schemas import NET_STATS_SCHEMA, POINTS_SCHEMA

# Made-up points; booleans as 0/1, empty cells missing.
POINTS_CSV = """\
match_id,point_seq,Svr,PtWinner,PtsAfter,TB,X1stIn,X2ndIn,isAce,isDouble,isUnret,isRallyWinner,isForced,isUnforced,Notes
20190101-M-Open-A,1,1,1,15-0,0,1,,1,0,0,0,0,0,
20190101-M-Open-A,2,1,1,30-0,0,1,,0,0,1,0,0,0,
20190101-M-Open-A,3,1,1,40-0,0,0,1,0,0,0,1,0,0,may retire
20190101-M-Open-A,4,1,2,40-15,0,0,0,0,1,0,0,0,0,
20190101-M-Open-A,5,1,1,GM,0,1,,0,0,0,0,1,0,
20190101-M-Open-A,6,2,1,0-15,0,1,,0,0,0,0,0,1,
20190101-M-Open-A,7,2,1,0-30,0,0,0,0,1,0,0,0,0,
20190101-M-Open-A,8,2,2,15-30,0,1,,1,0,0,0,0,0,
20190101-M-Open-A,9,2,1,15-40,0,0,1,0,0,0,1,0,0,
20190101-M-Open-A,10,2,2,30-40,0,1,,0,0,0,0,1,0,
20190101-M-Open-A,11,2,2,40-40,0,1,,0,0,0,0,0,1,
20190101-M-Open-A,12,2,2,AD-40,0,0,1,0,0,0,1,0,0,
20190101-M-Open-A,13,2,1,40-40,0,1,,0,0,0,0,0,1,
20190101-M-Open-A,14,2,1,40-AD,0,1,,0,0,0,0,1,0,
20190101-M-Open-A,15,2,1,GM,0,0,1,0,0,0,0,0,1,
20181106-M-NextGen_Finals-B,1,1,2,0-15,0,1,,0,0,0,0,0,1,
20181106-M-NextGen_Finals-B,2,1,2,0-30,0,0,0,0,1,0,0,0,0,
20181106-M-NextGen_Finals-B,3,1,2,0-40,0,1,,0,0,0,1,0,0,
20181106-M-NextGen_Finals-B,4,1,1,15-40,0,1,,1,0,0,0,0,0,
20181106-M-NextGen_Finals-B,5,1,1,30-40,0,0,1,0,0,0,0,1,0,
20181106-M-NextGen_Finals-B,6,1,1,40-40,0,1,,0,0,1,0,0,0,
20181106-M-NextGen_Finals-B,7,1,2,GM,0,1,,0,0,0,0,1,0,
20181106-M-NextGen_Finals-B,8,2,2,15-0,0,1,,1,0,0,0,0,0,
20181106-M-NextGen_Finals-B,9,2,2,30-0,0,0,1,0,0,0,1,0,0,
20181106-M-NextGen_Finals-B,10,2,2,40-0,0,1,,0,0,1,0,0,0,
20181106-M-NextGen_Finals-B,11,2,2,GM,0,1,,0,0,0,0,0,1,
20170203-M-Davis_Cup-C,1,1,1,GM,0,1,,1,0,0,0,0,0,
20170922-M-Laver_Cup-D,1,1,1,GM,0,1,,1,0,0,0,0,0,
20131231-M-Open-E,1,1,1,GM,0,1,,1,0,0,0,0,0,
20200101-M-Open-F,1,1,1,GM,0,1,,1,0,0,0,0,0,
20160101-M-Open-G,1,1,1,GM,0,1,,1,0,0,0,0,0,Player RETIRED
20160102-M-Open-H,1,1,1,15-0,0,1,,1,0,0,0,0,0,
20160103-M-Open-I,1,1,1,,0,1,,1,0,0,0,0,0,
"""

# Made-up net rows: A's rows repeat, one row is of another kind, B has one player.
NET_CSV = """\
match_id,player,row,net_pts,pts_won
20190101-M-Open-A,1,NetPoints,4,3
20190101-M-Open-A,2,NetPoints,2,1
20190101-M-Open-A,1,NetPoints,4,3
20190101-M-Open-A,2,NetPoints,2,1
20190101-M-Open-A,1,Other,9,9
20181106-M-NextGen_Finals-B,2,NetPoints,5,4
"""

A, B = "20190101-M-Open-A", "20181106-M-NextGen_Finals-B"

# Column, type, value for A, value for B, in the table's column order.
EXPECTED = [
    ("points1", "bigint", 10, 3), ("points2", "bigint", 5, 8),
    ("pointsPt1", "double", 66.7, 27.3), ("pointsPt2", "double", 33.3, 72.7),
    ("pointsDiff", "double", 33.4, -45.4),
    ("firstSvPct1", "double", 60, 71.428571), ("firstSvPct2", "double", 60, 75),
    ("fstSvPctDiff", "double", 0, -3.571429),
    ("fstSvWon1", "double", 100, 40), ("fstSvWon2", "double", 50, 100),
    ("fstSvWonDiff", "double", 50, -60),
    ("retFstWon1", "double", 50, 0), ("retFstWon2", "double", 0, 60),
    ("retFstWondiff", "double", 50, -60),
    ("sndSvWon1", "double", 50, 50), ("sndSvWon2", "double", 25, 100),
    ("sndSvWonDiff", "double", 25, -50),
    ("retSndWon1", "double", 75, 0), ("retSndWon2", "double", 50, 50),
    ("retSndWondiff", "double", 25, -50),
    ("aces1", "bigint", 1, 1), ("aces2", "bigint", 1, 1),
    ("df1", "bigint", 1, 1), ("df2", "bigint", 1, 0),
    ("acesDiff", "bigint", 0, 0), ("dfDiff", "bigint", 0, 1),
    ("win1", "bigint", 3, 1), ("win2", "bigint", 2, 3),
    ("UE1", "bigint", 1, 2), ("UE2", "bigint", 3, 0),
    ("winDiff", "bigint", 1, -2), ("UEdiff", "bigint", -2, 2),
    ("WUEratioDiff", "double", 0.35, -0.666667),
    ("WUEratio1", "double", 0.75, 0.333333), ("WUEratio2", "double", 0.4, 1),
    ("bkPtFc1", "bigint", 0, 4), ("bkPtFc2", "bigint", 3, 0),
    ("bkPtsSave1", "bigint", 0, 3), ("bkPtsSave2", "bigint", 2, 0),
    ("bkSavePct1", "double", 0, 75), ("bkSavePct2", "double", 66.666667, None),
    ("bkPtsWon1", "double", -65.666667, None), ("bkPtsWon2", "double", 1, 25),
    ("bkWonDiff", "double", -66.666667, None), ("bkSaveDiff", "double", -66.666667, None),
    ("bkPtFcDiff", "bigint", -3, 4),
    ("net_pts1", "bigint", 4, 0), ("net_pts2", "bigint", 2, 5),
    ("netPts_won1", "bigint", 3, 0), ("netPts_won2", "bigint", 1, 4),
    ("net_ptsPct1", "double", 75, 0), ("net_ptsPct2", "double", 50, 80),
    ("netPtsDiff", "double", 25, -80),
    ("forcedPointsWon1", "bigint", 2, 1), ("forcedPointsWon2", "bigint", 1, 1),
    ("forcedPointsDiff", "bigint", 1, 0),
    ("unRetSvr1", "bigint", 1, 1), ("unRetSvr2", "bigint", 0, 1),
    ("unRetDiff", "bigint", 1, 0),
    ("winner", "int", 1, 2), ("loser", "int", 2, 1),
]

STATUS = {A: "kept", B: "kept", "20170203-M-Davis_Cup-C": "team_event",
          "20170922-M-Laver_Cup-D": "team_event", "20131231-M-Open-E": "out_of_years",
          "20200101-M-Open-F": "out_of_years", "20160101-M-Open-G": "retired",
          "20160102-M-Open-H": "unfinished", "20160103-M-Open-I": "unfinished"}

INT_COLUMNS = {"point_seq", "Svr", "PtWinner", "TB", "X1stIn", "X2ndIn", "player", "net_pts",
               "pts_won"}
BOOL_COLUMNS = {"isAce", "isDouble", "isUnret", "isRallyWinner", "isForced", "isUnforced"}
LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(text):
    out = []
    for rec in csv.DictReader(io.StringIO(text)):
        row = {}
        for k, v in rec.items():
            if k in INT_COLUMNS:
                row[k] = int(v) if v != "" else None
            elif k in BOOL_COLUMNS:
                row[k] = v == "1"
            elif k == "Notes":
                row[k] = v or None
            else:
                row[k] = v
        out.append(row)
    return out


def _frame(spark, rows, schema):
    full = [tuple(r.get(f.name, LOADED if f.name == "ingested_at" else None)
                  for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _table(spark, points=None, net=None, mode="original"):
    p = _frame(spark, points if points is not None else _rows(POINTS_CSV), POINTS_SCHEMA)
    n = _frame(spark, net if net is not None else _rows(NET_CSV), NET_STATS_SCHEMA)
    return match_features(p, n, mode=mode)


def _close(got, want):
    if want is None:
        return got is None or (isinstance(got, float) and math.isnan(got))
    return got is not None and abs(got - want) <= 1e-6 * max(1.0, abs(want))


def _by_match(df):
    return {r["match_id"]: r.asDict() for r in df.collect()}


def test_cleaning_keeps_two_matches_and_names_each_rejection(spark):
    points = _frame(spark, _rows(POINTS_CSV), POINTS_SCHEMA)
    got = {r["match_id"]: r["status"] for r in match_status(points).collect()}
    assert got == STATUS


def test_match_table_equals_the_hand_worked_values(spark):
    table = _table(spark)
    assert table.columns == ["match_id"] + [c for c, _, _, _ in EXPECTED]
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    norm = {"integer": "int", "long": "bigint"}
    assert [norm.get(types[c], types[c]) for c, _, _, _ in EXPECTED] == \
        [t for _, t, _, _ in EXPECTED]
    rows = _by_match(table)
    assert set(rows) == {A, B}
    wrong = [(m, c, rows[m][c], want)
             for c, _, a, b in EXPECTED for m, want in ((A, a), (B, b))
             if not _close(rows[m][c], want)]
    assert not wrong, wrong


def test_corrected_mode_changes_only_the_advantage_match(spark):
    original = _by_match(_table(spark))
    corrected = _by_match(_table(spark, mode="corrected"))
    assert _close(corrected[A]["bkPtsWon1"], 33.333333)
    for c in ("bkSavePct1", "bkPtsWon2", "bkWonDiff", "bkSaveDiff"):
        assert corrected[A][c] is None, c
    changed = {"bkPtsWon1", "bkSavePct1", "bkPtsWon2", "bkWonDiff", "bkSaveDiff"}
    for c, _, _, _ in EXPECTED:
        assert _close(corrected[B][c], original[B][c]), c
        if c not in changed:
            assert _close(corrected[A][c], original[A][c]), c


def test_missing_first_serve_flag_makes_first_serve_share_missing(spark):
    points = _rows(POINTS_CSV)
    points[0]["X1stIn"] = None
    row = _by_match(_table(spark, points=points))[A]
    assert row["firstSvPct1"] is None and row["fstSvPctDiff"] is None
    assert _close(row["firstSvPct2"], 60)


def test_missing_second_serve_flag_makes_second_serve_shares_missing(spark):
    points = _rows(POINTS_CSV)
    points[15 + 8]["X2ndIn"] = None  # B's point 9
    row = _by_match(_table(spark, points=points))[B]
    for c in ("sndSvWon2", "retSndWon1", "sndSvWonDiff", "retSndWondiff"):
        assert row[c] is None, c


def test_match_without_any_second_serve_flag_leaves_the_table(spark):
    points = _rows(POINTS_CSV)
    for r in points:
        if r["match_id"] == B:
            r["X2ndIn"] = None
    assert set(_by_match(_table(spark, points=points))) == {A}


def test_net_rows_decide_whether_a_match_stays(spark):
    without_b = [r for r in _rows(NET_CSV) if r["match_id"] != B]
    assert set(_by_match(_table(spark, net=without_b))) == {A}
    repeated = _rows(NET_CSV) + [r for r in _rows(NET_CSV) if r["match_id"] == B]
    assert _by_match(_table(spark, net=repeated)) == _by_match(_table(spark))


def test_tiebreak_points_leave_only_break_point_columns_changed(spark):
    points = _rows(POINTS_CSV)
    for r in points[5:15]:  # A's points 6 to 15
        r["TB"] = 1
    changed = _by_match(_table(spark, points=points))[A]
    original = _by_match(_table(spark))[A]
    for c in ("bkPtFc2", "bkPtsSave2", "bkSavePct2"):
        assert changed[c] is None, c
    break_cols = {c for c, _, _, _ in EXPECTED if c.startswith("bk")}
    for c, _, _, _ in EXPECTED:
        if c not in break_cols:
            assert _close(changed[c], original[c]), c


@pytest.mark.parametrize("parts", [1, 4])
def test_repartitioned_rows_give_the_same_table(spark, parts):
    p = _frame(spark, _rows(POINTS_CSV), POINTS_SCHEMA).repartition(parts)
    n = _frame(spark, _rows(NET_CSV), NET_STATS_SCHEMA).repartition(parts)
    assert _by_match(match_features(p, n)) == _by_match(_table(spark))
