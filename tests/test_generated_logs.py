"""Generated inputs: the match table equals its SQL statement, and the split stays exact.

Hypothesis invents small logs (made up for the test) with the awkward parts
of real charting data: missing second-serve and outcome flags, unknown and
blank scores, tiebreak points, no-ad event ids, team events, seasons out of
range, retirement notes, repeated and one-sided net rows. For each log the
Spark plan and the table-at-a-time SQL must give the same table.
"""

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings, target
from hypothesis import strategies as st

from courtline.operators.sampling import exact_split
from courtline.plans.match_table import MATCH_TABLE_SQL, match_features
from courtline.sources.schemas import NET_STATS_SCHEMA, POINTS_SCHEMA
from tests.frames import assert_frames_match

LOADED = dt.datetime(2024, 1, 1)
# Mostly ids that pass cleaning, with one of each rejected kind.
IDS = ["20160101-M-Open-R32-A-B", "20170505-M-NextGen_Finals-RR-C-D", "20150303-M-Open-SF-K-L",
       "20140707-M-Open-F-M-N", "20181212-M-NextGen_Finals-F-O-P", "20190404-M-Open-QF-Q-R",
       "20190909-M-Laver_Cup-X-E-F", "20131231-M-Open-F-G-H", "20181111-M-Davis_Cup-X-I-J"]
SCORES = ["0-15", "15-0", "30-15", "15-40", "30-40", "40-40", "AD-40", "40-AD", "0-40",
          "40-15", "GM", "", None]

point = st.fixed_dictionaries({
    "Svr": st.sampled_from([1, 2]),
    "PtWinner": st.sampled_from([1, 2]),
    "PtsAfter": st.sampled_from(SCORES),
    "TB": st.sampled_from([0, 0, 0, 1]),
    "X1stIn": st.sampled_from([0, 1]),
    "X2ndIn": st.sampled_from([None, 0, 1]),
    "isAce": st.sampled_from([False, True, None]),
    "isDouble": st.sampled_from([False, True]),
    "isUnret": st.sampled_from([False, True]),
    "isRallyWinner": st.sampled_from([False, True, None]),
    "isForced": st.sampled_from([False, True]),
    "isUnforced": st.sampled_from([False, True, None]),
    "Notes": st.sampled_from([None] * 6 + ["retired", "may RETIRE later"]),
})

match = st.tuples(
    st.sampled_from(IDS),
    st.lists(point, min_size=1, max_size=24),
    st.sampled_from([True, True, True, False]),  # last point finishes a game
    st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 9), st.integers(0, 9),
                       st.sampled_from(["NetPoints", "NetPoints", "Other"])),
             min_size=1, max_size=4),
)


def _log(matches):
    points, net, seen = [], [], set()
    for match_id, pts, finished, nets in matches:
        if match_id in seen:
            continue
        seen.add(match_id)
        for seq, p in enumerate(pts, start=1):
            points.append(dict(p, match_id=match_id, point_seq=seq, ingested_at=LOADED))
        if finished:
            points[-1]["PtsAfter"] = "GM"
            points[-1]["Notes"] = None
        players = {}
        for player, played, won, kind in nets:
            if kind == "NetPoints":
                # One set of numbers per player; repeats of it are allowed.
                played, won = players.setdefault(player, (played, min(won, played)))
            net.append({"match_id": match_id, "player": player, "row": kind,
                        "net_pts": played, "pts_won": won, "ingested_at": LOADED})
    return points, net


def _spark_frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def _pandas_frame(rows, schema):
    df = pd.DataFrame([{f.name: r.get(f.name) for f in schema.fields} for r in rows],
                      columns=[f.name for f in schema.fields])
    for f in schema.fields:
        kind = f.dataType.simpleString()
        if kind in ("int", "bigint"):
            df[f.name] = df[f.name].astype("Int64")
        elif kind == "boolean":
            df[f.name] = df[f.name].astype("boolean")
        elif kind == "timestamp":
            df[f.name] = pd.to_datetime(df[f.name])
        else:
            df[f.name] = df[f.name].astype(object)
    return df


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(match, min_size=1, max_size=8))
def test_match_table_equals_sql_on_generated_logs(spark, matches):
    points, net = _log(matches)
    actual = match_features(_spark_frame(spark, points, POINTS_SCHEMA),
                            _spark_frame(spark, net, NET_STATS_SCHEMA)).toPandas()
    con = duckdb.connect()
    con.register("points", _pandas_frame(points, POINTS_SCHEMA))
    con.register("net_stats", _pandas_frame(net, NET_STATS_SCHEMA))
    expected = con.execute(MATCH_TABLE_SQL).fetchdf()
    # Prefer logs that keep more matches, so the comparison covers more rows.
    target(float(len(actual)))
    assert_frames_match(actual, expected, ["match_id"])


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.integers(0, 3000), st.integers(1, 9), st.sampled_from(["10000", "7"]))
def test_split_is_exact_for_any_number_of_matches(spark, n, parts, seed):
    # Made-up match ids; the split needs only unique keys.
    ids = spark.range(n).selectExpr("concat('m', cast(id AS string)) AS match_id")
    a = {r[0]: r[1] for r in exact_split(ids.repartition(parts), "match_id", 0.8, seed).collect()}
    b = {r[0]: r[1] for r in exact_split(ids.coalesce(1), "match_id", 0.8, seed).collect()}
    assert a == b and len(a) == n
    assert sum(a.values()) == (8 * n) // 10
