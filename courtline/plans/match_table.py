"""The match table: one row of 62 columns per clean match.

All point statistics come from one aggregate over the point log; net points
come from one aggregate over the net table. Both outputs are hash-partitioned
on ``match_id`` by their aggregates, so the inner join between them reuses
that partitioning (or becomes a broadcast join when adaptive execution
measures one side as small). A match missing from any statistic is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtline.plans.cleaning import CLEAN_YEARS, TEAM_EVENT_WORDS
from courtline.plans.net import NET_POINTS_SQL, net_points
from courtline.plans.statistics import (ACES_DOUBLE_FAULTS_SQL, BREAK_POINTS_SQL,
                                        FIRST_SERVE_IN_SQL, FIRST_SERVE_WON_SQL,
                                        FORCED_POINTS_SQL, MATCH_WINNER_SQL, POINTS_WON_SQL,
                                        SECOND_SERVE_WON_SQL, UNRETURNABLE_SERVES_SQL,
                                        WINNERS_ERRORS_SQL, match_statistics, point_blocks)

# Column order of the match table.
MATCH_TABLE_COLUMNS = [
    "match_id",
    "points1", "points2", "pointsPt1", "pointsPt2", "pointsDiff",
    "firstSvPct1", "firstSvPct2", "fstSvPctDiff",
    "fstSvWon1", "fstSvWon2", "fstSvWonDiff", "retFstWon1", "retFstWon2", "retFstWondiff",
    "sndSvWon1", "sndSvWon2", "sndSvWonDiff", "retSndWon1", "retSndWon2", "retSndWondiff",
    "aces1", "aces2", "df1", "df2", "acesDiff", "dfDiff",
    "win1", "win2", "UE1", "UE2", "winDiff", "UEdiff", "WUEratioDiff", "WUEratio1", "WUEratio2",
    "bkPtFc1", "bkPtFc2", "bkPtsSave1", "bkPtsSave2", "bkSavePct1", "bkSavePct2",
    "bkPtsWon1", "bkPtsWon2", "bkWonDiff", "bkSaveDiff", "bkPtFcDiff",
    "net_pts1", "net_pts2", "netPts_won1", "netPts_won2", "net_ptsPct1", "net_ptsPct2",
    "netPtsDiff",
    "forcedPointsWon1", "forcedPointsWon2", "forcedPointsDiff",
    "unRetSvr1", "unRetSvr2", "unRetDiff",
    "winner", "loser",
]

# The 21 per-side statistics, by stem; side i's column is stem + str(i).
SIDE_STEMS = [
    "points", "pointsPt", "firstSvPct", "fstSvWon", "retFstWon", "sndSvWon", "retSndWon",
    "aces", "df", "win", "UE", "WUEratio", "bkPtFc", "bkPtsSave", "bkSavePct", "bkPtsWon",
    "net_pts", "netPts_won", "net_ptsPct", "forcedPointsWon", "unRetSvr",
]


def match_features(points: DataFrame, net_stats: DataFrame, mode: str = "original",
                   years: Sequence[str] = CLEAN_YEARS,
                   words: Sequence[str] = TEAM_EVENT_WORDS) -> DataFrame:
    """The 62-column match table over the clean matches of ``points``.

    ``mode='original'`` keeps the original break-point conventions (saved
    share 0 when no break point was faced in advantage matches, and points
    won as 1 minus a percentage there); ``'corrected'`` uses null for 0/0 and
    100 minus the percentage everywhere.
    """
    stats = match_statistics(points, point_blocks(mode), years=years, words=words)
    net = net_points(net_stats)
    return stats.join(net, "match_id", "inner").select(*MATCH_TABLE_COLUMNS)


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.


def _sub(sql: str) -> str:
    return "(" + sql + ")"


# The match table: every block joined on match_id; a match absent from any
# block drops out.
MATCH_TABLE_SQL = """
SELECT pw.match_id,
  pw.points1, pw.points2, pw.pointsPt1, pw.pointsPt2, pw.pointsDiff,
  fi.firstSvPct1, fi.firstSvPct2, fi.fstSvPctDiff,
  fw.fstSvWon1, fw.fstSvWon2, fw.fstSvWonDiff, fw.retFstWon1, fw.retFstWon2, fw.retFstWondiff,
  sw.sndSvWon1, sw.sndSvWon2, sw.sndSvWonDiff, sw.retSndWon1, sw.retSndWon2, sw.retSndWondiff,
  ad.aces1, ad.aces2, ad.df1, ad.df2, ad.acesDiff, ad.dfDiff,
  we.win1, we.win2, we.UE1, we.UE2, we.winDiff, we.UEdiff, we.WUEratioDiff, we.WUEratio1,
  we.WUEratio2,
  bp.bkPtFc1, bp.bkPtFc2, bp.bkPtsSave1, bp.bkPtsSave2, bp.bkSavePct1, bp.bkSavePct2,
  bp.bkPtsWon1, bp.bkPtsWon2, bp.bkWonDiff, bp.bkSaveDiff, bp.bkPtFcDiff,
  np.net_pts1, np.net_pts2, np.netPts_won1, np.netPts_won2, np.net_ptsPct1, np.net_ptsPct2,
  np.netPtsDiff,
  fp.forcedPointsWon1, fp.forcedPointsWon2, fp.forcedPointsDiff,
  ur.unRetSvr1, ur.unRetSvr2, ur.unRetDiff,
  mw.winner, mw.loser
FROM """ + _sub(POINTS_WON_SQL) + """ pw
JOIN """ + _sub(FIRST_SERVE_IN_SQL) + """ fi USING (match_id)
JOIN """ + _sub(FIRST_SERVE_WON_SQL) + """ fw USING (match_id)
JOIN """ + _sub(SECOND_SERVE_WON_SQL) + """ sw USING (match_id)
JOIN """ + _sub(ACES_DOUBLE_FAULTS_SQL) + """ ad USING (match_id)
JOIN """ + _sub(WINNERS_ERRORS_SQL) + """ we USING (match_id)
JOIN """ + _sub(BREAK_POINTS_SQL) + """ bp USING (match_id)
JOIN """ + _sub(NET_POINTS_SQL) + """ np USING (match_id)
JOIN """ + _sub(FORCED_POINTS_SQL) + """ fp USING (match_id)
JOIN """ + _sub(UNRETURNABLE_SERVES_SQL) + """ ur USING (match_id)
JOIN """ + _sub(MATCH_WINNER_SQL) + """ mw USING (match_id)
"""

# The ten matches of lowest digest, the sample audit_sample draws.
AUDIT_SAMPLE_SQL = """
WITH mt AS (""" + MATCH_TABLE_SQL + """)
SELECT match_id FROM mt ORDER BY md5('10000:' || match_id), match_id LIMIT 10
"""
