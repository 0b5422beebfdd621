"""Per-match serve, return, rally and break-point statistics.

Each statistic is a ``Block``: aggregate expressions over the points of a
match, columns derived from those aggregates, and the condition under which
the block has a row for the match at all (a block computed over a subset of
points has no row when the subset is empty). A single block runs on its own
through ``block_table``; ``match_statistics`` runs them all in one
``groupBy('match_id')``, together with the cleaning flags, so the point log
is scanned once and shuffled once however many statistics are asked for.

Side ``i`` is 1 or 2 and ``j`` its opponent; every difference is side 1 minus
side 2. Counts over flags are missing when a contributing flag is missing,
and a side with no qualifying points gets nulls.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.aggregates import strict_count, strict_mean
from courtline.functions.scalar import ratio
from courtline.plans.cleaning import (CLEAN_POINTS_CTE, CLEAN_YEARS, TEAM_EVENT_WORDS,
                                      clean_condition, in_scope, last_point_flag_aggs)

SIDES = (1, 2)

# Scores of an advantage game that break-point counting keeps, and those of
# them on which the receiver holds a break point.
ADVANTAGE_KEPT_SCORES = ("0-40", "15-40", "30-40", "40-AD", "GM")
ADVANTAGE_BREAK_SCORES = ("0-40", "15-40", "30-40", "40-AD")
NO_AD_MARKER = "NextGen_"

MODES = ("original", "corrected")


@dataclass
class Block:
    name: str
    aggs: list[Column]
    derived: list[tuple[str, Column]]
    columns: list[str]
    present: Column | None = None
    needs: list[str] = field(default_factory=list)


def c(name: str) -> Column:
    return F.col(name)


def served(i: int) -> Column:
    return c("Svr") == i


def won_by(i: int) -> Column:
    return c("PtWinner") == i


def base_aggs() -> list[Column]:
    """Aggregates several blocks rely on: all points and points served per side."""
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(served(1)).alias("_served1"),
        F.count_if(served(2)).alias("_served2"),
    ]


def points_won_block() -> Block:
    derived = []
    for i in SIDES:
        derived.append((f"pointsPt{i}", F.bround(ratio(f"points{i}", "_n"), 3) * 100))
    derived.append(("pointsDiff", c("pointsPt1") - c("pointsPt2")))
    return Block(
        "points_won",
        [F.count_if(won_by(i)).alias(f"points{i}") for i in SIDES],
        derived,
        ["points1", "points2", "pointsPt1", "pointsPt2", "pointsDiff"])


def first_serve_in_block() -> Block:
    return Block(
        "first_serve_in",
        [(strict_mean(c("X1stIn"), served(i)) * 100).alias(f"firstSvPct{i}") for i in SIDES],
        [("fstSvPctDiff", c("firstSvPct1") - c("firstSvPct2"))],
        ["firstSvPct1", "firstSvPct2", "fstSvPctDiff"])


def _serve_won_block(name: str, rows: Column, stem: str, ret_stem: str,
                     diff: str, ret_diff: str, count_name: str) -> Block:
    held = (c("Svr") == c("PtWinner")).cast("int")
    aggs = [F.count_if(rows).alias(count_name)]
    aggs += [(F.avg(F.when(rows & served(i), held)) * 100).alias(f"{stem}{i}") for i in SIDES]
    derived = [
        (diff, c(f"{stem}1") - c(f"{stem}2")),
        (f"{ret_stem}1", 100 - c(f"{stem}2")),
        (f"{ret_stem}2", 100 - c(f"{stem}1")),
        (ret_diff, c(f"{ret_stem}1") - c(f"{ret_stem}2")),
    ]
    return Block(name, aggs, derived,
                 [f"{stem}1", f"{stem}2", diff, f"{ret_stem}1", f"{ret_stem}2", ret_diff],
                 present=c(count_name) > 0)


def first_serve_won_block() -> Block:
    """Over points whose first serve went in."""
    rows = F.coalesce(c("X1stIn") == 1, F.lit(False))
    return _serve_won_block("first_serve_won", rows, "fstSvWon", "retFstWon",
                            "fstSvWonDiff", "retFstWondiff", "_n_first_in")


def second_serve_won_block() -> Block:
    """Over points with a second serve; a double fault counts as lost."""
    rows = c("X2ndIn").isNotNull()
    return _serve_won_block("second_serve_won", rows, "sndSvWon", "retSndWon",
                            "sndSvWonDiff", "retSndWondiff", "_n_second")


def _side_counts(prefix: str, pred, side_total: str) -> tuple[list[Column], list]:
    aggs = [strict_count(pred(i)).alias(f"_{prefix}{i}") for i in SIDES]
    derived = [(f"{prefix}{i}", F.when(c(f"{side_total}{i}") > 0, c(f"_{prefix}{i}")))
               for i in SIDES]
    return aggs, derived


def aces_double_faults_block() -> Block:
    a_aggs, a_der = _side_counts("aces", lambda i: served(i) & c("isAce"), "_served")
    d_aggs, d_der = _side_counts("df", lambda i: served(i) & c("isDouble"), "_served")
    return Block(
        "aces_double_faults", a_aggs + d_aggs,
        a_der + d_der + [("acesDiff", c("aces1") - c("aces2")), ("dfDiff", c("df1") - c("df2"))],
        ["aces1", "aces2", "df1", "df2", "acesDiff", "dfDiff"])


def winners_errors_block() -> Block:
    aggs = []
    for i in SIDES:
        j = 3 - i
        aggs.append(strict_count((c("isRallyWinner") | c("isAce")) & won_by(i)).alias(f"win{i}"))
        aggs.append(strict_count(c("isUnforced") & won_by(j)).alias(f"UE{i}"))
    derived = [
        ("winDiff", c("win1") - c("win2")),
        ("UEdiff", c("UE1") - c("UE2")),
        ("WUEratio1", ratio("win1", c("win1") + c("UE1"))),
        ("WUEratio2", ratio("win2", c("win2") + c("UE2"))),
        ("WUEratioDiff", c("WUEratio1") - c("WUEratio2")),
    ]
    return Block("winners_errors", aggs, derived,
                 ["win1", "win2", "UE1", "UE2", "winDiff", "UEdiff",
                  "WUEratio1", "WUEratio2", "WUEratioDiff"])


def break_points_block(mode: str = "original") -> Block:
    """Break points faced, saved and won, under advantage or no-ad scoring.

    Only points outside tiebreaks count. Matches whose id contains the no-ad
    marker keep every such point and count deuce scores as break points;
    advantage matches keep only break-point scores and finished games.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    no_ad = c("match_id").contains(NO_AD_MARKER)
    score = c("PtsAfter")
    keep = F.coalesce((c("TB") == 0) & (no_ad | score.isin(*ADVANTAGE_KEPT_SCORES)),
                      F.lit(False))
    faced = F.when(no_ad, score.contains("-40") | score.contains("40-AD")) \
        .otherwise(score.isin(*ADVANTAGE_BREAK_SCORES))
    lost = (score == "GM") & (c("Svr") != c("PtWinner"))
    aggs = [F.count_if(keep).alias("_bk_kept")]
    derived = []
    for i in SIDES:
        aggs += [F.count_if(keep & served(i)).alias(f"_bk_kept{i}"),
                 strict_count(keep & served(i) & faced).alias(f"_bk_fc{i}"),
                 strict_count(keep & served(i) & lost).alias(f"_bk_lost{i}")]
    for i in SIDES:
        has = c(f"_bk_kept{i}") > 0
        fc, lst = c(f"_bk_fc{i}"), c(f"_bk_lost{i}")
        if mode == "original":
            save = F.when(no_ad, fc - lst).otherwise(F.when(fc == 0, F.lit(0)).otherwise(fc - lst))
            pct = F.when(no_ad, ratio((fc - lst) * 100, fc)) \
                .otherwise(F.when(fc == 0, F.lit(0.0)).otherwise(ratio((fc - lst) * 100, fc)))
        else:
            save = fc - lst
            pct = ratio((fc - lst) * 100, fc)
        derived += [(f"bkPtFc{i}", F.when(has, fc)),
                    (f"bkPtsSave{i}", F.when(has, save).cast("long")),
                    (f"bkSavePct{i}", F.when(has, pct))]
    for i in SIDES:
        j = 3 - i
        if mode == "original":
            won = F.when(no_ad, 100 - c(f"bkSavePct{j}")).otherwise(1 - c(f"bkSavePct{j}"))
        else:
            won = 100 - c(f"bkSavePct{j}")
        derived.append((f"bkPtsWon{i}", won.cast("double")))
    derived += [("bkWonDiff", c("bkSavePct1") - c("bkSavePct2")),
                ("bkSaveDiff", c("bkSavePct1") - c("bkSavePct2")),
                ("bkPtFcDiff", c("bkPtFc1") - c("bkPtFc2"))]
    return Block("break_points", aggs, derived,
                 ["bkPtFc1", "bkPtFc2", "bkPtsSave1", "bkPtsSave2", "bkSavePct1",
                  "bkSavePct2", "bkPtsWon1", "bkPtsWon2", "bkWonDiff", "bkSaveDiff",
                  "bkPtFcDiff"],
                 present=c("_bk_kept") > 0)


def forced_points_block() -> Block:
    aggs = [F.count_if(won_by(i)).alias(f"_won{i}") for i in SIDES]
    f_aggs, f_der = _side_counts("forcedPointsWon", lambda i: c("isForced") & won_by(i), "_won")
    return Block("forced_points", aggs + f_aggs,
                 f_der + [("forcedPointsDiff", c("forcedPointsWon1") - c("forcedPointsWon2"))],
                 ["forcedPointsWon1", "forcedPointsWon2", "forcedPointsDiff"])


def unreturnable_serves_block() -> Block:
    aggs, der = _side_counts("unRetSvr", lambda i: served(i) & c("isUnret"), "_served")
    return Block("unreturnable_serves", aggs,
                 der + [("unRetDiff", c("unRetSvr1") - c("unRetSvr2"))],
                 ["unRetSvr1", "unRetSvr2", "unRetDiff"])


def match_winner_block() -> Block:
    return Block("match_winner",
                 [F.max_by("PtWinner", "point_seq").alias("winner")],
                 [("loser", F.when(c("winner") == 1, F.lit(2)).otherwise(F.lit(1)))],
                 ["winner", "loser"])


def point_blocks(mode: str = "original") -> list[Block]:
    """All point-log blocks in the column order of the match table."""
    return [points_won_block(), first_serve_in_block(), first_serve_won_block(),
            second_serve_won_block(), aces_double_faults_block(), winners_errors_block(),
            break_points_block(mode), forced_points_block(), unreturnable_serves_block(),
            match_winner_block()]


def final_blocks() -> list[Block]:
    """The blocks that hold the predictors of the final model, and the winner."""
    return [first_serve_in_block(), second_serve_won_block(), winners_errors_block(), forced_points_block(),
            unreturnable_serves_block(), match_winner_block()]


def derived_layers(derived: Sequence[tuple[str, Column]]) -> list[dict[str, Column]]:
    """Group derived columns into layers that can each be added in one step.

    A column starts a new layer when its expression names a column of the
    layer being filled. Adding a layer with one ``withColumns`` call keeps
    plan analysis to a few passes instead of one per column.
    """
    layers: list[dict[str, Column]] = []
    current: dict[str, Column] = {}
    for name, expr in derived:
        text = str(expr)
        if any(re.search(rf"(?<![A-Za-z0-9_]){re.escape(n)}(?![A-Za-z0-9_])", text)
               for n in current):
            layers.append(current)
            current = {}
        current[name] = expr
    if current:
        layers.append(current)
    return layers


def match_statistics(points: DataFrame, blocks: Sequence[Block],
                     years: Sequence[str] = CLEAN_YEARS,
                     words: Sequence[str] = TEAM_EVENT_WORDS,
                     require_all: bool = True) -> DataFrame:
    """Run ``blocks`` over the clean matches of ``points`` in one aggregate.

    Returns ``match_id`` and every block's columns. With ``require_all`` a
    match must have a row in every block, as an inner join of the blocks
    would give.
    """
    agg_cols = base_aggs() + last_point_flag_aggs()
    for block in blocks:
        agg_cols += block.aggs
    table = (points.where(in_scope(years, words)).groupBy("match_id").agg(*agg_cols)
             .where(clean_condition()))
    for layer in derived_layers([d for block in blocks for d in block.derived]):
        table = table.withColumns(layer)
    if require_all:
        present = [block.present for block in blocks if block.present is not None]
        if present:
            table = table.where(reduce(lambda a, b: a & b, present))
    columns = ["match_id"] + [col for block in blocks for col in block.columns]
    return table.select(*columns)


def block_table(points: DataFrame, block: Block, **kwargs) -> DataFrame:
    """One statistic block over the clean matches, one row per match."""
    return match_statistics(points, [block], **kwargs)


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

# Points won: half-even rounding of the share to three places, done exactly
# on integers.
POINTS_WON_SQL = CLEAN_POINTS_CTE + """
, by_side AS (SELECT match_id, PtWinner AS side, count(*) AS n FROM clean GROUP BY 1, 2)
, tot AS (SELECT match_id, count(*) AS n FROM clean GROUP BY 1)
, wide AS (
    SELECT t.match_id, t.n, coalesce(a.n, 0) AS p1, coalesce(b.n, 0) AS p2
    FROM tot t
    LEFT JOIN by_side a ON a.match_id = t.match_id AND a.side = 1
    LEFT JOIN by_side b ON b.match_id = t.match_id AND b.side = 2
)
, q AS (
    SELECT *, (p1 * 1000) // n AS q1, (p1 * 1000) % n AS r1,
              (p2 * 1000) // n AS q2, (p2 * 1000) % n AS r2 FROM wide
)
, r AS (
    SELECT match_id, p1, p2,
      CAST(q1 + CASE WHEN 2 * r1 > n THEN 1 WHEN 2 * r1 = n THEN q1 % 2 ELSE 0 END AS DOUBLE)
          / 1000.0 * 100.0 AS pointsPt1,
      CAST(q2 + CASE WHEN 2 * r2 > n THEN 1 WHEN 2 * r2 = n THEN q2 % 2 ELSE 0 END AS DOUBLE)
          / 1000.0 * 100.0 AS pointsPt2
    FROM q
)
SELECT match_id, CAST(p1 AS BIGINT) AS points1, CAST(p2 AS BIGINT) AS points2,
       pointsPt1, pointsPt2, pointsPt1 - pointsPt2 AS pointsDiff
FROM r
"""

FIRST_SERVE_IN_SQL = CLEAN_POINTS_CTE + """
, g AS (SELECT match_id, Svr, avg(X1stIn) * 100 AS pct FROM clean GROUP BY 1, 2)
SELECT m.match_id, a.pct AS firstSvPct1, b.pct AS firstSvPct2, a.pct - b.pct AS fstSvPctDiff
FROM clean_matches m
LEFT JOIN g a ON a.match_id = m.match_id AND a.Svr = 1
LEFT JOIN g b ON b.match_id = m.match_id AND b.Svr = 2
"""

FIRST_SERVE_WON_SQL = CLEAN_POINTS_CTE + """
, rows_ AS (SELECT * FROM clean WHERE X1stIn = 1)
, g AS (SELECT match_id, Svr, avg(CASE WHEN Svr = PtWinner THEN 1 ELSE 0 END) * 100 AS pct
        FROM rows_ GROUP BY 1, 2)
SELECT m.match_id, a.pct AS fstSvWon1, b.pct AS fstSvWon2, a.pct - b.pct AS fstSvWonDiff,
       100 - b.pct AS retFstWon1, 100 - a.pct AS retFstWon2,
       (100 - b.pct) - (100 - a.pct) AS retFstWondiff
FROM (SELECT DISTINCT match_id FROM rows_) m
LEFT JOIN g a ON a.match_id = m.match_id AND a.Svr = 1
LEFT JOIN g b ON b.match_id = m.match_id AND b.Svr = 2
"""

SECOND_SERVE_WON_SQL = CLEAN_POINTS_CTE + """
, rows_ AS (SELECT * FROM clean WHERE X2ndIn IS NOT NULL)
, g AS (SELECT match_id, Svr, avg(CASE WHEN Svr = PtWinner THEN 1 ELSE 0 END) * 100 AS pct
        FROM rows_ GROUP BY 1, 2)
SELECT m.match_id, a.pct AS sndSvWon1, b.pct AS sndSvWon2, a.pct - b.pct AS sndSvWonDiff,
       100 - b.pct AS retSndWon1, 100 - a.pct AS retSndWon2,
       (100 - b.pct) - (100 - a.pct) AS retSndWondiff
FROM (SELECT DISTINCT match_id FROM rows_) m
LEFT JOIN g a ON a.match_id = m.match_id AND a.Svr = 1
LEFT JOIN g b ON b.match_id = m.match_id AND b.Svr = 2
"""

# A sum over flags is missing when any flag in the group is missing.
ACES_DOUBLE_FAULTS_SQL = CLEAN_POINTS_CTE + """
, g AS (
    SELECT match_id, Svr,
      CASE WHEN bool_or(isAce IS NULL) THEN NULL ELSE count(*) FILTER (WHERE isAce) END AS aces,
      CASE WHEN bool_or(isDouble IS NULL) THEN NULL ELSE count(*) FILTER (WHERE isDouble) END AS df
    FROM clean GROUP BY 1, 2
)
SELECT m.match_id, CAST(a.aces AS BIGINT) AS aces1, CAST(b.aces AS BIGINT) AS aces2,
       CAST(a.df AS BIGINT) AS df1, CAST(b.df AS BIGINT) AS df2,
       CAST(a.aces - b.aces AS BIGINT) AS acesDiff, CAST(a.df - b.df AS BIGINT) AS dfDiff
FROM clean_matches m
LEFT JOIN g a ON a.match_id = m.match_id AND a.Svr = 1
LEFT JOIN g b ON b.match_id = m.match_id AND b.Svr = 2
"""

WINNERS_ERRORS_SQL = CLEAN_POINTS_CTE + """
, flags AS (
    SELECT match_id,
      CASE WHEN (isRallyWinner OR isAce) AND PtWinner = 1 THEN 1
           WHEN NOT ((isRallyWinner OR isAce) AND PtWinner = 1) THEN 0 END AS w1,
      CASE WHEN (isRallyWinner OR isAce) AND PtWinner = 2 THEN 1
           WHEN NOT ((isRallyWinner OR isAce) AND PtWinner = 2) THEN 0 END AS w2,
      CASE WHEN isUnforced AND PtWinner = 2 THEN 1
           WHEN NOT (isUnforced AND PtWinner = 2) THEN 0 END AS u1,
      CASE WHEN isUnforced AND PtWinner = 1 THEN 1
           WHEN NOT (isUnforced AND PtWinner = 1) THEN 0 END AS u2
    FROM clean
)
, s AS (
    SELECT match_id,
      CASE WHEN bool_or(w1 IS NULL) THEN NULL ELSE sum(w1) END AS win1,
      CASE WHEN bool_or(w2 IS NULL) THEN NULL ELSE sum(w2) END AS win2,
      CASE WHEN bool_or(u1 IS NULL) THEN NULL ELSE sum(u1) END AS UE1,
      CASE WHEN bool_or(u2 IS NULL) THEN NULL ELSE sum(u2) END AS UE2
    FROM flags GROUP BY 1
)
SELECT match_id, CAST(win1 AS BIGINT) AS win1, CAST(win2 AS BIGINT) AS win2,
       CAST(UE1 AS BIGINT) AS UE1, CAST(UE2 AS BIGINT) AS UE2,
       CAST(win1 - win2 AS BIGINT) AS winDiff, CAST(UE1 - UE2 AS BIGINT) AS UEdiff,
       CASE WHEN win1 + UE1 = 0 THEN NULL ELSE CAST(win1 AS DOUBLE) / (win1 + UE1) END AS WUEratio1,
       CASE WHEN win2 + UE2 = 0 THEN NULL ELSE CAST(win2 AS DOUBLE) / (win2 + UE2) END AS WUEratio2,
       (CASE WHEN win1 + UE1 = 0 THEN NULL ELSE CAST(win1 AS DOUBLE) / (win1 + UE1) END)
     - (CASE WHEN win2 + UE2 = 0 THEN NULL ELSE CAST(win2 AS DOUBLE) / (win2 + UE2) END)
       AS WUEratioDiff
FROM s
"""

# Break points outside tiebreaks. Advantage matches keep break-point scores
# and finished games; no-ad matches (id contains NextGen_) keep every point.
BREAK_POINTS_SQL = CLEAN_POINTS_CTE + """
, bk AS (
    SELECT *, contains(match_id, 'NextGen_') AS no_ad FROM clean WHERE TB = 0
)
, kept AS (
    SELECT * FROM bk WHERE no_ad OR PtsAfter IN ('0-40', '15-40', '30-40', '40-AD', 'GM')
)
, marks AS (
    SELECT match_id, Svr, no_ad,
      CASE WHEN no_ad THEN contains(PtsAfter, '-40') OR contains(PtsAfter, '40-AD')
           ELSE PtsAfter IN ('0-40', '15-40', '30-40', '40-AD') END AS faced,
      PtsAfter = 'GM' AND Svr <> PtWinner AS lost
    FROM kept
)
, g AS (
    SELECT match_id, Svr, bool_or(no_ad) AS no_ad,
      CASE WHEN bool_or(faced IS NULL) THEN NULL ELSE count(*) FILTER (WHERE faced) END AS fc,
      CASE WHEN bool_or(lost IS NULL) THEN NULL ELSE count(*) FILTER (WHERE lost) END AS lst
    FROM marks GROUP BY 1, 2
)
, side AS (
    SELECT match_id, Svr, fc,
      CASE WHEN no_ad THEN fc - lst WHEN fc = 0 THEN 0 ELSE fc - lst END AS save,
      CASE WHEN no_ad THEN (CASE WHEN fc = 0 THEN NULL ELSE CAST((fc - lst) * 100 AS DOUBLE) / fc END)
           WHEN fc = 0 THEN 0.0
           ELSE CAST((fc - lst) * 100 AS DOUBLE) / fc END AS pct
    FROM g
)
, m AS (SELECT DISTINCT match_id, no_ad FROM kept)
SELECT m.match_id,
       CAST(a.fc AS BIGINT) AS bkPtFc1, CAST(b.fc AS BIGINT) AS bkPtFc2,
       CAST(a.save AS BIGINT) AS bkPtsSave1, CAST(b.save AS BIGINT) AS bkPtsSave2,
       a.pct AS bkSavePct1, b.pct AS bkSavePct2,
       CASE WHEN m.no_ad THEN 100 - b.pct ELSE 1 - b.pct END AS bkPtsWon1,
       CASE WHEN m.no_ad THEN 100 - a.pct ELSE 1 - a.pct END AS bkPtsWon2,
       a.pct - b.pct AS bkWonDiff, a.pct - b.pct AS bkSaveDiff,
       CAST(a.fc - b.fc AS BIGINT) AS bkPtFcDiff
FROM m
LEFT JOIN side a ON a.match_id = m.match_id AND a.Svr = 1
LEFT JOIN side b ON b.match_id = m.match_id AND b.Svr = 2
"""

FORCED_POINTS_SQL = CLEAN_POINTS_CTE + """
, g AS (
    SELECT match_id, PtWinner AS side,
      CASE WHEN bool_or(isForced IS NULL) THEN NULL ELSE count(*) FILTER (WHERE isForced) END AS f
    FROM clean GROUP BY 1, 2
)
SELECT m.match_id, CAST(a.f AS BIGINT) AS forcedPointsWon1, CAST(b.f AS BIGINT) AS forcedPointsWon2,
       CAST(a.f - b.f AS BIGINT) AS forcedPointsDiff
FROM clean_matches m
LEFT JOIN g a ON a.match_id = m.match_id AND a.side = 1
LEFT JOIN g b ON b.match_id = m.match_id AND b.side = 2
"""

UNRETURNABLE_SERVES_SQL = CLEAN_POINTS_CTE + """
, g AS (
    SELECT match_id, Svr,
      CASE WHEN bool_or(isUnret IS NULL) THEN NULL ELSE count(*) FILTER (WHERE isUnret) END AS u
    FROM clean GROUP BY 1, 2
)
SELECT m.match_id, CAST(a.u AS BIGINT) AS unRetSvr1, CAST(b.u AS BIGINT) AS unRetSvr2,
       CAST(a.u - b.u AS BIGINT) AS unRetDiff
FROM clean_matches m
LEFT JOIN g a ON a.match_id = m.match_id AND a.Svr = 1
LEFT JOIN g b ON b.match_id = m.match_id AND b.Svr = 2
"""

MATCH_WINNER_SQL = CLEAN_POINTS_CTE + """
SELECT l.match_id, l.PtWinner AS winner, CASE WHEN l.PtWinner = 1 THEN 2 ELSE 1 END AS loser
FROM last_pt l JOIN clean_ids c ON c.match_id = l.match_id
"""
