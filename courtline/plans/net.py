"""Net points per match and player from the net statistics table.

Only rows of kind exactly ``NetPoints`` count. Repeats of the same row count
once, and a match with a row for only one player gets zero net points for the
other. Everything happens in one ``groupBy('match_id')`` with fixed-width
buffers: per side the minimum and maximum of each value tell both the value
and whether two different rows exist for that player, which fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.scalar import ratio

NET_KIND = "NetPoints"
SIDES = (1, 2)


def _side_aggs() -> list[Column]:
    aggs = []
    for i in SIDES:
        mine = F.col("player") == i
        aggs += [
            F.count_if(mine).alias(f"_rows{i}"),
            F.min(F.when(mine, F.col("net_pts"))).alias(f"_pts_lo{i}"),
            F.max(F.when(mine, F.col("net_pts"))).alias(f"_pts_hi{i}"),
            F.min(F.when(mine, F.col("pts_won"))).alias(f"_won_lo{i}"),
            F.max(F.when(mine, F.col("pts_won"))).alias(f"_won_hi{i}"),
            F.count_if(mine & F.col("pts_won").isNull()).alias(f"_won_null{i}"),
            F.count_if(mine & F.col("net_pts").isNull()).alias(f"_pts_null{i}"),
        ]
    return aggs


def _conflict(i: int) -> Column:
    rows, wn, pn = F.col(f"_rows{i}"), F.col(f"_won_null{i}"), F.col(f"_pts_null{i}")
    differs = (~F.col(f"_pts_lo{i}").eqNullSafe(F.col(f"_pts_hi{i}"))
               | ~F.col(f"_won_lo{i}").eqNullSafe(F.col(f"_won_hi{i}"))
               | ((wn > 0) & (wn < rows)) | ((pn > 0) & (pn < rows)))
    return F.coalesce(differs, F.lit(False))


def net_side_summary(net_stats: DataFrame) -> DataFrame:
    """Per match: row counts and value ranges of each side's NetPoints rows."""
    return (net_stats.where(F.col("row") == NET_KIND)
            .where(F.col("player").isin(*SIDES))
            .groupBy("match_id").agg(*_side_aggs()))


def net_points(net_stats: DataFrame) -> DataFrame:
    """One row per match with NetPoints rows: points played, won and won share."""
    summary = net_side_summary(net_stats)
    checked = summary.where(
        F.when(_conflict(1) | _conflict(2),
               F.raise_error(F.concat(F.lit("conflicting NetPoints rows for one player of match "),
                                      F.col("match_id"))))
        .otherwise(F.lit(True)))
    cols = {}
    for i in SIDES:
        has = F.col(f"_rows{i}") > 0
        cols[f"net_pts{i}"] = F.when(has, F.col(f"_pts_lo{i}")).otherwise(F.lit(0).cast("long"))
        cols[f"netPts_won{i}"] = F.when(has, F.col(f"_won_lo{i}")).otherwise(F.lit(0).cast("long"))
    out = checked.withColumns(cols)
    pct = {}
    for i in SIDES:
        won, played = F.col(f"netPts_won{i}"), F.col(f"net_pts{i}")
        pct[f"net_ptsPct{i}"] = F.when(won == 0, F.lit(0.0)).otherwise(ratio(won * 100, played))
    out = out.withColumns(pct).withColumn(
        "netPtsDiff", F.col("net_ptsPct1") - F.col("net_ptsPct2"))
    return out.select("match_id", "net_pts1", "net_pts2", "netPts_won1", "netPts_won2",
                      "net_ptsPct1", "net_ptsPct2", "netPtsDiff")


def net_missing_side(net_stats: DataFrame) -> DataFrame:
    """Matches whose NetPoints rows cover exactly one of the two players."""
    summary = net_side_summary(net_stats)
    one = (F.col("_rows1") > 0) != (F.col("_rows2") > 0)
    present = F.when(F.col("_rows1") > 0, F.lit(1)).otherwise(F.lit(2))
    return (summary.where(one)
            .select("match_id", present.alias("present_player"),
                    (3 - present).alias("missing_player")))


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

# Net points: exact repeats count once; a missing player gets zeros.
NET_POINTS_SQL = """
WITH np AS (
    SELECT DISTINCT match_id, player, net_pts, pts_won FROM net_stats
    WHERE row = 'NetPoints' AND player IN (1, 2)
), ids AS (SELECT DISTINCT match_id FROM np)
, wide AS (
    SELECT ids.match_id,
      CASE WHEN a.match_id IS NULL THEN 0 ELSE a.net_pts END AS net_pts1,
      CASE WHEN b.match_id IS NULL THEN 0 ELSE b.net_pts END AS net_pts2,
      CASE WHEN a.match_id IS NULL THEN 0 ELSE a.pts_won END AS netPts_won1,
      CASE WHEN b.match_id IS NULL THEN 0 ELSE b.pts_won END AS netPts_won2
    FROM ids
    LEFT JOIN np a ON a.match_id = ids.match_id AND a.player = 1
    LEFT JOIN np b ON b.match_id = ids.match_id AND b.player = 2
)
, pct AS (
    SELECT *,
      CASE WHEN netPts_won1 = 0 THEN 0.0 WHEN net_pts1 = 0 THEN NULL
           ELSE CAST(netPts_won1 * 100 AS DOUBLE) / net_pts1 END AS net_ptsPct1,
      CASE WHEN netPts_won2 = 0 THEN 0.0 WHEN net_pts2 = 0 THEN NULL
           ELSE CAST(netPts_won2 * 100 AS DOUBLE) / net_pts2 END AS net_ptsPct2
    FROM wide
)
SELECT match_id, CAST(net_pts1 AS BIGINT) AS net_pts1, CAST(net_pts2 AS BIGINT) AS net_pts2,
       CAST(netPts_won1 AS BIGINT) AS netPts_won1, CAST(netPts_won2 AS BIGINT) AS netPts_won2,
       net_ptsPct1, net_ptsPct2, net_ptsPct1 - net_ptsPct2 AS netPtsDiff
FROM pct
"""

NET_MISSING_SIDE_SQL = """
WITH np AS (
    SELECT DISTINCT match_id, player FROM net_stats
    WHERE row = 'NetPoints' AND player IN (1, 2)
)
SELECT match_id, min(player) AS present_player, 3 - min(player) AS missing_player
FROM np GROUP BY match_id HAVING count(DISTINCT player) = 1
"""
