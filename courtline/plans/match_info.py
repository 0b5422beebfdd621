"""Current match descriptions and the summaries that need them.

Match descriptions are re-issued with corrections; the row loaded last is
current. Two different rows loaded at the same latest time are ambiguous
and fail the job instead of picking one silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans.exploration import (PLAYER_SIDES_SQL, STACKED_OUTCOMES_SQL, side_outcomes,
                                         stat_means)

MATCH_INFO_CURRENT_COLUMNS = ["match_id", "player1", "player2", "match_date", "tournament",
                              "round", "surface", "best_of", "ingested_at"]
UNKNOWN_SURFACE = "Unknown"

# Statistics summarised per player over a career.
CAREER_STEMS = ["firstSvPct", "fstSvWon", "sndSvWon", "aces", "df", "bkSavePct"]


def normalise_surface(col: Column) -> Column:
    """Trimmed, first letter upper case and the rest lower case; null stays null."""
    text = F.trim(col)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, F.lit(2), F.length(text))))


def latest_rows(df: DataFrame, key: str, ts: str, what: str) -> DataFrame:
    """Rows with the latest ``ts`` per ``key``; exact repeats count once.

    Exact repeats are removed first: ``distinct`` aggregates partially on the
    map side, so even a group of copies holding a large share of all rows
    leaves each task as one row. The rank window then sees distinct rows only,
    and Spark's partial group limit keeps just the top-ranked ones per task.
    """
    unique = df.distinct()
    top = (unique.withColumn("_rank", F.rank().over(
        Window.partitionBy(key).orderBy(F.col(ts).desc())))
           .where(F.col("_rank") == 1).drop("_rank"))
    counted = top.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(key)))
    message = F.concat(F.lit(f"two different {what} rows share the latest load time for "),
                       F.col(key).cast("string"))
    return (counted.where(F.when(F.col("_copies") > 1, F.raise_error(message))
                          .otherwise(F.lit(True)))
            .drop("_copies"))


def current_match_info(match_info: DataFrame) -> DataFrame:
    """One current row per match with normalised surface and date."""
    latest = latest_rows(match_info, "match_id", "ingested_at", "match_info")
    return latest.select(
        "match_id", "player1", "player2",
        F.regexp_replace("match_date", "-", "").alias("match_date"),
        "tournament", "round", normalise_surface(F.col("surface")).alias("surface"),
        "best_of", "ingested_at")


def latest_current(rows: DataFrame) -> DataFrame:
    """The current rows among those of several ``current_match_info`` tables; the latest load wins."""
    return latest_rows(rows, "match_id", "ingested_at", "match_info").select(*MATCH_INFO_CURRENT_COLUMNS)


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge raw match_info rows into a current table; the latest load wins."""
    fresh = current_match_info(updates)
    return fresh if current is None else latest_current(current.unionByName(fresh))


def surface_outcome_means(features: DataFrame, info_current: DataFrame) -> DataFrame:
    """Mean of each side statistic per court surface and outcome.

    A match without a description or with no surface counts as ``Unknown``.
    """
    surfaces = info_current.select("match_id", "surface")
    outcomes = side_outcomes(features).join(surfaces, "match_id", "left") \
        .withColumn("surface", F.coalesce(F.col("surface"), F.lit(UNKNOWN_SURFACE)))
    return stat_means(outcomes, ["surface", "WL"]).select("surface", "metric", "WL", "n", "mean")


def player_career_stats(features: DataFrame, info_current: DataFrame) -> DataFrame:
    """Per player: matches, wins and mean serve and return statistics.

    The player of side ``i`` is ``player{i}`` of the match's current
    description, compared after trimming. Players with very many matches are
    handled by the partial aggregate before the shuffle.
    """
    names = info_current.select("match_id", F.trim("player1").alias("_p1"),
                                F.trim("player2").alias("_p2"))
    rows = side_outcomes(features).join(names, "match_id", "inner").withColumn(
        "player", F.when(F.col("side") == 1, F.col("_p1")).otherwise(F.col("_p2")))
    return (rows.groupBy("player")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.count_if(F.col("WL") == "W").alias("n_wins"),
                 *[F.avg(F.col(s).cast("double")).alias(s) for s in CAREER_STEMS]))


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

MATCH_INFO_CURRENT_SQL = """
WITH ranked AS (
  SELECT DISTINCT * FROM match_info
  WHERE (match_id, ingested_at) IN (SELECT match_id, max(ingested_at) FROM match_info GROUP BY 1)
)
SELECT match_id, player1, player2, replace(match_date, '-', '') AS match_date, tournament, round,
       upper(substr(trim(surface), 1, 1)) || lower(substr(trim(surface), 2)) AS surface,
       best_of, ingested_at
FROM ranked
"""

SURFACE_OUTCOME_MEANS_SQL = """
WITH info AS (""" + MATCH_INFO_CURRENT_SQL + """),
s AS (""" + STACKED_OUTCOMES_SQL + """)
SELECT coalesce(i.surface, 'Unknown') AS surface, s.metric, s.WL, count(s.value) AS n,
       avg(s.value) AS mean
FROM s LEFT JOIN info i USING (match_id) GROUP BY 1, 2, 3
"""

PLAYER_CAREER_STATS_SQL = """
WITH info AS (""" + MATCH_INFO_CURRENT_SQL + """),
ps AS (""" + PLAYER_SIDES_SQL + """)
SELECT CASE WHEN ps.side = 1 THEN trim(i.player1) ELSE trim(i.player2) END AS player,
       count(*) AS n_matches, count(*) FILTER (WHERE ps.WL = 'W') AS n_wins,
       avg(ps.firstSvPct) AS firstSvPct, avg(ps.fstSvWon) AS fstSvWon, avg(ps.sndSvWon) AS sndSvWon,
       avg(ps.aces) AS aces, avg(ps.df) AS df, avg(ps.bkSavePct) AS bkSavePct
FROM ps JOIN info i USING (match_id) GROUP BY 1
"""
