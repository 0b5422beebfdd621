"""Cleaning of the point log: which matches analyses keep, and why others go.

A match is clean when its id starts with a season year in the chosen window,
it is not a team event, and its last point (highest ``point_seq``) neither
carries a retirement note nor leaves the game unfinished. The year and
team-event tests look only at the match id, so they run as row filters that
Parquet scans receive as pushed filters. The last-point tests need one
aggregate per match; they use ``max_by`` over booleans, which keeps the
aggregate buffer fixed-width (hash aggregation with a map-side partial step,
so a very long match is folded before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.scalar import (contains_ignore_case, contains_none,
                                        first_chars, starts_with_any)

# Seasons the analyses cover, and the words that mark team events in an id.
CLEAN_YEARS = ("2014", "2015", "2016", "2017", "2018", "2019")
TEAM_EVENT_WORDS = ("Laver", "Davis")
RETIREMENT_WORD = "retire"
FINISHED_SCORE = "GM"

# Order in which a rejected match reports its reason.
STATUS_ORDER = ("out_of_years", "team_event", "retired", "unfinished")


def in_years(years: Sequence[str] = CLEAN_YEARS) -> Column:
    return starts_with_any("match_id", years)


def not_team_event(words: Sequence[str] = TEAM_EVENT_WORDS) -> Column:
    return contains_none("match_id", words)


def in_scope(years: Sequence[str] = CLEAN_YEARS,
             words: Sequence[str] = TEAM_EVENT_WORDS) -> Column:
    """Row filter of the season window and team-event exclusion."""
    return in_years(years) & not_team_event(words)


def season_filter(points: DataFrame, years: Sequence[str] = CLEAN_YEARS) -> DataFrame:
    """Points of matches whose id starts with one of ``years``, with ``year``."""
    return (points.where(in_years(years))
            .withColumn("year", first_chars("match_id", 4)))


def team_event_filter(points: DataFrame,
                      words: Sequence[str] = TEAM_EVENT_WORDS) -> DataFrame:
    """Points of matches whose id contains none of ``words`` (case-sensitive)."""
    return points.where(not_team_event(words))


def retired_flag() -> Column:
    return F.coalesce(contains_ignore_case("Notes", RETIREMENT_WORD), F.lit(False))


def finished_flag() -> Column:
    return F.coalesce(F.col("PtsAfter") == FINISHED_SCORE, F.lit(False))


def last_point_flag_aggs() -> list[Column]:
    """Aggregates giving the last point's retirement and finished flags."""
    return [
        F.max_by(retired_flag(), "point_seq").alias("_last_retired"),
        F.max_by(finished_flag(), "point_seq").alias("_last_finished"),
    ]


def clean_condition() -> Column:
    """Match-level test on the output of ``last_point_flag_aggs``."""
    return ~F.col("_last_retired") & F.col("_last_finished")


def status_column(years: Sequence[str] = CLEAN_YEARS, words: Sequence[str] = TEAM_EVENT_WORDS) -> Column:
    """``kept`` or the first reason against a match, from its id and ``last_point_flag_aggs``."""
    return (F.when(~F.coalesce(in_years(years), F.lit(False)), F.lit("out_of_years"))
            .when(~F.coalesce(not_team_event(words), F.lit(False)), F.lit("team_event"))
            .when(F.col("_last_retired"), F.lit("retired"))
            .when(~F.col("_last_finished"), F.lit("unfinished"))
            .otherwise(F.lit("kept")))


def match_status(points: DataFrame, years: Sequence[str] = CLEAN_YEARS,
                 words: Sequence[str] = TEAM_EVENT_WORDS) -> DataFrame:
    """One row per match id: ``kept`` or the first reason it is rejected."""
    flags = points.groupBy("match_id").agg(*last_point_flag_aggs())
    return flags.select("match_id", status_column(years, words).alias("status"))


def retired_matches(points: DataFrame) -> DataFrame:
    """Matches whose last point's note mentions a retirement, in any case."""
    return (points.groupBy("match_id").agg(*last_point_flag_aggs())
            .where(F.col("_last_retired")).select("match_id"))


def unfinished_matches(points: DataFrame) -> DataFrame:
    """Matches not retired whose last score is not exactly a finished game."""
    return (points.groupBy("match_id").agg(*last_point_flag_aggs())
            .where(~F.col("_last_retired") & ~F.col("_last_finished"))
            .select("match_id"))


def clean_match_ids(points: DataFrame, years: Sequence[str] = CLEAN_YEARS,
                    words: Sequence[str] = TEAM_EVENT_WORDS) -> DataFrame:
    """Ids of clean matches. Scope filters run before the aggregate."""
    return (points.where(in_scope(years, words)).groupBy("match_id")
            .agg(*last_point_flag_aggs()).where(clean_condition()).select("match_id"))


# Parts that the points of one match are dealt to when they are shuffled.
MATCH_PARTS = 16


def clean_points(points: DataFrame, years: Sequence[str] = CLEAN_YEARS,
                 words: Sequence[str] = TEAM_EVENT_WORDS) -> DataFrame:
    """Every point of a clean match, unchanged, plus ``year``.

    The ids come from one aggregate; a left-semi join brings back the rows.
    One match may hold a large share of all points, so its points are dealt
    over ``MATCH_PARTS`` parts and every id is repeated for each part. The ids
    go into a hash table, so that the points needn't be sorted.
    """
    scoped = points.where(in_scope(years, words))
    parts = F.explode(F.sequence(F.lit(0), F.lit(MATCH_PARTS - 1))).alias("_part")
    ids = clean_match_ids(points, years, words).select("match_id", parts)
    dealt = scoped.withColumn("_part", F.pmod(F.hash("point_seq"), F.lit(MATCH_PARTS)))
    return (dealt.join(ids.hint("shuffle_hash"), ["match_id", "_part"], "left_semi").select(*scoped.columns)
            .withColumn("year", first_chars("match_id", 4)))


def last_point_per_match(points: DataFrame) -> DataFrame:
    """The row with the highest ``point_seq`` of each match, and its row count.

    ``max_by`` over the text columns needs a sort-based aggregate; the partial
    aggregate still runs before the shuffle, so one row per match and map task
    crosses the network.
    """
    return (points.groupBy("match_id")
            .agg(F.max("point_seq").alias("point_seq"),
                 F.max_by("PtsAfter", "point_seq").alias("PtsAfter"),
                 F.max_by("Notes", "point_seq").alias("Notes"),
                 F.max_by("PtWinner", "point_seq").alias("PtWinner"),
                 F.count(F.lit(1)).alias("n_points")))


def matches_per_year(points: DataFrame, years: Sequence[str] = CLEAN_YEARS) -> DataFrame:
    """Clean matches per season year (first four characters of the id)."""
    return (clean_match_ids(points, years)
            .groupBy(first_chars("match_id", 4).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_matches")))


def matches_per_year_approx(points: DataFrame, years: Sequence[str] = CLEAN_YEARS,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clean matches per year with a HyperLogLog++ sketch.

    The clean flags still need one aggregate per match; the sketch replaces
    only the exact distinct count per year, whose final step would otherwise
    need every id of a year in one place.
    """
    return (clean_match_ids(points, years)
            .groupBy(first_chars("match_id", 4).alias("year"))
            .agg(F.approx_count_distinct("match_id", rsd).alias("n_matches_approx")))


def rejected_matches_summary(points: DataFrame) -> DataFrame:
    """Matches per cleaning status and year, including ``kept``."""
    return (match_status(points)
            .groupBy("status", first_chars("match_id", 4).alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def match_point_profile(points: DataFrame) -> DataFrame:
    """Per-match totals over the raw log: points, tiebreak points, load times, rally."""
    return (points.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_if(F.col("TB") == 1).alias("n_tiebreak"),
                 F.min("ingested_at").alias("first_loaded"),
                 F.max("ingested_at").alias("last_loaded"),
                 F.avg("rallyCount").alias("mean_rally")))


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

# Points of clean matches: season 2014-2019, no team event, and a last point
# (highest point_seq) that is a finished game without a retirement note.
CLEAN_POINTS_CTE = """
WITH last_seq AS (
    SELECT match_id, max(point_seq) AS last_seq FROM points GROUP BY match_id
), last_pt AS (
    SELECT p.match_id, p.point_seq, p.Notes, p.PtsAfter, p.PtWinner
    FROM points p JOIN last_seq l ON p.match_id = l.match_id AND p.point_seq = l.last_seq
), clean_ids AS (
    SELECT match_id FROM last_pt
    WHERE substr(match_id, 1, 4) IN ('2014', '2015', '2016', '2017', '2018', '2019')
      AND NOT contains(match_id, 'Laver') AND NOT contains(match_id, 'Davis')
      AND NOT coalesce(contains(lower(Notes), 'retire'), false)
      AND coalesce(PtsAfter = 'GM', false)
), clean AS (
    SELECT * FROM points WHERE match_id IN (SELECT match_id FROM clean_ids)
), clean_matches AS (
    SELECT DISTINCT match_id FROM clean
)"""

LAST_POINT_PER_MATCH_SQL = """
WITH last_seq AS (
    SELECT match_id, max(point_seq) AS last_seq, count(*) AS n_points
    FROM points GROUP BY match_id
)
SELECT p.match_id, p.point_seq, p.PtsAfter, p.Notes, p.PtWinner, l.n_points
FROM points p JOIN last_seq l ON p.match_id = l.match_id AND p.point_seq = l.last_seq
"""

RETIRED_MATCHES_SQL = """
WITH last_seq AS (SELECT match_id, max(point_seq) AS s FROM points GROUP BY match_id)
SELECT p.match_id FROM points p JOIN last_seq l ON p.match_id = l.match_id AND p.point_seq = l.s
WHERE coalesce(contains(lower(p.Notes), 'retire'), false)
"""

UNFINISHED_MATCHES_SQL = """
WITH last_seq AS (SELECT match_id, max(point_seq) AS s FROM points GROUP BY match_id)
SELECT p.match_id FROM points p JOIN last_seq l ON p.match_id = l.match_id AND p.point_seq = l.s
WHERE NOT coalesce(contains(lower(p.Notes), 'retire'), false)
  AND NOT coalesce(p.PtsAfter = 'GM', false)
"""

CLEAN_MATCH_STATUS_SQL = """
WITH last_seq AS (SELECT match_id, max(point_seq) AS s FROM points GROUP BY match_id),
last_pt AS (
    SELECT p.* FROM points p JOIN last_seq l ON p.match_id = l.match_id AND p.point_seq = l.s
)
SELECT match_id,
       CASE WHEN substr(match_id, 1, 4) NOT IN ('2014', '2015', '2016', '2017', '2018', '2019')
                 THEN 'out_of_years'
            WHEN contains(match_id, 'Laver') OR contains(match_id, 'Davis') THEN 'team_event'
            WHEN coalesce(contains(lower(Notes), 'retire'), false) THEN 'retired'
            WHEN NOT coalesce(PtsAfter = 'GM', false) THEN 'unfinished'
            ELSE 'kept' END AS status
FROM last_pt
"""

REJECTED_MATCHES_SUMMARY_SQL = """
SELECT status, substr(match_id, 1, 4) AS year, count(*) AS n
FROM (""" + CLEAN_MATCH_STATUS_SQL + """) GROUP BY 1, 2
"""

MATCHES_PER_YEAR_SQL = CLEAN_POINTS_CTE + """
SELECT substr(match_id, 1, 4) AS year, count(DISTINCT match_id) AS n_matches
FROM clean GROUP BY 1
"""

TEAM_EVENT_FILTER_SQL = """
SELECT match_id, point_seq FROM points
WHERE NOT contains(match_id, 'Laver') AND NOT contains(match_id, 'Davis')
"""

SEASON_FILTER_SQL = """
SELECT match_id, point_seq, substr(match_id, 1, 4) AS year FROM points
WHERE substr(match_id, 1, 4) IN ('2014', '2015', '2016', '2017', '2018', '2019')
"""

MATCH_POINT_PROFILE_SQL = """
SELECT match_id, count(*) AS n_points, count(*) FILTER (WHERE TB = 1) AS n_tiebreak,
       min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded,
       avg(rallyCount) AS mean_rally
FROM points GROUP BY match_id
"""

CLEAN_POINTS_SNAPSHOT_SQL = CLEAN_POINTS_CTE + """
SELECT match_id, point_seq, Svr, PtWinner, PtsAfter, TB, X1stIn, X2ndIn, isAce, isDouble,
       isUnret, isRallyWinner, isForced, isUnforced, Notes, substr(match_id, 1, 4) AS year
FROM clean
"""
