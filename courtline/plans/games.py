"""Games within matches: runs of points with the same score in sets and games."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans.cleaning import CLEAN_POINTS_CTE, FINISHED_SCORE, clean_points, finished_flag, retired_flag, status_column
from courtline.plans.statistics import NO_AD_MARKER
from courtline.session import materialize

# Scores within a game, server first. A finished game ("GM") is no score.
POINT_SCORES = ("0", "15", "30", "40")
GAME_SCORES = tuple(f"{a}-{b}" for a in POINT_SCORES for b in POINT_SCORES) + ("40-AD", "AD-40")
# Point numbers that one stretch of a match covers.
STRETCH = 4096
# Points that one task sorts, about.
POINTS_TOGETHER = 1 << 18


def _stretches(points: DataFrame, columns: list[str], name: str, stretch: int) -> DataFrame:
    """``with_previous``, with the ``_stretch`` of each point; the points of a stretch are together and in order."""
    rows = points.withColumn("_stretch", F.floor(F.col("point_seq") / stretch))
    # Columns are taken one by one, since numbers, unlike structs, can be aggregated without sorting.
    ends = materialize(rows.groupBy("match_id", "_stretch").agg(
        F.count(F.lit(1)).alias("n"), *[F.max_by(c, "point_seq").alias(f"_end{k}") for k, c in enumerate(columns)]))
    end = F.struct(*[F.col(f"_end{k}").alias(c) for k, c in enumerate(columns)])
    carried = ends.select("match_id", "_stretch", F.lag(end).over(Window.partitionBy("match_id").orderBy("_stretch")).alias("_carried"))
    parts = max(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), (ends.agg(F.sum("n")).first()[0] or 0) // POINTS_TOGETHER)
    order = Window.partitionBy("match_id", "_stretch").orderBy("point_seq")
    return (rows.repartition(parts, "match_id", "_stretch").join(carried.hint("shuffle_hash"), ["match_id", "_stretch"])
            .withColumn(name, F.coalesce(F.lag(F.struct(*columns)).over(order), F.col("_carried"))).drop("_carried"))


def with_previous(points: DataFrame, columns: list[str], name: str, stretch: int = STRETCH) -> DataFrame:
    """Add ``name``: a struct of the ``columns`` of the point before in the same match, null for its first point.

    A match may hold a large share of all points, so its points are sorted in
    stretches of ``stretch`` numbers; the last point of each stretch is carried
    over to the next. The few rows carried over are joined by a hash table, so
    points are sorted once and not for the join too. The number of tasks grows
    with the points, so that none sorts many more than ``POINTS_TOGETHER``.
    ``points`` is read twice and should be a written table.
    """
    return _stretches(points, columns, name, stretch).drop("_stretch")


def with_runs(points: DataFrame, state: list[str], name: str, stretch: int = STRETCH) -> DataFrame:
    """Add ``name``: the ``point_seq`` at which the unbroken run of equal ``state`` that a point belongs to starts.

    As in ``with_previous``, points are sorted in stretches; the last start of
    the stretches before is found from one row per stretch.
    """
    before = F.col("_before")
    starts = before.isNull() | ~before.eqNullSafe(F.struct(*state))
    so_far = Window.partitionBy("match_id", "_stretch").orderBy("point_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = materialize(_stretches(points, state, "_before", stretch)
                         .withColumn("_start", F.max(F.when(starts, F.col("point_seq"))).over(so_far)).drop("_before"))
    last = marked.groupBy("match_id", "_stretch").agg(F.max("_start").alias("_last"))
    earlier = Window.partitionBy("match_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    open_ = last.select("match_id", "_stretch", F.max("_last").over(earlier).alias("_open"))
    return (marked.join(open_.hint("shuffle_hash"), ["match_id", "_stretch"]).withColumn(name, F.coalesce("_start", "_open"))
            .drop("_stretch", "_start", "_open"))


def scores_after(no_ad: bool) -> dict[tuple[str, bool], str]:
    """The score that follows each score within a game, by whether the server wins the point."""
    after = {} if no_ad else {("AD-40", True): FINISHED_SCORE, ("AD-40", False): "40-40", ("40-AD", True): "40-40", ("40-AD", False): FINISHED_SCORE}
    top = len(POINT_SCORES) - 1
    for server, receiver, served_well in product(range(top + 1), range(top + 1), (True, False)):
        winner, loser = (server, receiver) if served_well else (receiver, server)
        if winner < top:
            score = "-".join(POINT_SCORES[n] for n in ((server + 1, receiver) if served_well else (server, receiver + 1)))
        elif loser < top or no_ad:
            score = FINISHED_SCORE
        else:
            score = "AD-40" if served_well else "40-AD"
        after[f"{POINT_SCORES[server]}-{POINT_SCORES[receiver]}", served_well] = score
    return after


def replayed_points(points: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every point with the score that tennis rules ``expected`` after it; null where the score before it is none, and in tiebreaks.

    A game starts at 0-0, after a finished game, after a tiebreak and at the start of a match.
    """
    rows = points.select("match_id", "point_seq", "TB", "PtsAfter", (F.col("PtWinner") == F.col("Svr")).alias("held"), retired_flag().alias("retired"))
    before = F.col("before")
    opens = before.isNull() | (before["TB"] != 0) | F.coalesce(before["PtsAfter"] == FINISHED_SCORE, F.lit(False))
    played = F.struct(F.when(opens, F.lit("0-0")).otherwise(before["PtsAfter"]).alias("score"), F.col("held"))

    def expected(no_ad: bool) -> Column:
        known = [x for (score, held), after in scores_after(no_ad).items()
                 for x in (F.struct(F.lit(score).alias("score"), F.lit(held).alias("held")), F.lit(after))]
        return F.try_element_at(F.create_map(*known), played)

    by_rules = F.when(F.col("match_id").contains(NO_AD_MARKER), expected(True)).otherwise(expected(False))
    return with_previous(rows, ["TB", "PtsAfter"], "before", stretch).select(
        "match_id", "point_seq", "PtsAfter", F.when(F.col("TB") == 0, by_rules).alias("expected"), "retired")


def wrong_score() -> Column:
    """Whether a point of ``replayed_points`` has another score than expected."""
    return F.col("expected").isNotNull() & ~F.col("PtsAfter").eqNullSafe(F.col("expected"))


def score_replay_audit(replayed: DataFrame) -> DataFrame:
    """Per match how many scores contradict the points played, and its cleaning status with and without that of the last point."""
    ended = F.coalesce(F.coalesce("expected", "PtsAfter") == FINISHED_SCORE, F.lit(False))
    found = replayed.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count("expected").alias("n_judged"), F.count_if(wrong_score()).alias("n_wrong"),
        F.max_by("retired", "point_seq").alias("_last_retired"), F.max_by(finished_flag(), "point_seq").alias("_last_finished"),
        F.max_by(ended, "point_seq").alias("_ended"))
    return (found.withColumn("status", status_column()).withColumn("_last_finished", F.col("_ended"))
            .withColumn("status_replayed", status_column()).drop("_last_retired", "_last_finished", "_ended"))


def hold_share_by_score(points: DataFrame) -> DataFrame:
    """For each score within a game, in how many games it occurs and how many of these the server wins.

    Games of clean matches outside tiebreaks; a score that returns in a game
    counts once. Tiebreak points part the games around them.
    """
    columns = ["match_id", "point_seq", "TB", "Set1", "Set2", "Gm1", "Gm2", "Svr", "PtWinner", "PtsAfter"]
    clean = materialize(clean_points(points).select(*columns))
    # A bit for each score, since numbers can be aggregated without sorting.
    bit = F.try_element_at(F.create_map(*[x for k, score in enumerate(GAME_SCORES) for x in (F.lit(score), F.lit(1 << k))]), F.col("PtsAfter"))
    games = (with_runs(clean, ["TB", "Set1", "Set2", "Gm1", "Gm2"], "game").where("TB = 0").groupBy("match_id", "game")
             .agg(F.max_by(F.col("PtWinner") == F.col("Svr"), "point_seq").alias("held"), F.bit_or(bit).alias("bits")))
    scores = F.array_compact(F.array(*[F.when(F.col("bits").bitwiseAND(1 << k) != 0, F.lit(score)) for k, score in enumerate(GAME_SCORES)]))
    return (games.select(F.col("match_id").contains(NO_AD_MARKER).alias("no_ad"), F.explode(scores).alias("score"), "held")
            .groupBy("no_ad", "score").agg(F.count(F.lit(1)).alias("n_games"), F.count_if("held").alias("n_held"))
            .withColumn("hold_share", F.col("n_held") / F.col("n_games")))


# The same results as DuckDB statements over the view ``points``.
HOLD_SHARE_BY_SCORE_SQL = CLEAN_POINTS_CTE + """
, marked AS (
  SELECT *, row_number() OVER m - row_number() OVER (PARTITION BY match_id, TB, Set1, Set2, Gm1, Gm2 ORDER BY point_seq) AS run
  FROM clean WINDOW m AS (PARTITION BY match_id ORDER BY point_seq)
), games AS (
  SELECT match_id, Set1, Set2, Gm1, Gm2, run, arg_max(PtWinner = Svr, point_seq) AS held, list(DISTINCT PtsAfter) AS scores
  FROM marked WHERE TB = 0 GROUP BY ALL
), seen AS (SELECT contains(match_id, 'NextGen_') AS no_ad, unnest(scores) AS score, held FROM games)
SELECT no_ad, score, count(*) AS n_games, count(*) FILTER (WHERE held) AS n_held, count(*) FILTER (WHERE held) / count(*) AS hold_share
FROM seen WHERE regexp_full_match(score, '(0|15|30|40)-(0|15|30|40)|40-AD|AD-40') GROUP BY 1, 2
"""

SCORE_REPLAY_AUDIT_SQL = """
WITH before AS (
  SELECT *, PtWinner = Svr AS held, contains(match_id, 'NextGen_') AS no_ad,
         CASE WHEN lag(TB) OVER m IS NULL OR lag(TB) OVER m <> 0 OR lag(PtsAfter) OVER m = 'GM' THEN '0-0' ELSE lag(PtsAfter) OVER m END AS start
  FROM points WINDOW m AS (PARTITION BY match_id ORDER BY point_seq)
), sides AS (
  SELECT *, list_position(['0', '15', '30', '40', 'AD'], split_part(start, '-', CASE WHEN held THEN 1 ELSE 2 END)) AS own,
         list_position(['0', '15', '30', '40', 'AD'], split_part(start, '-', CASE WHEN held THEN 2 ELSE 1 END)) AS other
  FROM before
  WHERE TB = 0 AND regexp_full_match(start, CASE WHEN no_ad THEN '(0|15|30|40)-(0|15|30|40)' ELSE '(0|15|30|40)-(0|15|30|40)|40-AD|AD-40' END)
), after AS (
  SELECT match_id, point_seq, held, CASE WHEN own = 5 OR own = 4 AND (other < 4 OR no_ad) THEN 'GM' WHEN other = 5 THEN '40' WHEN own = 4 THEN 'AD'
         ELSE ['15', '30', '40'][own] END AS own, CASE other WHEN 5 THEN '40' ELSE ['0', '15', '30', '40'][other] END AS other
  FROM sides
), judged AS (
  SELECT p.*, CASE WHEN own = 'GM' THEN own WHEN held THEN own || '-' || other ELSE other || '-' || own END AS expected
  FROM points p LEFT JOIN after USING (match_id, point_seq)
), matches AS (
  SELECT match_id, count(*) AS n_points, count(expected) AS n_judged,
         count(*) FILTER (WHERE expected IS NOT NULL AND PtsAfter IS DISTINCT FROM expected) AS n_wrong,
         arg_max(contains(lower(coalesce(Notes, '')), 'retire'), point_seq) AS retired,
         arg_max(coalesce(PtsAfter, ''), point_seq) AS score, arg_max(coalesce(expected, PtsAfter, ''), point_seq) AS replayed
  FROM judged GROUP BY 1
), scoped AS (
  SELECT *, CASE WHEN substr(match_id, 1, 4) NOT BETWEEN '2014' AND '2019' THEN 'out_of_years'
                 WHEN contains(match_id, 'Laver') OR contains(match_id, 'Davis') THEN 'team_event' WHEN retired THEN 'retired' END AS out
  FROM matches
)
SELECT match_id, n_points, n_judged, n_wrong, coalesce(out, CASE score WHEN 'GM' THEN 'kept' ELSE 'unfinished' END) AS status,
       coalesce(out, CASE replayed WHEN 'GM' THEN 'kept' ELSE 'unfinished' END) AS status_replayed
FROM scoped
"""
