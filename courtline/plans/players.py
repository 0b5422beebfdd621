"""Players across matches: form before a match, strength from results, and serve and return ratings.

Players are known by the names in the current match descriptions, trimmed and
otherwise compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.ranking import with_place
from courtline.plans.cleaning import clean_condition, in_scope, last_point_flag_aggs
from courtline.plans.match_info import MATCH_INFO_CURRENT_SQL
from courtline.plans.match_table import MATCH_TABLE_SQL
from courtline.plans.modelling import LABEL, with_label
from courtline.session import materialize

# Final predictors and the side statistic that each compares.
FORM_STATISTICS = {"fstSvPctDiff": "firstSvPct", "winDiff": "win", "sndSvWonDiff": "sndSvWon",
                   "unRetDiff": "unRetSvr", "UEdiff": "UE", "forcedPointsDiff": "forcedPointsWon"}


def player_names(info_current: DataFrame) -> DataFrame:
    return info_current.select("match_id", "match_date", F.trim("player1").alias("player1"), F.trim("player2").alias("player2"))


def prematch_form(table: DataFrame, info_current: DataFrame) -> DataFrame:
    """The final predictors of each match from what both players did in matches of earlier days.

    Statistics are summed per player and day first; running sums over a
    player's days, without the day itself, then give every match its players'
    past. So a player with very many matches is one row a day where days are
    put in order.
    """
    stems = list(FORM_STATISTICS.values())
    matches = with_label(table).join(player_names(info_current), "match_id")
    sides = [matches.select(F.col(f"player{i}").alias("player"), "match_date",
                            *[F.col(f"{s}{i}").cast("double").alias(s) for s in stems]) for i in (1, 2)]
    days = sides[0].unionByName(sides[1]).groupBy("player", "match_date").agg(
        F.count(F.lit(1)).alias("n"), *[f(s).alias(f"{name}_{s}") for s in stems for name, f in (("sum", F.sum), ("count", F.count))])
    earlier = Window.partitionBy("player").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    means = [F.try_divide(F.sum(f"sum_{s}").over(earlier), F.sum(f"count_{s}").over(earlier)).alias(s) for s in stems]
    past = days.select("player", "match_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_prior"), *means)
    found = matches.select("match_id", "match_date", LABEL, "player1", "player2")
    for i in (1, 2):
        own = past.select(F.col("player").alias(f"player{i}"), "match_date", *[F.col(c).alias(f"{c}{i}") for c in ("n_prior", *stems)])
        found = found.join(own, [f"player{i}", "match_date"])
    return found.select("match_id", "match_date", LABEL, "n_prior1", "n_prior2",
                        *[(F.col(f"{s}1") - F.col(f"{s}2")).alias(p) for p, s in FORM_STATISTICS.items()])


# Share of a player's strength that follows results; the rest is the same for all.
DAMPING = 0.85
# Largest relative error of a returned strength, with a margin to the promised 0.01%.
STRENGTH_ERROR = 5e-5


def player_strength(winners: DataFrame, info_current: DataFrame) -> DataFrame:
    """Players ranked by strength: each passes its own on, in equal parts, to those it lost to.

    ``winners`` has ``match_id`` and the winning side. A player without a loss
    passes equal parts to all. Strengths add up to 1.

    Strengths are a sum of ever smaller additions, each made from the one
    before by one pass over the results. Once every player's addition shrinks by
    a factor between ``a`` and ``b``, so do all later ones, which bounds what
    is left between two geometric sums; passes stop when the two are close enough.
    """
    names = player_names(info_current).where("player1 != player2")
    first_won = F.col("winner") == 1
    results = materialize(winners.join(names, "match_id").select(
        F.when(first_won, F.col("player1")).otherwise(F.col("player2")).alias("winner"),
        F.when(first_won, F.col("player2")).otherwise(F.col("player1")).alias("loser"))
        .groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n")))
    sides = results.select(F.col("winner").alias("player"), "n", F.lit(0).alias("lost")) \
        .unionByName(results.select(F.col("loser").alias("player"), "n", F.col("n").alias("lost")))
    players = materialize(sides.groupBy("player").agg(F.sum("n").alias("n_matches"), F.sum("lost").alias("n_lost")))
    n = players.count()
    parts = materialize(results.join(players.select(F.col("player").alias("loser"), "n_lost"), "loser")
                        .select("winner", "loser", (DAMPING * F.col("n") / F.col("n_lost")).alias("part")))
    step = F.lit((1 - DAMPING) / max(n, 1))
    state = materialize(players.withColumns({"added": step, "strength": step}))
    unbeaten, left = F.sum(F.when(F.col("n_lost") == 0, F.col("added"))), DAMPING
    rest = (0.0, 0.0)
    while n:
        for_all = (state.agg(unbeaten).first()[0] or 0.0) * DAMPING / n
        passed = parts.join(state.select(F.col("player").alias("loser"), "added"), "loser") \
            .groupBy(F.col("winner").alias("player")).agg(F.sum(F.col("part") * F.col("added")).alias("received"))
        added = F.coalesce("received", F.lit(0.0)) + for_all
        state = materialize(state.join(passed, "player", "left").select(
            "player", "n_matches", "n_lost", F.col("added").alias("before"), added.alias("added"), (F.col("strength") + added).alias("strength")))
        shrinks = F.try_divide("added", "before")
        row = state.agg(F.min(shrinks).alias("a"), F.max(shrinks).alias("b"), F.max(F.col("added") / F.col("strength")).alias("share")).first()
        left *= DAMPING  # What all later additions sum to.
        if row["b"] < 1:
            rest = tuple(x / (1 - x) for x in (row["a"], row["b"]))
            if (rest[1] - rest[0]) / 2 * row["share"] <= STRENGTH_ERROR:
                break
        if left * n / (1 - DAMPING) <= STRENGTH_ERROR:  # No strength is below (1 - DAMPING) / n.
            rest = (0.0, 0.0)
            break
    strength = F.col("strength") + F.col("added") * (sum(rest) / 2)
    ranked = with_place(materialize(state.withColumn("strength", strength)), [F.desc("strength"), F.asc("player")], "rank")
    return ranked.select("player", "n_matches", (F.col("n_matches") - F.col("n_lost")).alias("n_wins"), "strength", F.col("rank").cast("int").alias("rank"))


# Weight of the squared effects against the squared errors of single points.
EFFECT_PENALTY = 100.0
# Largest relative error of a returned share, with a margin to the promised 0.01%.
SHARE_ERROR = 5e-5


def served_points(points: DataFrame, info_current: DataFrame) -> DataFrame:
    """Points served and won in clean matches for every pair of ``server`` and ``receiver``."""
    sides = {f"{name}{i}": F.count_if((F.col("Svr") == i) & test) for i in (1, 2)
             for name, test in (("n", F.lit(True)), ("won", F.col("PtWinner") == i))}
    matches = (points.where(in_scope()).groupBy("match_id").agg(*last_point_flag_aggs(), *[f.alias(name) for name, f in sides.items()])
               .where(clean_condition()).join(player_names(info_current).where("player1 != player2"), "match_id"))
    served = [matches.select(F.col(f"player{i}").alias("server"), F.col(f"player{3 - i}").alias("receiver"),
                             F.col(f"n{i}").alias("n"), F.col(f"won{i}").alias("won")) for i in (1, 2)]
    return served[0].unionByName(served[1]).where("n > 0").groupBy("server", "receiver").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))


def player_serve_return(points: DataFrame, info_current: DataFrame) -> DataFrame:
    """The share of points each player should win on serve and on return against an average opponent.

    The share a server wins is modelled as the mean plus the server's effect
    minus the receiver's; squared effects are penalised. The best effects solve linear equations with
    one row per player and role, which conjugate gradients solve with one join over pairs of players a step.
    In each equation the player's own coefficient exceeds the others together by
    the penalty, so no effect is further off than the largest residual divided by it.
    """
    pairs = materialize(served_points(points, info_current))
    total = pairs.agg(F.sum("n").alias("n"), F.sum("won").alias("won")).first()
    mean = total["won"] / total["n"] if total["n"] else 0.0
    surplus = F.col("won") - mean * F.col("n")
    links = materialize(pairs.select(F.col("server").alias("player"), F.lit(True).alias("serves"), F.col("receiver").alias("other"), "n", surplus.alias("surplus"))
                        .unionByName(pairs.select(F.col("receiver").alias("player"), F.lit(False).alias("serves"), F.col("server").alias("other"), "n",
                                                  (-surplus).alias("surplus"))))
    start = links.groupBy("player", "serves").agg(F.sum("n").alias("n"), F.sum("surplus").alias("residual"))
    state = start.select("player", "serves", "n", (F.col("n") + EFFECT_PENALTY).alias("own"), F.lit(0.0).alias("effect"), "residual") \
        .withColumn("step", F.col("residual") / F.col("own"))
    share = F.when(F.col("serves"), mean + F.col("effect")).otherwise(1 - mean + F.col("effect"))
    while total["n"]:
        state = materialize(state)
        others = state.select(F.col("player").alias("other"), (~F.col("serves")).alias("serves"), F.col("step").alias("theirs"))
        taken = links.join(others, ["other", "serves"]).groupBy("player", "serves").agg(F.sum(F.col("n") * F.col("theirs")).alias("taken"))
        state = materialize(state.join(taken, ["player", "serves"]).withColumn("change", F.col("own") * F.col("step") - F.col("taken")).drop("taken"))
        sums = {"rr": "residual * residual / own", "rc": "residual * change / own", "cc": "change * change / own", "sc": "step * change"}
        row = state.agg(*[F.sum(F.expr(e)).alias(name) for name, e in sums.items()], F.max(F.abs("residual")).alias("off"), F.min(F.abs(share)).alias("least")).first()
        if row["off"] / EFFECT_PENALTY <= max(SHARE_ERROR * row["least"], 1e-12):
            break
        length = row["rr"] / row["sc"]
        kept = max(row["rr"] - 2 * length * row["rc"] + length ** 2 * row["cc"], 0.0) / row["rr"]
        state = state.withColumns({"effect": F.col("effect") + length * F.col("step"), "residual": F.col("residual") - length * F.col("change")}) \
            .withColumn("step", F.col("residual") / F.col("own") + kept * F.col("step")).drop("change")
    serving = F.col("serves")
    found = state.groupBy("player").agg(*[F.coalesce(F.max(F.when(role, F.col(c))), F.lit(none)).alias(name) for name, role, c, none in (
        ("n_served", serving, "n", 0), ("n_returned", ~serving, "n", 0), ("serve", serving, "effect", 0.0), ("return", ~serving, "effect", 0.0))])
    return found.select("player", F.col("n_served").cast("long").alias("n_served"), F.col("n_returned").cast("long").alias("n_returned"),
                        (100 * (mean + F.col("serve"))).alias("serve_pct"), (100 * (1 - mean + F.col("return"))).alias("return_pct"))


# The form of each match as a DuckDB statement over the views ``points``, ``net_stats`` and ``match_info``.
PREMATCH_FORM_SQL = f"""
WITH mt AS ({MATCH_TABLE_SQL}), info AS ({MATCH_INFO_CURRENT_SQL}),
m AS (SELECT mt.*, i.match_date, trim(i.player1) AS p1, trim(i.player2) AS p2 FROM mt JOIN info i USING (match_id)),
s AS (
  SELECT p1 AS player, match_date, firstSvPct1 AS a, win1 AS b, sndSvWon1 AS c, unRetSvr1 AS d, UE1 AS e, forcedPointsWon1 AS f FROM m
  UNION ALL
  SELECT p2, match_date, firstSvPct2, win2, sndSvWon2, unRetSvr2, UE2, forcedPointsWon2 FROM m
), past AS (
  SELECT m.match_id, side, count(s.player) AS n, avg(a) AS a, avg(b) AS b, avg(c) AS c, avg(d) AS d, avg(e) AS e, avg(f) AS f
  FROM m CROSS JOIN (VALUES (1), (2)) t(side)
  LEFT JOIN s ON s.player = CASE side WHEN 1 THEN p1 ELSE p2 END AND s.match_date < m.match_date
  GROUP BY 1, 2
)
SELECT m.match_id, m.match_date, CASE WHEN winner = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label, x.n AS n_prior1, y.n AS n_prior2,
       x.a - y.a AS fstSvPctDiff, x.b - y.b AS winDiff, x.c - y.c AS sndSvWonDiff, x.d - y.d AS unRetDiff, x.e - y.e AS UEdiff,
       x.f - y.f AS forcedPointsDiff
FROM m JOIN past x ON x.match_id = m.match_id AND x.side = 1 JOIN past y ON y.match_id = m.match_id AND y.side = 2
"""
