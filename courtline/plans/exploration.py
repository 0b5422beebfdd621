"""Winners against losers: per-player rows and the distributions of each statistic.

The match table holds both sides of a match in one row. ``player_outcomes``
turns it into one row per player with a generator (no shuffle), and every
comparison after that stacks the 21 statistics into (metric, value) rows and
aggregates by metric and outcome, so one shuffle serves all statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.scalar import first_chars, regex_extract
from courtline.operators.reshape import stack_metrics, unpivot_sides
from courtline.plans.match_table import MATCH_TABLE_SQL, SIDE_STEMS

# Seasons the comparisons look at, by the first four-digit run of the id.
OUTCOME_YEARS = ("2015", "2016", "2017", "2018", "2019", "2020")

OUTCOME_COLUMNS = ["match_id", "WL", "winner"] + SIDE_STEMS


def side_outcomes(features: DataFrame, years: Sequence[str] | None = OUTCOME_YEARS) -> DataFrame:
    """Two rows per match: ``side``, ``WL`` and the side's statistics by stem."""
    scoped = features
    if years is not None:
        scoped = features.where(regex_extract("match_id", "[0-9]{4}").isin(*years))
    long = unpivot_sides(scoped, ["match_id", "winner"], SIDE_STEMS)
    wl = F.when(F.col("side") == F.col("winner"), F.lit("W")).otherwise(F.lit("L"))
    return long.withColumn("WL", wl)


def player_outcomes(features: DataFrame,
                    years: Sequence[str] | None = OUTCOME_YEARS) -> DataFrame:
    """One row per clean match and player with the 21 side statistics and W/L."""
    return side_outcomes(features, years).select(*OUTCOME_COLUMNS)


def stacked_outcomes(outcomes: DataFrame, metrics: Sequence[str] = tuple(SIDE_STEMS),
                     ids: Sequence[str] = ("match_id", "WL")) -> DataFrame:
    """(ids..., metric, value) rows with non-null values."""
    return stack_metrics(outcomes, list(ids), list(metrics)).where(F.col("value").isNotNull())


def outcome_distributions(outcomes: DataFrame,
                          metrics: Sequence[str] = tuple(SIDE_STEMS)) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum.

    Quartiles interpolate linearly between order statistics. Rows are first
    counted by value, over all tasks, so the exact percentile of a group takes
    in each distinct value once. Every statistic here is a count or a ratio of
    small counts, which bounds them; for value domains that grow with the data
    use ``outcome_quartiles_approx``.
    """
    stacked = stacked_outcomes(outcomes, metrics)
    moments = (stacked.groupBy("metric", "WL")
               .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                    F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
                    F.max("value").alias("max")))
    counted = stacked.groupBy("metric", "WL", "value").agg(F.count(F.lit(1)).alias("_times"))
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_times"))
    quartiles = counted.groupBy("metric", "WL").agg(q.alias("_q"))
    return (moments.join(quartiles, ["metric", "WL"])
            .select("metric", "WL", "n", "mean",
                    F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def outcome_quartiles_approx(outcomes: DataFrame,
                             metrics: Sequence[str] = tuple(SIDE_STEMS),
                             accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (relative rank error 1/accuracy)."""
    stacked = stacked_outcomes(outcomes, metrics)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (stacked.groupBy("metric", "WL")
            .agg(F.count("value").alias("n"), q.alias("_q"))
            .select("metric", "WL", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def outcome_histograms(outcomes: DataFrame, bins: int = 20,
                       metrics: Sequence[str] = tuple(SIDE_STEMS)) -> DataFrame:
    """Counts per metric, outcome and equal-width bin over shared edges.

    Edges split [min, max] of a metric over both outcomes; the maximum falls in
    the last bin and a constant metric has a single bin. The per-metric range
    table has one row per metric and is broadcast.
    """
    stacked = stacked_outcomes(outcomes, metrics)
    ranges = stacked.groupBy("metric").agg(F.min("value").alias("_lo"),
                                           F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    v = F.col("value")
    guess = F.least(F.floor((v - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    edge = lambda b: F.col("_lo") + (b - 1) * width
    fixed = (F.when(v < edge(F.col("_guess")), F.col("_guess") - 1)
             .when((F.col("_guess") < bins) & (v >= edge(F.col("_guess") + 1)),
                   F.col("_guess") + 1)
             .otherwise(F.col("_guess")))
    binned = (stacked.join(F.broadcast(ranges), "metric")
              .withColumn("_guess", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(guess))
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                          .otherwise(fixed).cast("int")))
    counts = binned.groupBy("metric", "WL", "bin", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("n"))
    const = F.col("_hi") == F.col("_lo")
    lo = F.when(const | (F.col("bin") == 1), F.col("_lo")).otherwise(edge(F.col("bin")))
    hi = F.when(const | (F.col("bin") == bins), F.col("_hi")).otherwise(edge(F.col("bin") + 1))
    return counts.select("metric", "WL", "bin", lo.alias("lo"), hi.alias("hi"), "n")


def stat_means(outcomes: DataFrame, keys: Sequence[str],
               metrics: Sequence[str] = tuple(SIDE_STEMS)) -> DataFrame:
    """Count and mean of each statistic per group: ``keys..., metric, n, mean``.

    The columns are averaged before they are stacked, so only one row per
    group is expanded. A statistic without a value in a group has no row.
    """
    wide = outcomes.groupBy(*keys).agg(*[
        F.struct(F.count(m).alias("n"), F.avg(F.col(m).cast("double")).alias("mean")).alias(m)
        for m in metrics])
    return (wide.unpivot(list(keys), list(metrics), "metric", "_stat")
            .select(*keys, "metric", "_stat.n", "_stat.mean").where(F.col("n") > 0))


def yearly_stat_means(outcomes: DataFrame, metrics: Sequence[str] = tuple(SIDE_STEMS)) -> DataFrame:
    """Mean of each statistic per season year and outcome."""
    dated = outcomes.withColumn("year", first_chars("match_id", 4))
    return stat_means(dated, ["year", "WL"], metrics).select("year", "metric", "WL", "n", "mean")


def winner_loser_mean_gap(outcomes: DataFrame,
                          metrics: Sequence[str] = tuple(SIDE_STEMS)) -> DataFrame:
    """Per statistic: winners' mean minus losers' mean, with group sizes."""
    means = stat_means(outcomes, ["WL"], metrics)
    w, l_ = F.col("WL") == "W", F.col("WL") == "L"
    return (means.groupBy("metric")
            .agg(F.coalesce(F.max(F.when(w, F.col("n"))), F.lit(0)).alias("n_w"),
                 F.coalesce(F.max(F.when(l_, F.col("n"))), F.lit(0)).alias("n_l"),
                 F.max(F.when(w, F.col("mean"))).alias("mean_w"),
                 F.max(F.when(l_, F.col("mean"))).alias("mean_l"))
            .withColumn("gap", F.col("mean_w") - F.col("mean_l")))


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

# Exploration: one row per match and player, 2015-2020 by the first
# four-digit run of the id.
_STEMS = ["points", "pointsPt", "firstSvPct", "fstSvWon", "retFstWon", "sndSvWon", "retSndWon",
          "aces", "df", "win", "UE", "WUEratio", "bkPtFc", "bkPtsSave", "bkSavePct", "bkPtsWon",
          "net_pts", "netPts_won", "net_ptsPct", "forcedPointsWon", "unRetSvr"]


def _side_select(side: int) -> str:
    cols = ", ".join(f"{s}{side} AS {s}" for s in _STEMS)
    wl = f"CASE WHEN winner = {side} THEN 'W' ELSE 'L' END"
    return f"SELECT match_id, {wl} AS WL, winner, {cols}, {side} AS side FROM mt"


PLAYER_SIDES_SQL = ("WITH mt AS (" + MATCH_TABLE_SQL + ") SELECT * FROM (" + _side_select(1)
                    + " UNION ALL " + _side_select(2) + ") "
                    "WHERE regexp_extract(match_id, '[0-9]{4}') "
                    "IN ('2015', '2016', '2017', '2018', '2019', '2020')")

PLAYER_OUTCOMES_SQL = ("SELECT match_id, WL, winner, " + ", ".join(_STEMS)
                       + " FROM (" + PLAYER_SIDES_SQL + ")")

STACKED_OUTCOMES_SQL = ("SELECT match_id, WL, metric, CAST(value AS DOUBLE) AS value FROM (UNPIVOT (SELECT match_id, WL, "
            + ", ".join(f"CAST({s} AS DOUBLE) AS {s}" for s in _STEMS)
            + " FROM (" + PLAYER_OUTCOMES_SQL + ")) ON " + ", ".join(_STEMS)
            + " INTO NAME metric VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)")

WINNER_LOSER_DISTRIBUTIONS_SQL = """
SELECT metric, WL, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM (""" + STACKED_OUTCOMES_SQL + """) GROUP BY metric, WL
"""

YEARLY_STAT_MEANS_SQL = """
SELECT substr(match_id, 1, 4) AS year, metric, WL, count(value) AS n, avg(value) AS mean
FROM (""" + STACKED_OUTCOMES_SQL + """) GROUP BY 1, 2, 3
"""

WINNER_LOSER_MEAN_GAP_SQL = """
SELECT metric, count(*) FILTER (WHERE WL = 'W') AS n_w, count(*) FILTER (WHERE WL = 'L') AS n_l,
       avg(value) FILTER (WHERE WL = 'W') AS mean_w, avg(value) FILTER (WHERE WL = 'L') AS mean_l,
       avg(value) FILTER (WHERE WL = 'W') - avg(value) FILTER (WHERE WL = 'L') AS gap
FROM (""" + STACKED_OUTCOMES_SQL + """) GROUP BY metric
"""

# Histograms: bin edges lo + (b - 1) * w with w = (max - min) / 20.
OUTCOME_HISTOGRAMS_SQL = """
WITH s AS (""" + STACKED_OUTCOMES_SQL + """),
r AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM s GROUP BY metric),
b AS (
    SELECT s.metric, s.WL, s.value, r.lo, r.hi, (r.hi - r.lo) / 20 AS w,
           CASE WHEN r.hi = r.lo THEN 1
                ELSE (SELECT max(k) FROM range(1, 21) t(k)
                      WHERE s.value >= r.lo + (k - 1) * ((r.hi - r.lo) / 20)) END AS bin
    FROM s JOIN r USING (metric)
)
SELECT metric, WL, CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi = lo OR bin = 1 THEN lo ELSE lo + (bin - 1) * w END AS lo,
       CASE WHEN hi = lo OR bin = 20 THEN hi ELSE lo + bin * w END AS hi,
       count(*) AS n
FROM b GROUP BY metric, WL, bin, lo, hi, w
"""

SORTED_PLAYER_OUTCOMES_SQL = ("SELECT match_id, WL FROM (" + PLAYER_OUTCOMES_SQL
                              + ") ORDER BY match_id, WL")
