"""Where each match drops out on the way from the sources to the match table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.plans.cleaning import CLEAN_MATCH_STATUS_SQL, last_point_flag_aggs, status_column
from courtline.plans.net import NET_KIND
from courtline.plans.statistics import (BREAK_POINTS_SQL, FIRST_SERVE_WON_SQL, SECOND_SERVE_WON_SQL, break_points_block,
                                        first_serve_won_block, second_serve_won_block)


def match_source_audit(points: DataFrame, net_stats: DataFrame, match_info: DataFrame) -> DataFrame:
    """One row per match of any source: which sources hold it, its cleaning status and what it lacks.

    ``lost_at`` names the first statistic without a row for a clean match; the
    match table joins all of them. Every source is reduced to one row per match
    before the rows meet in one more aggregate, so there is no outer join.
    """
    blocks = [first_serve_won_block(), second_serve_won_block(), break_points_block()]
    of_points = points.groupBy("match_id").agg(*last_point_flag_aggs(), *[a for block in blocks for a in block.aggs])
    lacking = F.coalesce(*[F.when(~block.present, F.lit(block.name)) for block in blocks])
    parts = [
        of_points.select("match_id", F.lit(True).alias("in_points"), status_column().alias("status"), lacking.alias("lacking")),
        net_stats.groupBy("match_id").agg(F.bool_or(F.coalesce(F.col("row") == NET_KIND, F.lit(False))).alias("in_net")),
        match_info.select("match_id", F.lit(True).alias("in_info")).distinct(),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("match_id IS NOT NULL")
    flags = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("in_points", "in_net", "in_info")]
    found = rows.groupBy("match_id").agg(*flags, F.max("status").alias("status"), F.max("lacking").alias("lacking"))
    kept = F.coalesce(F.col("status") == "kept", F.lit(False))
    lost_at = F.when(kept, F.coalesce("lacking", F.when(~F.col("in_net"), F.lit("net_points"))))
    return (found.withColumn("lost_at", lost_at).withColumn("in_match_table", kept & F.col("lost_at").isNull())
            .select("match_id", "in_points", "in_net", "in_info", "status", "lost_at", "in_match_table"))


# The same result as a DuckDB statement over the views ``points``, ``net_stats`` and ``match_info``.
MATCH_SOURCE_AUDIT_SQL = f"""
WITH ids AS (SELECT match_id FROM points UNION SELECT match_id FROM net_stats UNION SELECT match_id FROM match_info),
status AS ({CLEAN_MATCH_STATUS_SQL}),
found AS (
  SELECT match_id, match_id IN (SELECT match_id FROM points) AS in_points,
         match_id IN (SELECT match_id FROM net_stats WHERE "row" = 'NetPoints') AS in_net,
         match_id IN (SELECT match_id FROM match_info) AS in_info, status,
         CASE WHEN status IS DISTINCT FROM 'kept' THEN NULL
              WHEN match_id NOT IN (SELECT match_id FROM ({FIRST_SERVE_WON_SQL})) THEN 'first_serve_won'
              WHEN match_id NOT IN (SELECT match_id FROM ({SECOND_SERVE_WON_SQL})) THEN 'second_serve_won'
              WHEN match_id NOT IN (SELECT match_id FROM ({BREAK_POINTS_SQL})) THEN 'break_points'
              WHEN match_id NOT IN (SELECT match_id FROM net_stats WHERE "row" = 'NetPoints') THEN 'net_points' END AS lost_at
  FROM ids LEFT JOIN status USING (match_id)
)
SELECT *, coalesce(status = 'kept', false) AND lost_at IS NULL AS in_match_table FROM found
"""
