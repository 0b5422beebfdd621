"""How the cleaning status of matches changed while their points were loaded."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans.cleaning import finished_flag, retired_flag, status_column

SECONDS_A_DAY = 86400


def match_status_history(points: DataFrame) -> DataFrame:
    """One row per match and UTC day at whose end its cleaning status is new, judged by the points loaded so far.

    The last point is the one latest in the match, not the one loaded latest.
    Points are reduced to one row per match and day of loading before days are
    put in order, so a very long match is sorted as at most one row a day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / SECONDS_A_DAY).cast("int"))
    place = F.coalesce("point_seq", F.lit(-2**63))
    kinds = {f"last_{k}": (F.lit(retired), F.lit(finished)) for k, (retired, finished) in enumerate(product((False, True), repeat=2))}
    latest = [F.max(F.when((retired_flag() == retired) & (finished_flag() == finished), place)).alias(name) for name, (retired, finished) in kinds.items()]
    last = F.greatest(*[F.struct(F.col(name).alias("point_seq"), retired.alias("retired"), finished.alias("finished"))
                        for name, (retired, finished) in kinds.items()])
    days = points.groupBy("match_id", day.alias("valid_from")).agg(*latest, F.count(F.lit(1)).alias("n")).withColumn("last", last)
    in_order = Window.partitionBy("match_id").orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("match_id", "valid_from", F.max("last").over(so_far).alias("last"), F.sum("n").over(so_far).alias("n_points"))
    judged = known.select("*", F.col("last.retired").alias("_last_retired"), F.col("last.finished").alias("_last_finished")) \
        .withColumn("status", status_column())
    return (judged.withColumn("before", F.lag("status").over(in_order)).where(~F.col("status").eqNullSafe(F.col("before")))
            .select("match_id", "valid_from", "status", "n_points"))


# The same result as a DuckDB statement over the view ``points``, in a session whose time zone is UTC.
MATCH_STATUS_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT match_id, CAST(ingested_at AS DATE) AS day FROM points),
known AS (
  SELECT d.match_id, d.day, count(*) AS n_points, arg_max(coalesce(p.PtsAfter, ''), p.point_seq) AS score,
         arg_max(coalesce(p.Notes, ''), p.point_seq) AS note
  FROM days d JOIN points p ON p.match_id = d.match_id AND CAST(p.ingested_at AS DATE) <= d.day GROUP BY 1, 2
), judged AS (
  SELECT *, CASE WHEN substr(match_id, 1, 4) NOT BETWEEN '2014' AND '2019' THEN 'out_of_years'
                 WHEN contains(match_id, 'Laver') OR contains(match_id, 'Davis') THEN 'team_event'
                 WHEN contains(lower(note), 'retire') THEN 'retired' WHEN score <> 'GM' THEN 'unfinished' ELSE 'kept' END AS status
  FROM known
)
SELECT match_id, day AS valid_from, status, n_points FROM judged
QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY match_id ORDER BY day)
"""
