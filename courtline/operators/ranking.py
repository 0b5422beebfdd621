"""Places in a total order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import materialize


def with_place(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place from 1 when rows are sorted by ``order``, which should have no ties.

    Rows are dealt out by range and numbered within their range; the number of
    rows in earlier ranges comes from one count per range. ``df`` should be a
    written table.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition.
    first = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(first), "_range").withColumn(name, F.col("_first") + within).drop("_range", "_first")
