"""Data-quality checks: missing values per column and repeated rows.

Each check is one aggregate over the table: per-column missing counts are
computed together in a single pass and then unpivoted, and repeated rows are
found by grouping on every column (nulls equal to nulls), where the partial
aggregate folds copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, name: str):
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``_n_rows`` and, per column, its count of null (or NaN) cells."""
    return df.agg(F.count(F.lit(1)).alias("_n_rows"),
                  *[F.count_if(_missing(df, c)).alias(c) for c in df.columns])


def missing_by_column(df: DataFrame) -> DataFrame:
    """One row per column: ``column``, ``n_missing``, ``n_rows``."""
    counts = missing_counts(df)
    long = counts.unpivot(["_n_rows"], list(df.columns), "column", "n_missing")
    return long.select("column", F.col("n_missing").cast("long"),
                       F.col("_n_rows").alias("n_rows"))


def missing_fraction(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and their share of all cells."""
    counts = missing_counts(df)
    total = None
    for c in df.columns:
        total = F.col(f"`{c}`") if total is None else total + F.col(f"`{c}`")
    n_cols = len(df.columns)
    return counts.select(
        F.col("_n_rows").alias("n_rows"),
        F.lit(n_cols).cast("long").alias("n_columns"),
        total.cast("long").alias("n_missing"),
        F.try_divide(total.cast("double"),
                     (F.col("_n_rows") * n_cols).cast("double")).alias("missing_share"))


def duplicate_check(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows, repeated rows and whether any repeat."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct")) \
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct")) \
        .withColumn("has_duplicates", F.col("n_repeated") > 0)
