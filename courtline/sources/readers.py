"""Readers for the raw point log, the net table and the match descriptions.

Parquet inputs are read with the declared schemas. The CSV readers serve the
original comma-separated exports: files are parsed as a whole, and every column
is read as text and cast by name, so a file with extra or reordered columns
still binds correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from courtline.sources.csv_files import number_by_key, parse_files, whole_files
from courtline.sources.schemas import (MATCH_INFO_SCHEMA, NET_STATS_SCHEMA,
                                       POINTS_SCHEMA)

# Header spellings of the charting exports for columns that have another name here.
CSV_HEADERS = {"TB": ("TB.", "TB?", "TB"), "X1stIn": ("1stIn", "X1stIn"), "X2ndIn": ("2ndIn", "X2ndIn")}
# What exports write for a missing value.
CSV_MISSING = "NA"


# Bits that the place in its file takes in the order of a CSV record.
FILE_BITS = 34


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _csv_twin(spark: SparkSession, path: str) -> str | None:
    """``<name>.csv`` beside a missing ``<name>.parquet``, if it exists."""
    if path.endswith(".parquet") and not _exists(spark, path):
        twin = path[:-len(".parquet")] + ".csv"
        if _exists(spark, twin):
            return twin
    return None


def stored_path(spark: SparkSession, path: str) -> str:
    """Where the table at ``path`` is stored: the path itself or its CSV export."""
    return _csv_twin(spark, path) or path


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """The point log; a missing Parquet table falls back to its CSV export."""
    twin = _csv_twin(spark, path)
    return read_points_csv(spark, twin) if twin else read_table(spark, path, POINTS_SCHEMA)


def read_net_stats(spark: SparkSession, path: str) -> DataFrame:
    twin = _csv_twin(spark, path)
    return read_net_stats_csv(spark, twin) if twin else read_table(spark, path, NET_STATS_SCHEMA)


def read_match_info(spark: SparkSession, path: str) -> DataFrame:
    twin = _csv_twin(spark, path)
    return (read_csv_typed(spark, twin, MATCH_INFO_SCHEMA) if twin
            else read_table(spark, path, MATCH_INFO_SCHEMA))


def _cast_text(col: Column, kind) -> Column:
    if isinstance(kind, BooleanType):
        text = F.upper(F.trim(col))
        return (F.when(text.isin("TRUE", "T", "1"), F.lit(True))
                .when(text.isin("FALSE", "F", "0"), F.lit(False)))
    return col.try_cast(kind)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   order_column: str | None = None) -> DataFrame:
    """Read whole CSV files with a header each and cast every declared column by name.

    Quoted fields may hold commas, quotes and line breaks. Blank text fields
    stay empty strings and only ``NA`` is missing. Declared columns absent from
    a file come out null there. When ``order_column`` is named and absent, it
    is filled with an id that increases with the files' names and, within each
    file, with the records, which is what "last point of a match" relies on for
    CSV input.
    """
    columns = {field.name: CSV_HEADERS.get(field.name, (field.name,)) for field in schema.fields}
    records = parse_files(whole_files(spark, path), columns)
    cols = []
    for field in schema.fields:
        text = F.nullif(F.col(field.name), F.lit(CSV_MISSING))
        value = _cast_text(text, field.dataType)
        if field.name == order_column:
            value = F.coalesce(value, F.shiftleft("file_id", FILE_BITS) + F.col("place"))
        cols.append(value.alias(field.name))
    return records.select(*cols)


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """The charting point export as a typed point log with ``point_seq``."""
    return read_csv_typed(spark, path, POINTS_SCHEMA, order_column="point_seq")


def read_net_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, NET_STATS_SCHEMA)


def point_rules() -> list[tuple[str, Column]]:
    """Rules a loaded point must meet, in the order they are reported."""
    return [
        ("match_id_null", F.col("match_id").isNull()),
        ("point_seq_null", F.col("point_seq").isNull()),
        ("bad_Svr", ~F.coalesce(F.col("Svr").isin(1, 2), F.lit(False))),
        ("bad_PtWinner", ~F.coalesce(F.col("PtWinner").isin(1, 2), F.lit(False))),
        ("bad_X1stIn", ~F.coalesce(F.col("X1stIn").isin(0, 1), F.lit(False))),
        ("bad_X2ndIn", F.col("X2ndIn").isNotNull() & ~F.col("X2ndIn").isin(0, 1)),
        ("bad_TB", ~F.coalesce(F.col("TB").isin(0, 1), F.lit(False))),
    ]


LOADED_POINT_COLUMNS = ["match_id", "point_seq", "Svr", "PtWinner", "PtsAfter", "TB",
                        "X1stIn", "X2ndIn", "Notes", "ingested_at"]


def violation_reason() -> Column:
    """First broken rule of a point row, or null for a valid row."""
    expr = None
    for name, broken in reversed(point_rules()):
        expr = F.when(broken, F.lit(name)) if expr is None else \
            F.when(broken, F.lit(name)).otherwise(expr)
    return expr


def latest_per_key(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """One row per key: the one with the latest ``ts``.

    Spark adds a partial group limit before the shuffle, so repeated keys are
    thinned on the map side. Remaining ties are broken by the other columns so
    the choice does not depend on partitioning.
    """
    others = [c for c in df.columns if c not in keys and c != ts]
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


@dataclass
class LoadResult:
    """Valid rows, quarantined rows and a counter for a load."""

    raw: DataFrame
    valid: DataFrame
    quarantine: DataFrame

    def counts(self) -> DataFrame:
        """One row: rows ``read``, ``quarantined`` and ``kept``, which leaves out repeated keys."""
        tagged = self.raw.select("match_id", "point_seq", violation_reason().alias("reason"))
        key = F.when(F.col("reason").isNull(), F.struct("match_id", "point_seq"))
        return tagged.agg(F.count(F.lit(1)).alias("read"), F.count("reason").alias("quarantined"),
                          F.count_distinct(key).alias("kept"))


def validate_points(raw: DataFrame) -> LoadResult:
    """Split a typed point log into valid rows and a quarantine with a reason.

    Malformed score text is kept; cleaning decides about it. A repeated
    (match_id, point_seq) keeps the row loaded last.
    """
    tagged = raw.withColumn("_reason", violation_reason())
    quarantine = (tagged.where(F.col("_reason").isNotNull())
                  .withColumnRenamed("_reason", "reason"))
    valid = tagged.where(F.col("_reason").isNull()).select(*LOADED_POINT_COLUMNS)
    return LoadResult(raw, latest_per_key(valid, ["match_id", "point_seq"], "ingested_at"),
                      quarantine)


def points_load(spark: SparkSession, path: str) -> LoadResult:
    """Read the point log with its declared schema and check every row."""
    return validate_points(read_points(spark, path))


NET_LOADED_COLUMNS = ["match_id", "player", "row", "net_pts", "pts_won", "ingested_at"]


@dataclass
class NetLoadResult:
    raw: DataFrame
    distinct: DataFrame

    def counts(self) -> DataFrame:
        """One row: rows ``read``, ``repeats_removed`` and ``kept``."""
        copies = self.raw.groupBy(*self.raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        read, kept = F.coalesce(F.sum("_copies"), F.lit(0)), F.count(F.lit(1))
        return copies.agg(read.alias("read"), (read - kept).alias("repeats_removed"), kept.alias("kept"))


def net_stats_load(spark: SparkSession, path: str) -> NetLoadResult:
    """Read the net table with its declared schema and drop exact repeats.

    Repeats are found over every column (nulls equal to nulls); the partial
    aggregate before the shuffle folds copies on the map side, so a group of
    copies that holds a large share of the rows does not reach one task whole.
    """
    raw = read_net_stats(spark, path)
    return NetLoadResult(raw, raw.distinct().select(*NET_LOADED_COLUMNS))


# Columns of an export that the typed point log keeps, beside the record's number.
EXPORT_COLUMNS = ["match_id", "Svr", "PtWinner", "PtsAfter", "TB", "X1stIn", "X2ndIn", "isAce",
                  "isUnret", "isRallyWinner", "isForced", "isUnforced", "isDouble", "Notes"]


def export_records(exports: DataFrame) -> DataFrame:
    """Records of whole export files (``file_id, content``) as text, to be written and read by ``exported_points``."""
    columns = {name: CSV_HEADERS.get(name, (name,)) for name in EXPORT_COLUMNS}
    return parse_files(exports, columns, key="match_id", required=EXPORT_COLUMNS)


def exported_points(records: DataFrame) -> LoadResult:
    """Typed points of ``export_records`` and the records that are no points.

    ``point_seq`` numbers the records of a match over all files, those set
    aside included. The quarantine keeps the text of the record's fields, its
    file and place, and the first reason; a file without a needed column is one
    row with place 0.
    """
    kinds = {field.name: field.dataType for field in POINTS_SCHEMA.fields}
    typed, unreadable = [], []
    for name in EXPORT_COLUMNS:
        text = F.nullif(F.col(name), F.lit(CSV_MISSING))
        if isinstance(kinds[name], BooleanType):
            value = F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False))
        else:
            value = text.try_cast(kinds[name])
        typed.append(value.alias(name))
        if not isinstance(kinds[name], StringType):
            unreadable.append((f"bad_{name}", value.isNull() & text.isNotNull() & (text != "")))
    numbered = number_by_key(records, "match_id", "point_seq")
    values = numbered.select("file_id", "place", "problem", "point_seq", F.struct(*typed).alias("point"),
                             F.struct(*EXPORT_COLUMNS).alias("record"),
                             F.coalesce(*[F.when(broken, F.lit(reason)) for reason, broken in unreadable]).alias("unreadable"))
    flat = values.select("*", "point.*")
    no_match = F.when(F.coalesce(F.col("match_id"), F.lit("")) == "", F.lit("match_id_null"))
    tagged = flat.withColumn("reason", F.coalesce("problem", no_match, "unreadable", violation_reason()))
    valid = tagged.where("reason IS NULL").select("match_id", "point_seq", *EXPORT_COLUMNS[1:])
    quarantine = tagged.where("reason IS NOT NULL").select("file_id", "place", "reason", "record.*")
    return LoadResult(records, valid, quarantine)


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

NET_STATS_LOAD_SQL = """
SELECT match_id, player, "row", net_pts, pts_won, ingested_at
FROM (SELECT DISTINCT * FROM net_stats)
"""

POINTS_LOAD_SQL = """
SELECT match_id, point_seq, Svr, PtWinner, PtsAfter, TB, X1stIn, X2ndIn, Notes, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id, point_seq ORDER BY ingested_at DESC) AS rn
  FROM points
  WHERE match_id IS NOT NULL AND point_seq IS NOT NULL AND Svr IN (1, 2) AND PtWinner IN (1, 2)
    AND X1stIn IN (0, 1) AND (X2ndIn IS NULL OR X2ndIn IN (0, 1)) AND TB IN (0, 1)
) WHERE rn = 1
"""
