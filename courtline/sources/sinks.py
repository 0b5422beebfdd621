"""Writing and reading back the tables the jobs leave behind.

Tables are Parquet. A keyed table that later loads update is kept as a
sequence of immutable versions (``v000001-...``, ``v000002-...``, ...): a merge reads
the current version, combines it with the new rows, keeps the latest row per
key and writes the next version. Readers always see a complete version, a
failed merge leaves the previous one current, and no file is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v"


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; by default the folder must not exist yet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_ordered(df: DataFrame, path: str, order: Sequence, mode: str = "errorifexists") -> None:
    """Write one file set whose part files, read in name order, give ``order``.

    The global sort range-partitions the rows, so part ``k`` holds the k-th
    range and the sort itself is spread over all tasks.
    """
    df.orderBy(*order).write.mode(mode).parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete version folders under ``path``, oldest first."""
    fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(folder.getName() for folder in folders
                  if folder.getName().startswith(VERSION_PREFIX)
                  and fs.exists(folder.suffix("/_SUCCESS")))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    versions = table_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def merge_versioned(spark: SparkSession, updates: DataFrame, path: str, combine, source: str | None = None) -> DataFrame:
    """Write ``combine(current, updates)`` as the next version and return it.

    ``combine`` receives the current table (or None) and the new rows and
    returns the merged table. Every attempt writes to a folder of its own, so
    what an aborted one leaves is never read and never in the way. ``source``
    names the state of the updates: once merged, the same state isn't merged
    again, and nothing is written.
    """
    versions = table_versions(spark, path)
    if source and any(version.split("-")[1] == source for version in versions):
        return read_current(spark, path)
    number = int(versions[-1][len(VERSION_PREFIX):].split("-")[0]) + 1 if versions else 1
    merged = combine(read_current(spark, path), updates)
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{number:06d}-{source or 'rows'}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
