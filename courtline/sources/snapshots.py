"""Derived tables written once per state of their inputs and read back by later jobs.

Every exploration and modelling job starts from the match table, one
aggregate over the whole point log. Recomputing it in each job would scan
the log again every time. Instead the first job that needs it writes it to
the shared output folder under a key made from the state of the input
files, and later jobs read that table (Parquet, so only the columns a job
uses are read). Adding, removing or rewriting any input file changes the
key, so a table computed from other inputs is never read.

A table is written to a folder of its own, ``<key>-<random suffix>``, and
is used only once Spark's ``_SUCCESS`` marker is there; a write that failed
part-way is never read, and two jobs racing to write the same table each
finish a complete copy.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the files under ``paths``: their names, sizes and modification times.

    The files are listed by Spark's ``binaryFile`` source with only its
    metadata columns selected, so no file content is read and a large folder
    is listed by Spark's parallel file listing; all paths are summarised in
    one small job.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(list(paths)).select("path", "modificationTime", "length"))
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("latest"),
        F.sum(F.xxhash64("path", "modificationTime", "length")
              .cast("decimal(38,0)")).alias("files")).first()
    text = "|".join([*paths, str(row["n"]), str(row["bytes"]), str(row["latest"]),
                     str(row["files"])])
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:24]


@lru_cache(maxsize=1)
def code_state() -> str:
    """A digest of the code that defines tables, so that none computed by other code is reused."""
    digest = hashlib.sha256()
    for part in ("functions", "operators", "plans", "sources"):
        folder = resources.files("courtline") / part
        for file in sorted(folder.iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.read_bytes())
    return digest.hexdigest()


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def completed_copy(spark: SparkSession, base: str, key: str) -> str | None:
    """Folder of a complete copy of table ``key`` under ``base``, if one exists."""
    fs, jbase = _filesystem(spark, base)
    if not fs.exists(jbase):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(jbase)
                   if status.isDirectory() and status.getPath().getName().startswith(key + "-"))
    for name in names:
        folder = base.rstrip("/") + "/" + name
        if fs.exists(jbase.suffix("/" + name + "/_SUCCESS")):
            return folder
    return None


def table_key(spark: SparkSession, inputs: Sequence[str]) -> str:
    """A name for what the present code computes from the present state of ``inputs``."""
    return hashlib.sha256((input_state(spark, inputs) + code_state()).encode()).hexdigest()[:24]


def ensure_written(spark: SparkSession, base: str, inputs: Sequence[str],
                   write: Callable[[str], None]) -> str:
    """Folder of a complete copy, for the current state of ``inputs``, of what ``write`` writes.

    ``write(folder)`` runs only when no complete copy exists, and then into a
    new folder of its own, so no earlier output is ever replaced or removed.
    """
    key = table_key(spark, inputs)
    folder = completed_copy(spark, base, key)
    if folder is None:
        folder = f"{base.rstrip('/')}/{key}-{uuid.uuid4().hex[:12]}"
        write(folder)
    return folder


def reuse_or_write(spark: SparkSession, base: str, inputs: Sequence[str],
                   build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``build()`` computes from ``inputs``, written once under ``base``.

    Returns the written table read back. ``build`` runs only when no
    complete copy for the current state of ``inputs`` exists.
    """
    folder = ensure_written(spark, base, inputs,
                            lambda target: build().write.mode("errorifexists").parquet(target))
    return spark.read.parquet(folder)
