"""Shared steps of the text operators: documents in, intermediate tables, joins by size.

Documents are rows with an integer id and a text. Operators read only the
columns they name, so further columns, whatever they are called, do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import checkpoint_dir

#: Rows of two or three numbers that may be broadcast: about 40 MB.
BROADCAST_ROWS = 2_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` (long) and ``text`` (a null text becomes an empty one)."""
    return docs.select(docs[doc_id].cast("long").alias("doc_id"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then reread a table instead of repeating the work before it,
    also after an executor is lost, and Spark knows the table's real size.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def written_for_now(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``written``, for a large table of which little is needed later, and a function that deletes it.

    Call that once everything computed from the table has been written itself.
    """
    table = written(df)
    spark = df.sparkSession
    files = table.inputFiles()

    def delete() -> None:
        if files:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return table, delete


def keep_matching(df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``on`` occur in ``keys`` (``left_anti``: don't), a written table of a few numbers a row.

    Up to ``BROADCAST_ROWS`` keys are broadcast, so that ``df`` stays where it
    is; beyond that Spark joins by shuffling both sides.
    """
    keys = keys.select(*on).distinct() if len(keys.columns) > len(on) else keys
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return df.join(keys, list(on), how)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written in decimals, leaves ``fold`` modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
