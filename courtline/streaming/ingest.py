"""Streaming loads of the point log and of re-issued match descriptions.

Both jobs read new Parquet files of a table as a file stream with the
declared schema and handle each micro-batch in ``foreachBatch``. Progress
(which files were consumed) lives in the query's checkpoint folder, so a
restarted query continues where it stopped.

Points are appended: each micro-batch writes its valid rows and its
quarantined rows to folders named after the batch id, once. A batch
replayed after a restart finds its complete folders and writes nothing, so
no row is added twice and nothing is removed. The
point table is read back with the load rule applied across batches: a
repeated (match_id, point_seq) keeps the row loaded last.

Match descriptions are appended in the same way, one row per match and batch.
Reading the table picks the row of each match that was loaded last, so no
batch rewrites what earlier ones have written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtline.plans import match_info
from courtline.sources import readers
from courtline.sources.schemas import MATCH_INFO_SCHEMA, POINTS_SCHEMA

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``path``.

    ``path`` may be a folder of part files or a single file; for a single
    file the stream watches its folder for that file name only.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))
    return reader.parquet(path)


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Folders of a batch's finished writes; a stopped write lacks Spark's success marker."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(path))
    return [f"{folder}/{name}" for name in names
            if name.startswith(ATTEMPT_COLUMN) and fs.exists(path.suffix(f"/{name}/_SUCCESS"))]


def _write_batch_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder in ``folder`` unless an earlier attempt of the batch was finished."""
    if not _complete_attempts(df.sparkSession, folder):
        df.write.parquet(f"{folder}/{ATTEMPT_COLUMN}={uuid.uuid4().hex}")


def _read_batches(spark: SparkSession, base: str) -> DataFrame:
    """The first finished write of every batch under ``base``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [f"{base}/{status.getPath().getName()}" for status in fs.listStatus(path)
               if status.getPath().getName().startswith(BATCH_COLUMN)]
    found = [attempts[0] for batch in sorted(batches) if (attempts := _complete_attempts(spark, batch))]
    return spark.read.parquet(*found)


def write_point_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Split one micro-batch into valid and quarantined rows and write both.

    Each part goes to the folder of this batch id and is written at most
    once, so a batch replayed after a restart adds no rows and removes
    nothing. Repeats inside the batch are resolved before writing.
    """
    result = readers.validate_points(batch)
    _write_batch_once(result.valid, _batch_folder(target + "/valid", batch_id))
    _write_batch_once(result.quarantine, _batch_folder(target + "/quarantine", batch_id))


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_points(spark: SparkSession, source: str, target: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume) the point ingest; with ``available_now`` run to the end.

    Returns the streaming query, already finished when ``available_now``.
    """
    stream = file_stream(spark, source, POINTS_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_point_batch(df, bid, target)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query


def ingested_points(spark: SparkSession, target: str) -> DataFrame:
    """The typed point table written by ``ingest_points``, one row per key."""
    valid = _read_batches(spark, target + "/valid")
    return readers.latest_per_key(valid.select(*readers.LOADED_POINT_COLUMNS),
                                  ["match_id", "point_seq"], "ingested_at")


def quarantined_points(spark: SparkSession, target: str) -> DataFrame:
    return _read_batches(spark, target + "/quarantine")


def upsert_match_info(spark: SparkSession, source: str, target: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume) adding match descriptions to ``target``, which ``current_match_info`` reads."""
    stream = file_stream(spark, source, MATCH_INFO_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _write_batch_once(match_info.current_match_info(batch), _batch_folder(target, batch_id))

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query


def current_match_info(spark: SparkSession, target: str) -> DataFrame:
    """The current description of every match that ``upsert_match_info`` has added."""
    return match_info.latest_current(_read_batches(spark, target))


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

# The streamed tables end equal to their batch loads.
POINTS_STREAM_INGEST_SQL = readers.POINTS_LOAD_SQL

MATCH_INFO_STREAM_UPSERT_SQL = ("SELECT match_id, surface, ingested_at FROM ("
                                + match_info.MATCH_INFO_CURRENT_SQL + ")")
