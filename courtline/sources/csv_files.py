"""Records of whole CSV files: quoted fields, line breaks within them, columns found by header.

Spark's own CSV reader splits a file at line ends or takes one header for all
files, and it can't tell a blank field from a missing one. Exports need more:
notes hold commas, quotes and line breaks, columns come in another order from
file to file, and a blank note is not a missing one. Here each file is parsed
as a whole by the task that holds it, and only to text; types and rules are
Spark expressions on the result.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Records that leave the parser at a time.
BATCH_RECORDS = 10_000
#: A field may be as long as a file.
LONGEST_FIELD = (1 << 31) - 1

WRONG_WIDTH = "wrong_number_of_fields"
NO_COLUMN = "no_column_"


def parse_files(files: DataFrame, columns: Mapping[str, Sequence[str]], key: str | None = None,
                required: Sequence[str] = ()) -> DataFrame:
    """One row per record of ``files`` (a number ``file_id`` and the whole ``content``).

    ``columns`` names the columns to take and the headers each may have; other
    columns are ignored, and one that a file lacks is null there. The result
    holds them as text, with ``file_id``, the record's ``place`` in its file from
    1, ``nth``, its place among the file's records with the same ``key``, and
    ``problem``: null, or what keeps the record from being read. A file that
    lacks a ``required`` column gives one row with place 0 that names the
    column. Blank lines are no records.
    """
    names = list(columns)
    at_key = names.index(key) if key else None
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.string()] * len(names)]
    fields = ["file_id", "place", "nth", "problem", *names]

    def batch_of(values: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=fields)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(LONGEST_FIELD)
        for batch in batches:
            for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                reader = csv.reader(io.StringIO((content.as_py() or "").removeprefix("\ufeff"), newline=""))
                header = next(reader, [])
                spots = [next((header.index(h) for h in columns[name] if h in header), None) for name in names]
                lacking = [name for name, spot in zip(names, spots) if spot is None and name in required]
                if lacking:
                    yield batch_of([[file_id], [0], [None], [NO_COLUMN + lacking[0]], *[[None]] * len(names)])
                    continue
                seen, place = defaultdict(int), 0
                records = (record for record in reader if record)
                while chunk := list(islice(records, BATCH_RECORDS)):
                    problems = [None if len(r) == len(header) else WRONG_WIDTH for r in chunk]
                    filled = [r if len(r) >= len(header) else r + [None] * (len(header) - len(r)) for r in chunk]
                    texts = [[None] * len(chunk) if spot is None else [r[spot] for r in filled] for spot in spots]
                    nth = []
                    for value in texts[at_key] if key else [None] * len(chunk):
                        seen[value] += 1
                        nth.append(seen[value])
                    yield batch_of([[file_id] * len(chunk), range(place + 1, place + len(chunk) + 1), nth, problems, *texts])
                    place += len(chunk)

    schema = ", ".join(["file_id long, place long, nth long, problem string", *[f"`{name}` string" for name in names]])
    return files.select(F.col("file_id").cast("long").alias("file_id"), "content").mapInArrow(parse, schema)


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_id, content`` of the text files under ``path``, numbered from 0 in the order of their names."""
    names = spark.read.format("binaryFile").load(path).select(F.col("path").alias("_path"))  # Reads no content.
    # One row per file.
    numbers = names.withColumn("file_id", F.row_number().over(Window.orderBy("_path")) - 1)
    texts = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("content"))
    return texts.join(numbers, "_path").select("file_id", "content")


def number_by_key(records: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: a record's place among all with its ``key``, by file, then place in the file, from 1.

    Only counts per key and file are put in order, so a key that holds a large
    share of all records is no burden. ``records`` is read twice and should be
    a written table.
    """
    counts = records.groupBy(key, "file_id").agg(F.max("nth").alias("_n"))
    before = Window.partitionBy(key).orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(F.col(key).alias("_key"), F.col("file_id").alias("_file"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("file_id") == F.col("_file"))
    return records.join(first, same).withColumn(name, F.col("_first") + F.col("nth")).drop("_key", "_file", "_first")
