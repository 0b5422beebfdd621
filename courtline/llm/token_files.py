"""Token ids in binary files that give any token without decoding a block.

The files hold directly addressable codes (Brisaboa, Ladra and Navarro,
2013). An id is cut into chunks of 8 bits. The lowest chunks of all ids lie
in a row; a bitmap says which ids go on, and only those have a chunk on the
next level. A directory of bit counts turns a place on one level into the
place on the next, so token ``i`` takes one step a level.

Layout, all numbers little-endian: the magic bytes, then three 64-bit counts
(documents, tokens, levels) and each level's number of chunks, the document
ids and the end of each document (64-bit), then for each level its chunks,
its bitmap (lowest bit first, padded to 64 bits) and its directory (ones
before every 512th place, 64-bit).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents, texts, written
from courtline.llm.wordpieces import encoder, tokenizer_path
from courtline.session import checkpoint_dir

MAGIC = b"DACTOK01"
END_OF_TEXT = 2
#: A file is closed at the document that brings it to so many tokens.
FILE_TOKENS = 4_000_000
STEP = 512


def encode_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A file's content from its documents' ids, where each ends, and all their tokens."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        goes_on = rest >= 256
        bits = np.packbits(goes_on, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % 8))
        ones = np.concatenate([[0], np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(rest), STEP), dtype=np.int64))]) if len(rest) else np.zeros(1)
        levels.append((len(rest), (rest & 255).astype(np.uint8), bits, ones.astype("<i8")))
        rest = rest[goes_on] >> 8
    counts = np.array([len(doc_ids), len(ids), len(levels), *(level[0] for level in levels)], "<i8")
    return b"".join([MAGIC, counts.tobytes(), doc_ids.astype("<i8").tobytes(), ends.astype("<i8").tobytes(),
                     *(part.tobytes() for level in levels for part in level[1:])])


class TokenFile:
    """Reads tokens from a file that allows seeking; only the bytes of the wanted tokens are read."""

    def __init__(self, file) -> None:
        self.file = file
        if self._read(0, 8, np.uint8).tobytes() != MAGIC:
            raise ValueError("not a token file")
        documents, self.tokens, levels = (int(x) for x in self._read(8, 3, "<i8"))
        sizes = self._read(32, levels, "<i8")
        at = 32 + 8 * levels
        self.doc_ids, self.ends = self._read(at, documents, "<i8"), self._read(at + 8 * documents, documents, "<i8")
        at += 16 * documents
        self.levels = []
        for size in map(int, sizes):
            bits = at + size
            ones = bits + -(-size // 64) * 8
            self.levels.append((at, bits, ones))
            at = ones + 8 * (-(-size // STEP) + 1)

    def _read(self, at: int, count: int, kind) -> np.ndarray:
        self.file.seek(at)
        return np.frombuffer(self.file.read(count * np.dtype(kind).itemsize), kind)

    def read(self, begin: int, end: int) -> np.ndarray:
        """Tokens ``begin`` to ``end`` (excluded)."""
        ids, places, shift = np.zeros(end - begin, np.uint32), np.arange(end - begin), 0
        for chunks, bits, ones in self.levels:
            if begin >= end:
                break
            ids[places] |= self._read(chunks + begin, end - begin, np.uint8).astype(np.uint32) << np.uint32(shift)
            first = begin // STEP * STEP
            bitmap = np.unpackbits(self._read(bits + first // 8, -(-(end - first) // 8), np.uint8), bitorder="little")
            goes_on = bitmap[begin - first:end - first].astype(bool)
            begin = int(self._read(ones + 8 * (first // STEP), 1, "<i8")[0]) + int(bitmap[:begin - first].sum())
            places, shift = places[goes_on], shift + 8
            end = begin + len(places)
        return ids

    def document(self, k: int) -> np.ndarray:
        """Tokens of the k-th document of the file."""
        return self.read(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def open_store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder's address and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def write_tokens(docs: DataFrame, folder: str, path: str) -> DataFrame:
    """Write the tokens of all texts, each with an end id, to ``folder`` in ascending order of doc_id.

    Returns one row per file: ``file, first_id, documents, tokens, start``,
    where ``start`` counts the tokens of the files before it. Only files that
    it lists are complete; a failed task may leave others. Rows without an id
    come first, as id -1; rows that repeat an id are written each.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (store, base) = encoder(path), open_store(folder)
        store.create_dir(base)
        end_id = np.array([END_OF_TEXT], "<u4").tobytes()
        doc_ids, ends, parts, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{base}/{doc_ids[0]:020d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(name) as out:
                out.write(encode_file(np.array(doc_ids), np.array(ends), np.frombuffer(b"".join(parts), "<u4")))
            return pa.RecordBatch.from_pydict({"file": [name], "first_id": [doc_ids[0]], "documents": [len(doc_ids)], "tokens": [size]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end_id
                size += len(ids) // 4
                doc_ids.append(doc_id)
                ends.append(size)
                parts.append(ids)
                if size >= FILE_TOKENS:
                    yield close()
                    doc_ids, ends, parts, size = [], [], [], 0
        if doc_ids:
            yield close()

    ordered = (docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = written(ordered.mapInArrow(write, "file string, first_id long, documents long, tokens long"))
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it, and the checksum
    is that of the ids as unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["file"]) as file:
                    tokens = TokenFile(file)
                    sums = [crc32(tokens.document(k).astype("<u4").tobytes()) for k in range(len(tokens.ends))]
                starts = np.concatenate([[0], tokens.ends[:-1]])
                yield pa.RecordBatch.from_pydict({"doc_id": tokens.doc_ids, "start": starts + row["start"],
                                                  "n_tokens": tokens.ends - starts, "ids_crc32": np.array(sums, np.int64)})

    spread = files.select("file", "start").repartition(max(files.count(), 1))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents to the shared checkpoint folder and read the files back."""
    target = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    return read_tokens(write_tokens(texts(read_documents(spark, folder)), target, tokenizer_path()), target)
