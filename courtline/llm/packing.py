"""Packing documents into training sequences of one length.

Documents are tokenized, ended by a separator and, only if longer than a
sequence, cut. The plan is made from the histogram of lengths alone: all
patterns of up to three lengths that fill a sequence are enumerated, a
non-negative least-squares fit says how often to repeat the most useful ones
(Krell et al., 2021), the counts are rounded down, and what is left is packed by best fit.
So the plan costs the same for any number of documents. Then every document
finds its place by its rank among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents, texts, written
from courtline.llm.wordpieces import encoder, tokenizer_path

SEQUENCE = 2048
SEPARATOR = 0
#: Patterns that the fit may use, which bounds its time; best fit places what they leave.
FITTED_PATTERNS = 100


def tokenized_pieces(docs: DataFrame, path: str, length: int = SEQUENCE) -> DataFrame:
    """Columns ``doc_id, piece, start, length, ids_crc32`` and the piece's number ``nth`` among those
    of its length in one ``task``."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = encoder(path), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    size = len(part) // 4
                    rows.append((doc_id, piece, at // 4, size, crc32(part), task, seen[size]))
                    seen[size] += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
        words.forget()

    return docs.mapInArrow(cut, schema)


def full_patterns(size: int) -> np.ndarray:
    """All ways to add up one, two or three sizes to ``size``; unused places hold 0."""
    a, b = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    c = size - a - b
    fits = (a <= b) & (b <= c)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> dict[int, float]:
    """How often to repeat which patterns so that they use each size about as often as it counts.

    Non-negative least squares by active sets (Lawson and Hanson), with errors
    multiplied by each size's ``weight``. Patterns join the fit by how much they
    improve it, ``FITTED_PATTERNS`` at most.
    """
    target, used = counts * weight, np.zeros(0, np.int64)
    x, own = np.zeros(0), np.zeros((len(counts), 0))
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    for _ in range(FITTED_PATTERNS):
        gain = ((target - own @ x) * weight)[patterns].sum(axis=1)
        gain[used] = -np.inf
        if gain.max(initial=-np.inf) <= tolerance:
            break
        used, x = np.append(used, gain.argmax()), np.append(x, 0.0)
        column = np.bincount(patterns[used[-1]], minlength=len(counts)) * weight
        own = np.column_stack([own, column])
        while True:
            best = np.linalg.solve(own.T @ own + 1e-9 * np.eye(len(used)), own.T @ target)
            low = best <= 0
            if not low.any():
                break
            x = x + (x[low] / np.maximum(x[low] - best[low], 1e-300)).min() * (best - x)
            stays = x > 1e-12 * max(x.max(), 1)
            used, x, own = used[stays], x[stays], own[:, stays]
        x = best
    return dict(zip(used.tolist(), x.tolist()))


def pack_sizes(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of sizes and how often each is used, so that ``counts[s]`` pieces of size ``s`` have a place each."""
    size = len(counts) - 1
    left, plan = counts.astype(np.int64).copy(), []
    if left[size]:
        plan.append(([size], int(left[size])))
        left[size] = 0
    patterns = full_patterns(size)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    # Errors count by size: small pieces left over find room more easily than large ones.
    repeats = fitted_repeats(patterns, left, np.arange(size + 1) / size)
    for k, repeat in sorted(repeats.items(), key=lambda item: (-item[1], item[0])):
        sizes = [int(s) for s in patterns[k] if s]
        need = {s: sizes.count(s) for s in sizes}
        if n := int(min([repeat + 1e-6, *(left[s] // m for s, m in need.items())])):
            plan.append((sizes, n))
            for s, m in need.items():
                left[s] -= m * n
    # Best fit for the rest, largest first, all sequences of one pattern at a time.
    rooms: dict[int, list[tuple[list[int], int]]] = {}
    for s in range(size, 0, -1):
        while left[s]:
            room = min((r for r, open_ in rooms.items() if r >= s and open_), default=size)
            sizes, n = rooms[room].pop() if rooms.get(room) else ([], int(left[s]))
            fit = int(min(n, left[s])) if room > s or sizes else n
            if fit < n:
                rooms.setdefault(room, []).append((sizes, n - fit))
            rooms.setdefault(room - s, []).append(([*sizes, s], fit))
            if not sizes and room >= 2 * s:
                # New sequences: open only as many as this size fills.
                per = room // s
                rooms[room - s].pop()
                whole, rest = divmod(fit, per)
                if whole:
                    rooms.setdefault(room - per * s, []).append(([s] * per, whole))
                if rest:
                    rooms.setdefault(room - rest * s, []).append(([s] * rest, 1))
            left[s] -= fit
    return plan + [group for open_ in rooms.values() for group in open_]


def places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows ``size, first rank, first sequence, slot``, ordered: which ranks of a size go where."""
    rows, sequence, taken = [], 0, {}
    for sizes, repeats in plan:
        for slot, s in enumerate(sizes):
            rows.append((s, taken.get(s, 0), sequence, slot))
            taken[s] = taken.get(s, 0) + repeats
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, path: str, length: int = SEQUENCE) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    An empty text is a separator alone. Rows that repeat an id are packed
    each. A null text must have been made an empty one (see ``tables.texts``).
    """
    pieces = written(tokenized_pieces(docs, path, length))
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = docs.sparkSession.sparkContext.broadcast(places(pack_sizes(counts)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = pieces.groupBy("length", "task").count()
    first = tasks.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, start, sequence, slot = table.value.T
        keys = (size << 48) + start
        for batch in batches:
            own, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(keys, (own << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence[at] + rank - start[at]), pa.array(slot[at])],
                                             names=[*batch.schema.names[:5], "sequence_id", "slot"])

    placed = ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, slot long")
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("slot")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return pack(texts(read_documents(spark, folder)), tokenizer_path())
