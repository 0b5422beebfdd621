"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's positives.

Components are rounded down to whole steps, so a score is an exact integer
inner product. Vectors are kept in slices of neighbours: each slice stores the
range of its vectors' angles to a few reference directions. By the triangle
inequality these ranges and an anchor's own angles bound the angle between
them; its cosine times the norms bounds the scores, with a margin for
rounding. Only slices whose bounds reach into a window of scores that an anchor
still looks for are scored.

Anchors are taken in groups of bounded size. Every group is compared with all
slices where these lie; each task returns its best rows, and Spark picks the
best of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import written

#: Steps that a component of 1.0 is worth.
STEPS = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of the positive's score.
WINDOW = (30, 90)
REFERENCES = 16
#: Vectors that a task sorts into slices at a time, and those of a slice.
SORTED_VECTORS, SLICE = 65_536, 1_024
#: Memory for the vectors of one group of anchors, and the anchors scored at a time.
GROUP_BYTES, ANCHORS_AT_ONCE = 32 << 20, 1_024
#: Radians by which computed angles may be off.
ANGLE_MARGIN = 1e-6


@dataclass
class Queries:
    """Anchors and, for each, the windows of scores it looks for (a row of ``low`` and ``high``)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows with a label and a vector without null or non-finite components."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col("embedding").cast("array<double>").alias("embedding")).where(~odd))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors in whole steps; a shorter one ends in zeros."""
    offsets = column.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(offsets[-1] - offsets[0]) - np.repeat(offsets[:-1] - offsets[0], sizes)] = \
        np.floor(STEPS * column.flatten().to_numpy())
    return out


def angles_to(references: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The angle of every vector to every unit vector in ``references``; that of a zero vector doesn't matter."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)
    return np.arccos(np.clip(vectors @ references.T / norms[:, None], -1, 1))


def slices(vectors: DataFrame, width: int, references: np.ndarray) -> DataFrame:
    """The vectors in slices of neighbours, with the least and greatest of their angles and norms."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            ids = np.concatenate([p.column(0).to_numpy() for p in parts])
            labels = np.concatenate([p.column(1).to_numpy() for p in parts])
            points = np.concatenate([_matrix(p.column(2), width) for p in parts])
            angles = angles_to(references, points)
            nearest = angles.argmin(axis=1)
            order = np.lexsort((ids, angles[np.arange(len(ids)), nearest], nearest))
            rows = []
            for at in range(0, len(ids), SLICE):
                own = order[at:at + SLICE]
                norms = np.linalg.norm(points[own], axis=1)
                bounds = np.concatenate([angles[own].min(axis=0), angles[own].max(axis=0), [norms.min(), norms.max()]])
                exact = np.float32 if np.abs(points[own]).max(initial=0) < 1 << 24 else np.float64
                rows.append((ids[own].tobytes(), labels[own].tobytes(), exact().itemsize, points[own].astype(exact).tobytes(), bounds.tobytes()))
            kinds = [pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              names=["ids", "labels", "bytes", "points", "bounds"])
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= SORTED_VECTORS:
                yield full(held)
                held, size = [], 0
        if held:
            yield full(held)

    return vectors.mapInArrow(cut, "ids binary, labels binary, bytes int, points binary, bounds binary")


def score_bounds(angles: np.ndarray, norms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest scores that vectors at ``angles`` may have with those of a slice."""
    k = angles.shape[1]
    near, far, (shortest, longest) = bounds[:k], bounds[k:2 * k], bounds[2 * k:]
    least = np.maximum(np.maximum(angles - far, near - angles).max(axis=1) - ANGLE_MARGIN, 0)
    greatest = np.minimum(np.minimum(angles + far, 2 * np.pi - angles - near).min(axis=1) + ANGLE_MARGIN, np.pi)
    upper, lower = np.cos(least), np.cos(greatest)
    upper *= norms * np.where(upper > 0, longest, shortest)
    lower *= norms * np.where(lower > 0, shortest, longest)
    margin = 1 + 1e-9 * norms * longest
    return lower - margin, upper + margin


class Best:
    """The ``k`` best rows found so far for each of many windows: the highest score, then the smallest id."""

    def __init__(self, windows: int, k: int) -> None:
        self.scores = np.full((windows, k), -np.inf)
        self.ids = np.full((windows, k), np.iinfo(np.int64).max)

    def add(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last, last_id = self.scores[window, -1], self.ids[window, -1]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        window, scores, ids = window[better], scores[better], ids[better]
        touched = np.unique(window)
        k = self.scores.shape[1]
        window = np.concatenate([window, np.repeat(touched, k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, window))
        window = window[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        kept = place < k
        self.scores[window[kept], place[kept]] = scores[order][kept]
        self.ids[window[kept], place[kept]] = ids[order][kept]


def search(stored: DataFrame, queries: Queries, k: int, same_label: bool) -> DataFrame:
    """For each window of ``queries`` the ``k`` best rows of the same or of other labels:
    ``anchor_id, window, rank, vec_id, score``. An anchor doesn't find its own id."""
    sent = stored.sparkSession.sparkContext.broadcast(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, width = sent.value, sent.value.vectors.shape[1]
        norms, windows = q.norms, q.low.shape[1]
        best = Best(len(q.ids) * windows, k)
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                points = np.frombuffer(row["points"], f"f{row['bytes']}").reshape(len(ids), width)
                bounds = np.frombuffer(row["bounds"])
                for at in range(0, len(q.ids), ANCHORS_AT_ONCE):
                    own = slice(at, at + ANCHORS_AT_ONCE)
                    lower, upper = score_bounds(q.angles[own], norms[own], bounds)
                    # A window that is full only takes rows at least as good as its last one.
                    wanted = np.maximum(q.low[own], best.scores[:, -1].reshape(-1, windows)[own])
                    open_ = (wanted <= upper[:, None]) & (q.high[own] >= lower[:, None]) & (wanted <= q.high[own])
                    active = np.flatnonzero(open_.any(axis=1))
                    if not len(active):
                        continue
                    largest = norms[own][active].max() * bounds[-1]
                    if largest >= 1 << 53:
                        raise ValueError("vectors are too long for exact scores: the product of their norms reaches 2^53")
                    kind = np.float32 if largest < 1 << 24 else np.float64
                    scores = q.vectors[own][active].astype(kind) @ points.T.astype(kind)
                    alike = q.labels[own][active][:, None] == labels
                    scores[(alike != same_label) | (q.ids[own][active][:, None] == ids)] = np.nan
                    for w in range(windows):
                        low, high = wanted[active, w].astype(kind), q.high[own][active, w].astype(kind)
                        i, j = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
                        if len(i):
                            best.add((at + active[i]) * windows + w, scores[i, j].astype(np.float64), ids[j])
        window, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(q.ids[window // windows]), pa.array((window % windows).astype(np.int32)), pa.array(best.ids[window, place]),
             pa.array(best.scores[window, place].astype(np.int64))], names=["anchor_id", "window", "vec_id", "score"])

    found = stored.select("ids", "labels", "bytes", "points", "bounds").mapInArrow(score, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has the columns ``vec_id``, ``label`` and ``embedding``. An
    anchor's positives are the best rows of its label; for each, the negatives
    are the best rows of other labels within ``window``. Higher scores come
    first, then smaller ids. Rows with a null id, label or vector, or with a
    null or non-finite component, take no part. A shorter vector counts as if
    it ended in zeros. Rows that repeat an id are found each, but an anchor is
    used once and never finds its own id. Further columns are not read.
    """
    rows = usable(vectors)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vec_id", "label", "embedding").toArrow()
    directions = np.concatenate([_matrix(b.column(2), width) for b in sample.to_batches()] or [np.ones((1, width))])
    directions = directions[np.linalg.norm(directions, axis=1) > 0] if directions.any() else np.ones((1, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    stored = written(slices(rows, width, directions))
    anchors = written(rows.where(is_anchor).dropDuplicates(["vec_id"]))
    groups = -(-anchors.count() * width * 8 // GROUP_BYTES)
    results = []
    for group in range(max(groups, 1)):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(groups, 1))) == group).toArrow().combine_chunks()
        points = np.concatenate([_matrix(b.column(2), width) for b in table.to_batches()] or [np.zeros((0, width))])
        ids, labels = (table.column(i).to_numpy().astype(np.int64) for i in (0, 1))
        everything = np.full((len(ids), 1), np.inf)
        queries = Queries(ids, labels, points, angles_to(directions, points), -everything, everything)
        near = search(stored, queries, positives, same_label=True).toArrow()
        anchor, rank, score = (near.column(c).to_numpy() for c in ("anchor_id", "rank", "score"))
        order = np.argsort(ids)
        place = order[np.searchsorted(ids[order], anchor)] if len(anchor) else anchor
        queries.low, queries.high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        queries.low[place, rank - 1] = -(-score * window[0] // 100)
        queries.high[place, rank - 1] = score * window[1] // 100
        chosen = positives_of(vectors.sparkSession, near)
        found = search(stored, queries, negatives, same_label=False).select(
            "anchor_id", (F.col("window") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        results.append(written(found.join(chosen, ["anchor_id", "nth"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    return reduce(DataFrame.unionByName, results)


def positives_of(spark, near: pa.Table) -> DataFrame:
    """An anchor's positives with their places."""
    table = near.select(["anchor_id", "rank", "vec_id", "score"]).rename_columns(["anchor_id", "nth", "positive_id", "positive_score"])
    return spark.createDataFrame(table)
