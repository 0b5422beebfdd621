"""Whether functions of the predictors separate two classes, and so whether a logistic fit exists.

Write each row as the vector ``z`` of a 1 and its predictors, negated for class
0. A function separates the classes wholly if its coefficients ``b`` have
``z'b > 0`` on every row, and in part if ``z'b >= 0`` everywhere and not 0
everywhere. Either the rows allow such a ``b``, or the vectors balance: a sum of
them with weights above 0 is 0. Projecting a point on the cone that the vectors
span tells which: what the projection leaves over is 0, or it is a ``b``.

The projection is computed from a few rows on the driver. One pass over all rows
then looks for rows that the result doesn't satisfy, which join the few, until
there are none. Any number of groups of rows share the passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lengths under which what is left of a point counts as rounding, and rows as satisfied.
NOTHING = 1e-9
# Share of the largest eigenvalue under which predictors depend on each other.
DEPENDENT = 1e-12
# Standard deviation, as a share of the mean, that may be rounding of a constant.
CONSTANT = 1e-14
# Rows that a pass may return per group and question.
CANDIDATES = 8


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What is left of ``b`` after subtracting the nearest sum of the columns of ``a`` with weights of 0 or more."""
    weights, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(10 * a.shape[1] + 10):
        left = b - a @ weights
        gain = np.where(used, -np.inf, a.T @ left)
        if gain.max(initial=-np.inf) <= NOTHING / 10:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(weights)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                break
            step = (weights[low] / np.maximum(weights[low] - best[low], 1e-300)).min()
            weights = np.maximum(weights + step * (best - weights), 0)
            used &= weights > 1e-15 * max(weights.max(), 1e-300)
            weights[~used] = 0
            if not used.any():
                best = weights
                break
        weights = best
    return b - a @ weights


@dataclass
class Existence:
    """What keeps the rows of a group from having a logistic fit."""

    n: int
    separation: str | None
    dependent: bool

    @property
    def has_fit(self) -> bool:
        return self.separation == "none" and not self.dependent


def _signed_rows(batch: pa.RecordBatch, centre: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each row and its vector of length 1, from predictors centred and scaled within their group."""
    group, y, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
    x = (np.column_stack(x) - centre[group]) / spread[group]
    z = np.column_stack([np.ones(len(y)), x]) * np.where(y > 0, 1.0, -1.0)[:, None]
    return group, z / np.linalg.norm(z, axis=1, keepdims=True)


def fit_existence(data: DataFrame, label: str, features: Sequence[str], group: str, groups: int) -> list[Existence]:
    """For each group of rows whether its classes are separated (``complete``, ``partial``, ``none``; None without
    rows) and whether predictors depend on each other there.

    ``group`` numbers the groups from 0 to ``groups`` - 1. ``data`` has no nulls
    and should be a written table, since every pass reads it. Units of the
    predictors don't matter.
    """
    k = len(features) + 1
    rows = data.select(F.col(group).cast("int").alias("_group"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate([label, *features])])
    names = [f"_x{i}" for i in range(1, k)]
    centre, spread = np.zeros((groups, k - 1)), np.ones((groups, k - 1))
    for r in rows.groupBy("_group").agg(F.array(*map(F.avg, names)).alias("mean"), F.array(*map(F.stddev_pop, names)).alias("spread")).collect():
        centre[r["_group"]] = r["mean"]
        # What a constant's deviation has of rounding is left small.
        spread[r["_group"]] = [s if s > CONSTANT * abs(m) else max(abs(m), 1.0) for m, s in zip(r["mean"], r["spread"])]

    def add_up(batches):
        sums = np.zeros((groups, k * k + k + 1))
        for batch in batches:
            of_row, z = _signed_rows(batch, centre, spread)
            for g in np.unique(of_row):
                own = z[of_row == g]
                sums[g] += np.concatenate([(own.T @ own).ravel(), own.sum(axis=0), [len(own)]])
        at, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[at, place])], names=["g", "place", "value"])

    sums = np.zeros((groups, k * k + k + 1))
    for r in rows.mapInArrow(add_up, "g int, place int, value double").groupBy("g", "place").agg(F.sum("value").alias("value")).collect():
        sums[r["g"], r["place"]] = r["value"]
    sizes = sums[:, -1].astype(int)

    # A question is a group and a point; the rows of the first kind of question also hold a 1, so that b must clear every row.
    questions = {}
    for g in np.flatnonzero(sizes):
        questions[int(g), "complete"] = np.append(np.zeros(k), 1.0)
        questions[int(g), "partial"] = np.append(-sums[g, k * k:-1] / sizes[g], 0.0)
    chosen = {q: np.zeros((k + 1, 0)) for q in questions}
    # Vectors that add up to nothing balance as they are.
    answers = {q: False for q, point in questions.items() if np.linalg.norm(point) <= NOTHING}
    left = {q: point for q, point in questions.items() if q not in answers}
    while left:
        asked = [(g, kind == "complete", point.tolist()) for (g, kind), point in left.items()]

        def unsatisfied(batches):
            found = {}
            for batch in batches:
                of_row, z = _signed_rows(batch, centre, spread)
                for number, (g, clears, point) in enumerate(asked):
                    own = z[of_row == g]
                    own = np.column_stack([own, np.full(len(own), float(clears))])
                    gain = own @ np.array(point)
                    for part in range(CANDIDATES):
                        if len(gain[part::CANDIDATES]):
                            i = part + CANDIDATES * int(gain[part::CANDIDATES].argmax())
                            if gain[i] > max(NOTHING * np.linalg.norm(point), found.get((number, part), (0.0,))[0]):
                                found[number, part] = (float(gain[i]), own[i].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.int32()), pa.array([p for _, p in found], pa.int32()), pa.array([v[0] for v in found.values()], pa.float64()),
                 pa.array([v[1] for v in found.values()], pa.list_(pa.float64()))], names=["question", "part", "gain", "vector"])

        best = rows.mapInArrow(unsatisfied, "question int, part int, gain double, vector array<double>") \
            .groupBy("question", "part").agg(F.max_by("vector", "gain").alias("vector")).collect()
        names = list(left)
        for number, q in enumerate(names):
            new = [r["vector"] for r in best if r["question"] == number]
            if not new:  # Every row is satisfied.
                answers[q] = True
                del left[q]
                continue
            chosen[q] = np.unique(np.column_stack([chosen[q], np.array(new).T]), axis=1)
            left[q] = non_negative_fit(chosen[q], questions[q])
            if np.linalg.norm(left[q]) <= NOTHING:
                answers[q] = False
                del left[q]

    out = []
    for g in range(groups):
        if not sizes[g]:
            out.append(Existence(0, None, True))
            continue
        kind = "complete" if answers[g, "complete"] else "partial" if answers[g, "partial"] else "none"
        values = np.linalg.eigvalsh(sums[g, :k * k].reshape(k, k))
        out.append(Existence(int(sizes[g]), kind, bool(values[0] <= DEPENDENT * values[-1])))
    return out
