"""Least-squares subset selection scored from a scatter matrix.

For predictors ``A`` and response ``y`` with centred cross-products ``S``,
the residual sum of squares of the least-squares fit with intercept is
``S_yy - S_yA S_AA^-1 S_Ay``. With the moments computed by Spark, every
candidate subset is scored on the driver in O(k^3) without touching rows, so
an exhaustive search over 13 predictors (8,191 subsets) or a forward search
over 26 costs the same at any number of matches.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from courtline.ml.moments import Moments

# Relative tolerance under which two residual sums of squares count as tied.
TIE_TOLERANCE = 1e-10

# Share of the largest eigenvalue under which collinear predictors add no direction.
COLLINEAR = 1e-12

# Subsets scored per stacked solve, which bounds the driver memory of a search.
SCORE_CHUNK = 4096


@dataclass
class Step:
    k: int
    predictors: list[str]
    rss: float
    bic: float
    n: int
    added: str | None = None


def rss_of(m: Moments, label: str, cols: Sequence[str]) -> float:
    """Residual sum of squares; collinear predictors explain what their span does."""
    y = m.names.index(label)
    idx = m.index(cols)
    s_yy = m.scatter[y, y]
    if not idx:
        return float(s_yy)
    s_aa = m.scatter[np.ix_(idx, idx)]
    s_ay = m.scatter[idx, y]
    if np.linalg.matrix_rank(s_aa) < len(idx):
        beta = np.linalg.pinv(s_aa, rcond=COLLINEAR, hermitian=True) @ s_ay
    else:
        beta = np.linalg.solve(s_aa, s_ay)
    return float(max(s_yy - s_ay @ beta, 0.0))


def rss_of_many(m: Moments, label: str, combos: Sequence[Sequence[str]]) -> list[float]:
    """``rss_of`` for many subsets of one size, with stacked solves."""
    if not combos:
        return []
    y = m.names.index(label)
    idx = np.array([m.index(c) for c in combos], dtype=np.intp)
    if idx.shape[1] == 0:
        return [float(m.scatter[y, y])] * len(combos)
    s_aa = m.scatter[idx[:, :, None], idx[:, None, :]]
    s_ay = m.scatter[idx, y]
    full = np.linalg.matrix_rank(s_aa) == idx.shape[1]
    out = [0.0] * len(combos)
    if full.any():
        beta = np.linalg.solve(s_aa[full], s_ay[full][..., None])[..., 0]
        fitted = np.einsum("ij,ij->i", s_ay[full], beta)
        for pos, value in zip(np.flatnonzero(full), fitted):
            out[pos] = float(max(m.scatter[y, y] - value, 0.0))
    for pos in np.flatnonzero(~full):
        out[pos] = rss_of(m, label, combos[pos])
    return out


def _scored_in_chunks(m: Moments, label: str, combos, size: int | None = None):
    """(subset, rss) in the order ``combos`` yields them, ``SCORE_CHUNK`` solves at a time."""
    size = size or SCORE_CHUNK
    while True:
        chunk = list(itertools.islice(combos, size))
        if not chunk:
            return
        yield from zip(chunk, rss_of_many(m, label, chunk))


def bic(n: int, rss: float, tss: float, k: int) -> float:
    """Schwarz criterion relative to the intercept-only model."""
    if rss <= 0:
        return -math.inf
    return n * math.log(rss / tss) + (k + 1) * math.log(n)


def _better(rss: float, best: float | None, tss: float) -> bool:
    return best is None or rss < best - TIE_TOLERANCE * max(tss, 1.0)


def best_subsets(m: Moments, label: str, candidates: Sequence[str]) -> list[Step]:
    """For each size k, the subset with the lowest RSS.

    Subsets are visited in lexicographic order of the candidate list, so a
    tie goes to the one that comes first in that order.
    """
    tss = m.scatter[m.names.index(label)][m.names.index(label)]
    out = []
    for k in range(1, len(candidates) + 1):
        best, best_cols = None, None
        for combo, rss in _scored_in_chunks(m, label, itertools.combinations(candidates, k)):
            if _better(rss, best, tss):
                best, best_cols = rss, list(combo)
        if best_cols is not None:
            out.append(Step(k, best_cols, best, bic(m.n, best, tss, k), m.n))
    return out


def forward_selection(m: Moments, label: str, candidates: Sequence[str]) -> list[Step]:
    """Greedy path: at each step add the candidate that lowers RSS most."""
    tss = m.scatter[m.names.index(label)][m.names.index(label)]
    chosen: list[str] = []
    out = []
    for k in range(1, len(candidates) + 1):
        best, best_col = None, None
        for c in candidates:
            if c in chosen:
                continue
            rss = rss_of(m, label, chosen + [c])
            if _better(rss, best, tss):
                best, best_col = rss, c
        chosen.append(best_col)
        out.append(Step(k, list(chosen), best, bic(m.n, best, tss, k), m.n, added=best_col))
    return out


def select_by_bic(path: Sequence[Step]) -> Step:
    """The step with the lowest BIC; ties go to the smallest size."""
    best = None
    for step in sorted(path, key=lambda s: s.k):
        if best is None or step.bic < best.bic:
            best = step
    return best


def least_squares(m: Moments, label: str, cols: Sequence[str]) -> dict[str, float]:
    """Intercept and slopes of the least-squares fit of ``label`` on ``cols``."""
    y = m.names.index(label)
    idx = m.index(cols)
    beta = np.linalg.solve(m.scatter[np.ix_(idx, idx)], m.scatter[idx, y])
    intercept = m.mean[y] - beta @ m.mean[idx]
    out = {"(Intercept)": float(intercept)}
    out.update({c: float(b) for c, b in zip(cols, beta)})
    return out
