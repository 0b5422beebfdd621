"""Proven best subsets of many predictors, found by branch and bound.

The search decides one predictor after another: in or out. For a whole batch
of partial decisions it keeps what the undecided predictors and the response
have left once the chosen ones are regressed out, so taking one more predictor
is one small update, and the residual sum of squares is read off the last
entry. A partial decision is given up once nothing below it can beat the best
subset known of any size. It works on a correlation matrix that Spark computes,
so its cost doesn't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Share of a predictor's variation under which it counts as given by the others.
DEPENDENT = 1e-10
# Largest entry of an inverse that is exact enough for a bound.
WELL_POSED = 1e5
# Gain in R² that is worth a new best subset; less may be rounding.
GAIN = 1e-12
# Undecided predictors from which a bound costs less than trying all below.
BOUND_FROM = 7
# Numbers that one batch of partial decisions holds, which bounds the memory of a search.
BATCH_NUMBERS = 1 << 22


def correlations(scatter: np.ndarray) -> np.ndarray:
    """Centred cross-products scaled to a diagonal of ones; constant columns become zero."""
    spread = np.sqrt(np.diag(scatter))
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    return scatter * np.outer(scale, scale)


def r_squared(corr: np.ndarray, chosen: Sequence[int]) -> float:
    """R² of the least-squares fit of the last column of ``corr`` on the ``chosen`` ones."""
    chosen = sorted(chosen)
    own, response = corr[np.ix_(chosen, chosen)], corr[chosen, -1]
    return float(np.clip(response @ np.linalg.pinv(own, rcond=DEPENDENT, hermitian=True) @ response, 0.0, 1.0))


def _hopeful(left: np.ndarray, size: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Which partial decisions may still lead to a subset better than the ``best`` residual of its size.

    With all undecided predictors the residual is lowest. A smaller subset has
    to drop some of them, and dropping ``d`` costs at least the ``d``-th smallest cost
    of dropping a single one.
    """
    open_ = left.shape[1] - 1
    # Predictors that the chosen ones already give stand apart, so that dropping them is free.
    given = np.einsum("bii->bi", left) <= DEPENDENT
    given[:, -1] = False
    left = np.where(given[:, :, None] | given[:, None, :], 0.0, left) + given[:, :, None] * np.eye(open_ + 1)
    reached = size[:, None] + open_ - np.arange(open_)
    try:
        inverse = np.linalg.inv(left)
    except np.linalg.LinAlgError:
        return (best[reached] > GAIN).any(1)
    diagonal = np.einsum("bii->bi", inverse)
    usable = (np.abs(inverse).max((1, 2)) < WELL_POSED) & (diagonal > 0).all(1)
    diagonal = np.where(usable[:, None], diagonal, 1.0)
    across = np.where(usable[:, None], inverse[:, :-1, -1], 0.0)
    lowest = 1 / diagonal[:, -1]
    without = 1 / np.maximum(diagonal[:, -1:] - across ** 2 / diagonal[:, :-1], 1e-300)
    # Column d: the least residual after dropping d predictors; at least one more is taken.
    bound = np.concatenate([lowest[:, None], np.sort(without, axis=1)[:, :-1]], axis=1)
    return ~usable & (best[reached] > GAIN).any(1) | usable & (bound < best[reached] - GAIN).any(1)


def best_of_each_size(corr: np.ndarray, path: Sequence[int]) -> list[list[int]]:
    """For k = 1, 2, ... the k predictors with the highest R², as positions in ``corr``.

    The last column of ``corr`` is the response. ``path`` orders all predictors,
    the most useful first; its beginnings are the first subsets to beat, and
    remain where nothing is better by more than rounding.
    """
    p = len(path)
    best = np.array([1.0, *[1.0 - r_squared(corr, path[:k]) for k in range(1, p + 1)]])
    members = [(1 << k) - 1 for k in range(p + 1)]
    order = [*path, p]
    batches = [(corr[np.ix_(order, order)][None], np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while batches:
        left, size, taken = batches.pop()
        open_ = left.shape[1] - 1
        if open_ >= BOUND_FROM:
            hopeful = _hopeful(left, size, best)
            left, size, taken = left[hopeful], size[hopeful], taken[hopeful]
        pivot, row, without = left[:, 0, 0], left[:, 0, 1:], left[:, 1:, 1:]
        factor = np.divide(1.0, pivot, out=np.zeros_like(pivot), where=pivot > DEPENDENT)
        within = without - (row * factor[:, None])[:, :, None] * row[:, None, :]
        more, joined = size + 1, taken | 1 << (p - open_)
        residual = within[:, -1, -1]
        for at in np.flatnonzero(residual < best[more] - GAIN):
            if residual[at] < best[more[at]] - GAIN:
                best[more[at]], members[more[at]] = max(residual[at], 0.0), int(joined[at])
        if open_ == 1 or not len(size):
            continue
        below = np.concatenate([without, within]), np.concatenate([size, more]), np.concatenate([taken, joined])
        step = max(BATCH_NUMBERS // open_ ** 2, 1)
        batches += [tuple(part[at:at + step] for part in below) for at in range(0, len(below[1]), step)]
    return [sorted(path[i] for i in range(p) if members[k] >> i & 1) for k in range(1, p + 1)]
