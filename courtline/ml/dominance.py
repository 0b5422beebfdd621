"""Dominance analysis of predictors under McFadden's R-squared.

All ``2^p - 1`` logistic submodels are fitted together (one Spark pass per
Newton iteration, see ``courtline.ml.logistic``); the comparisons below only
combine their ``2^p`` fit measures on the driver.

For predictor ``x`` and size ``s``, the conditional contribution ``C_x(s)``
is the mean of ``R2(A + x) - R2(A)`` over the subsets ``A`` of size ``s``
that lack ``x``. General dominance is the mean of ``C_x(0..p-1)`` and the p
values add up to the full model's R-squared. ``x`` conditionally dominates
``y`` when ``C_x(s) > C_y(s)`` for every size, and completely dominates it
when ``R2(A + x) > R2(A + y)`` for every subset ``A`` of the other predictors.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtline.ml import logistic

# Subsets fitted in the same passes over the rows.
FITS_PER_PASS = 256


@dataclass
class Dominance:
    predictors: list[str]
    r2: dict[frozenset, float]

    @property
    def p(self) -> int:
        return len(self.predictors)

    def conditional(self, x: str) -> list[float]:
        others = [c for c in self.predictors if c != x]
        out = []
        for s in range(self.p):
            gains = [self.r2[frozenset(a) | {x}] - self.r2[frozenset(a)]
                     for a in itertools.combinations(others, s)]
            out.append(sum(gains) / len(gains))
        return out

    def general(self, x: str) -> float:
        c = self.conditional(x)
        return sum(c) / len(c)

    def complete_wins(self, x: str, y: str) -> tuple[int, int]:
        """Subsets of the other predictors where x adds more than y, and their number."""
        others = [c for c in self.predictors if c not in (x, y)]
        wins = total = 0
        for s in range(len(others) + 1):
            for a in itertools.combinations(others, s):
                base = frozenset(a)
                total += 1
                if self.r2[base | {x}] > self.r2[base | {y}]:
                    wins += 1
        return wins, total

    def ranking(self) -> list[tuple[str, float, int]]:
        """(predictor, general dominance, rank); rank 1 is the largest, ties by name."""
        scored = sorted(((self.general(x), x) for x in self.predictors),
                        key=lambda t: (-t[0], t[1]))
        return [(x, v, i + 1) for i, (v, x) in enumerate(scored)]


def analyse(train: DataFrame, label: str, predictors: Sequence[str]) -> Dominance:
    """Fit every non-empty subset of ``predictors`` and collect R-squared values.

    ``train`` must have no nulls in ``label`` or ``predictors``.
    """
    predictors = list(predictors)
    subsets = [list(c) for s in range(1, len(predictors) + 1)
               for c in itertools.combinations(predictors, s)]
    fits = [f for k in range(0, len(subsets), FITS_PER_PASS)
            for f in logistic.fit_many(train, label, subsets[k:k + FITS_PER_PASS])]
    r2 = {frozenset(): 0.0}
    for subset, f in zip(subsets, fits):
        r2[frozenset(subset)] = f.r2_mcfadden
    return Dominance(predictors, r2)
