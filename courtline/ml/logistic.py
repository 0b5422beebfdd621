"""Unpenalised logistic regression fitted by Newton's method on Spark.

Each Newton (IRLS) iteration is one Spark job. Every task turns its Arrow
batches into NumPy arrays and accumulates, for every model still iterating,
the gradient ``X'(y - p)``, the information matrix ``X'WX`` and the
deviance at the current coefficients; Spark then sums those partial results
per model and entry. The driver receives a few numbers per model, whatever
the number of rows, and solves a (k + 1) x (k + 1) system for the next step.

Many models over the same rows (all subsets of a predictor set, for
dominance analysis) iterate together: one pass serves them all, so 63 fits
cost about as many passes over the data as one.

Convergence follows the usual GLM rule: the relative change of deviance
``|D_t - D_{t-1}| / (|D_t| + 0.1)`` falls below ``tol``. The reported
coefficients, deviance and standard errors are all evaluated at the same
final coefficients.

Where a function of the predictors separates the classes, wholly or in part,
the deviance settles while the coefficients grow forever, so that rule alone
would report a maximum that doesn't exist. Each step also tells whether it does.
At coefficients with residuals ``r = y - p``, a Newton step ``d`` makes
``sum((r - p(1-p) x'd) x) = 0``. If ``|x'd| < 1`` on every row, these
weights keep the signs of the residuals, and such a balance of both classes
rules separation out. With separated classes, each step moves some row by 1 or
more.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from courtline.functions.scalar import linear_form

INTERCEPT = "(Intercept)"

PARTIAL_SCHEMA = StructType([
    StructField("model", IntegerType(), False),
    StructField("pos", IntegerType(), False),
    StructField("value", DoubleType(), False),
])

SUMMARY_SCHEMA = StructType([
    StructField("term", StringType(), False),
    StructField("estimate", DoubleType(), True),
    StructField("std_error", DoubleType(), True),
    StructField("z", DoubleType(), True),
    StructField("p_value", DoubleType(), True),
    StructField("residual_deviance", DoubleType(), True),
    StructField("null_deviance", DoubleType(), True),
    StructField("aic", DoubleType(), True),
    StructField("n", LongType(), True),
])


def _normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


@dataclass
class LogisticFit:
    """A fitted model: coefficients (intercept first) and their summary."""

    features: list[str]
    coefficients: np.ndarray
    information: np.ndarray
    deviance: float
    null_deviance: float
    n: int
    iterations: int
    converged: bool

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT] + list(self.features)

    @property
    def std_errors(self) -> np.ndarray:
        try:
            cov = np.linalg.inv(self.information)
        except np.linalg.LinAlgError:
            return np.full(len(self.coefficients), np.nan)
        return np.sqrt(np.clip(np.diag(cov), 0.0, None))

    @property
    def unique(self) -> bool:
        """Whether no other coefficients fit as well, as they do where predictors depend on each other."""
        return _directions(self.information).shape[1] == len(self.coefficients)

    @property
    def aic(self) -> float:
        return self.deviance + 2.0 * len(self.coefficients)

    @property
    def r2_mcfadden(self) -> float:
        """1 - deviance / intercept-only deviance."""
        return 1.0 - self.deviance / self.null_deviance

    def linear_predictor(self) -> Column:
        return linear_form(self.coefficients[1:], self.features, self.coefficients[0])

    def probability(self) -> Column:
        """Fitted probability of class 1, as a Spark expression."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))

    def transform(self, df: DataFrame, probability: str = "probability",
                  prediction: str = "prediction") -> DataFrame:
        """Add the probability and the class: 1.0 only when it exceeds 0.5."""
        return (df.withColumn(probability, self.probability())
                .withColumn(prediction, F.when(F.col(probability) > 0.5, F.lit(1.0))
                            .otherwise(F.lit(0.0))))

    def summary_rows(self) -> list[tuple]:
        se = self.std_errors
        rows = []
        for term, b, s in zip(self.terms, self.coefficients, se):
            z = float(b / s) if s and np.isfinite(s) and s > 0 else None
            p = _normal_two_sided(z) if z is not None else None
            rows.append((term, float(b), float(s) if np.isfinite(s) else None, z, p,
                         float(self.deviance), float(self.null_deviance), float(self.aic),
                         int(self.n)))
        return rows

    def summary(self, spark) -> DataFrame:
        """One row per term: estimate, standard error, z, p and the fit measures."""
        return spark.createDataFrame(self.summary_rows(), SUMMARY_SCHEMA)


def _partials_fn(label: str, features: Sequence[str],
                 specs: list[tuple[int, list[int], list[float], list[float], int]],
                 scales: dict[int, tuple[list[float], list[float]]]):
    """Per-task accumulator over Arrow batches for every model in ``specs``.

    ``specs`` holds (model id, column indices into [intercept] + features,
    current coefficients, the step that led to them, the model's group of rows),
    ``scales`` the mean and standard deviation of each column in each group. Only plain lists cross to the tasks, and the task
    function refers to nothing of this package, so executors need only
    NumPy and PyArrow.
    """
    names = [label] + list(features)
    groups = {m: group for m, *_, group in specs}

    def run(batches):
        acc, upper, moved = {}, {}, {}
        for m, idx, beta, step, _ in specs:
            k = len(idx)
            moved[m] = 0.0
            upper[m] = np.triu_indices(k)
            acc[m] = np.zeros(len(upper[m][0]) + k + 1)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = [np.asarray(batch.column(batch.schema.get_field_index(c))
                               .to_numpy(zero_copy_only=False), dtype=float) for c in names]
            of_row = batch.column(batch.schema.get_field_index("_group")).to_numpy()
            all_x = np.column_stack([np.ones_like(cols[0])] + cols[1:])
            parts = {}
            for g in set(groups.values()):
                centre, spread = map(np.asarray, scales[g])
                x = all_x[of_row == g] - centre
                parts[g] = cols[0][of_row == g], np.divide(x, spread, out=np.zeros_like(x), where=spread > 0)
            for m, idx, beta, step, group in specs:
                y, x = parts[group]
                if not len(y):
                    continue
                xm = x[:, idx]
                moved[m] = max(moved[m], float(np.abs(xm @ np.asarray(step)).max()))
                eta = xm @ np.asarray(beta)
                p = 1.0 / (1.0 + np.exp(-eta))
                w = p * (1.0 - p)
                info = xm.T @ (xm * w[:, None])
                grad = xm.T @ (y - p)
                # -2 log-likelihood, written with logaddexp to stay finite for large |eta|.
                dev = 2.0 * float(np.sum(y * np.logaddexp(0.0, -eta)
                                         + (1.0 - y) * np.logaddexp(0.0, eta)))
                acc[m] += np.concatenate([info[upper[m]], grad, [dev]])
        models, pos, values = [], [], []
        for m, vec in acc.items():
            models.extend([m] * len(vec))
            pos.extend(range(len(vec)))
            values.extend(vec.tolist())
            models.append(m)
            pos.append(-1)
            values.append(moved[m])
        yield pa.RecordBatch.from_arrays(
            [pa.array(models, pa.int32()), pa.array(pos, pa.int32()),
             pa.array(values, pa.float64())], schema=pa.schema(
                [("model", pa.int32(), False), ("pos", pa.int32(), False),
                 ("value", pa.float64(), False)]))

    return run


def _newton_pass(data: DataFrame, label: str, features: Sequence[str],
                 specs: list[tuple[int, list[int], list[float], list[float], int]],
                 scales: dict[int, tuple[list[float], list[float]]]) -> dict[int, tuple]:
    """Information matrix, gradient and deviance of every model in ``specs``, and the
    most by which its last step moved a row's linear predictor."""
    sums = (data.mapInArrow(_partials_fn(label, features, specs, scales), PARTIAL_SCHEMA)
            .groupBy("model", "pos").agg(F.sum("value").alias("value"), F.max("value").alias("most"))
            .collect())
    packed: dict[int, dict[int, float]] = {}
    for r in sums:
        packed.setdefault(r["model"], {})[r["pos"]] = r["value"] if r["pos"] >= 0 else r["most"]
    out = {}
    for m, idx, *_ in specs:
        k = len(idx)
        iu = np.triu_indices(k)
        size = len(iu[0]) + k + 1
        got = packed.get(m, {})
        vec = np.array([got.get(i, 0.0) for i in range(size)])
        info = np.zeros((k, k))
        info[iu] = vec[:len(iu[0])]
        info = info + np.triu(info, 1).T
        grad = vec[len(iu[0]):len(iu[0]) + k]
        out[m] = (info, grad, float(vec[-1]), got.get(-1, 0.0))
    return out


#: Steps that move every row by less than this prove that a maximum exists (1, less rounding).
PROVING_STEP = 0.99
#: Steps that a model whose deviance has settled may still take until that is proven.
FURTHER_STEPS = 10
#: Share of the largest eigenvalue under which predictors add no direction of their own.
COLLINEAR = 1e-12
#: Standard deviation, as a share of the mean, that may be rounding of a constant.
CONSTANT = 1e-14


class NotConverged(RuntimeError):
    """Newton's method didn't settle within the allowed number of steps."""


class Separated(ValueError):
    """The predictors separate the classes, so no finite coefficients have maximum likelihood."""


def _directions(info: np.ndarray) -> np.ndarray:
    """A basis of the coefficients that change any row, from the information at equal weights."""
    scale = np.sqrt(np.maximum(np.diag(info), 1e-300))
    values, vectors = np.linalg.eigh(info / np.outer(scale, scale))
    return vectors[:, values > COLLINEAR * values[-1]] / scale[:, None]


def _fit_models(rows: DataFrame, label: str, features: Sequence[str], models: Sequence[tuple[Sequence[str], int]],
                max_iter: int, tol: float) -> list[LogisticFit | Exception]:
    """Fit models (predictors, group of rows) over ``rows``, which hold their ``_group`` as a number.

    Returns for each its fit or the reason why there is none.
    """
    heads = {r["_group"]: r for r in rows.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("s"), F.array(*[F.avg(c) for c in features]).alias("mean"),
        F.array(*[F.stddev_pop(c) for c in features]).alias("spread")).collect()}
    out: dict[int, LogisticFit | Exception] = {}
    share = {}
    for m, (_, group) in enumerate(models):
        if group not in heads:
            out[m] = ValueError("no rows to fit")
            continue
        share[m] = float(heads[group]["s"]) / heads[group]["n"]
        if share[m] in (0.0, 1.0):
            out[m] = ValueError("logistic regression needs both classes in the rows")
    active = [m for m in range(len(models)) if m not in out]
    if not active:
        return [out[m] for m in range(len(models))]

    # Steps are taken on centred and scaled predictors, so that their units don't matter.
    scales = {}
    for g, head in heads.items():
        centre, spread = np.array([0.0, *head["mean"]]), np.array([1.0, *head["spread"]])
        spread[spread <= CONSTANT * np.abs(centre)] = 0.0
        scales[g] = centre.tolist(), spread.tolist()
    index = {c: i + 1 for i, c in enumerate(features)}
    cols = {m: [0] + [index[c] for c in models[m][0]] for m in active}
    beta = {m: np.zeros(len(cols[m])) for m in active}
    for m in active:
        beta[m][0] = math.log(share[m] / (1 - share[m]))

    def finished(m: int, info: np.ndarray, dev: float, steps: int) -> LogisticFit:
        """The fit with coefficients and information for the predictors as they were."""
        own, scale = (np.array(part)[cols[m]] for part in scales[models[m][1]])
        slopes = np.divide(beta[m], scale, out=np.zeros_like(beta[m]), where=scale > 0)
        slopes[0] -= slopes @ own
        back = np.diag(scale)
        back[:, 0] += own
        n = int(heads[models[m][1]]["n"])
        null_dev = -2.0 * n * (share[m] * math.log(share[m]) + (1 - share[m]) * math.log(1 - share[m]))
        return LogisticFit(list(models[m][0]), slopes, back @ info @ back.T, dev, null_dev, n, steps, True)

    last_dev: dict[int, float] = {}
    basis: dict[int, np.ndarray] = {}
    step = {m: np.zeros(len(cols[m])) for m in active}
    exists: set[int] = set()
    settled, halved = dict.fromkeys(active, 0), dict.fromkeys(active, 1)
    for it in range(1, max_iter + FURTHER_STEPS + 2):
        specs = [(m, cols[m], beta[m].tolist(), step[m].tolist(), models[m][1]) for m in active]
        for m, (info, grad, dev, moved) in _newton_pass(rows, label, features, specs, scales).items():
            names = ", ".join(models[m][0])
            if dev < 2 * math.log(2):  # Every row is on the right side.
                out[m] = Separated(f"{names} separate the classes")
                continue
            if it > 1 and moved * halved[m] < PROVING_STEP:
                exists.add(m)
            prev = last_dev.get(m)
            if prev is not None and it <= max_iter and not dev <= prev + tol * (prev + 0.1):
                # The step went too far: take back half of it.
                step[m], halved[m] = step[m] / 2, halved[m] * 2
                beta[m] = beta[m] - step[m]
                continue
            if prev is not None and abs(dev - prev) / (abs(dev) + 0.1) < tol:
                if m in exists:
                    out[m] = finished(m, info, dev, it - 1)
                    continue
                settled[m] += 1
                if settled[m] > FURTHER_STEPS:
                    out[m] = Separated(f"{names} separate the classes but for rows on the border")
                    continue
            elif it > max_iter:
                out[m] = NotConverged(f"no convergence in {max_iter} steps for {names}")
                continue
            last_dev[m] = dev
            if m not in basis:
                basis[m] = _directions(info)
            b = basis[m]
            try:
                step[m] = b @ np.linalg.solve(b.T @ info @ b, b.T @ grad)
            except np.linalg.LinAlgError:
                out[m] = Separated(f"{names} separate the classes")
                continue
            beta[m], halved[m] = beta[m] + step[m], 1
        active = [m for m in active if m not in out]
        if not active:
            break
    return [out[m] for m in range(len(models))]


def _numeric(data: DataFrame, label: str, features: Sequence[str], group: Column) -> DataFrame:
    return data.select(group.cast("int").alias("_group"), *[F.col(c).cast("double").alias(c) for c in [label, *features]])


def fit_many(data: DataFrame, label: str, subsets: Sequence[Sequence[str]],
             max_iter: int = 50, tol: float = 1e-8) -> list[LogisticFit]:
    """Fit one logistic model per predictor subset on the same rows.

    ``data`` must hold ``label`` (0/1) and every predictor named in
    ``subsets`` with no nulls; callers drop incomplete rows first so that all
    models see the same rows. ``data`` should be materialised, since it is
    read once per iteration. Collinear predictors share their effect. Raises
    ``Separated`` for a model whose predictors separate the classes, also where
    some rows lie on the border, and ``NotConverged`` for one that hasn't
    converged after ``max_iter`` steps.
    """
    features = list(dict.fromkeys(c for s in subsets for c in s))
    fits = _fit_models(_numeric(data, label, features, F.lit(0)), label, features, [(s, 0) for s in subsets], max_iter, tol)
    for fitted in fits:
        if isinstance(fitted, Exception):
            raise fitted
    return fits


def fit_groups(data: DataFrame, label: str, features: Sequence[str], group: str, groups: int,
               max_iter: int = 50, tol: float = 1e-8) -> list[LogisticFit | None]:
    """Fit the same model to each group of rows, all in the same passes.

    ``group`` is a column of numbers from 0 to ``groups`` - 1. A group whose rows
    define no fit (no rows, one class, separated classes) gives None; one that
    doesn't converge raises ``NotConverged``.
    """
    fits = _fit_models(_numeric(data, label, features, F.col(group)), label, features, [(features, g) for g in range(groups)], max_iter, tol)
    for fitted in fits:
        if isinstance(fitted, NotConverged):
            raise fitted
    return [None if isinstance(fitted, Exception) else fitted for fitted in fits]


def fit(data: DataFrame, label: str, features: Sequence[str], **kw) -> LogisticFit:
    """Fit a single model (see ``fit_many``)."""
    return fit_many(data, label, [list(features)], **kw)[0]
