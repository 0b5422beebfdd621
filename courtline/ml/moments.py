"""Means and centred cross-products of numeric columns, computed on Spark.

Least squares, subset selection and discriminant analysis need only the row
count, the mean vector and the scatter matrix (centred cross-products) of
their variables, optionally per class. Two passes give them:

1. one grouped aggregate of ``count`` and ``avg`` per column;
2. one ``mapInArrow`` pass in which every task adds up
   ``(x - mean)(x - mean)'`` over its rows with NumPy, emitting one row per
   matrix entry; Spark sums those rows per group and entry.

Centring on the exact means keeps the precision that raw sums of squares
would lose, and the second pass replaces an aggregate of p(p+1)/2 separate
covariance expressions, which is slow to plan and compile for 27 columns.
The driver receives a p x p matrix per group, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

ENTRY_SCHEMA = StructType([
    StructField("grp", IntegerType(), False),
    StructField("pos", IntegerType(), False),
    StructField("value", DoubleType(), False),
])


@dataclass
class Moments:
    names: list[str]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def index(self, cols: Sequence[str]) -> list[int]:
        return [self.names.index(c) for c in cols]


def _scatter_fn(cols: Sequence[str], group: str | None, means: dict[int, list[float]]):
    """Task function: centred cross-product sums per group, as (grp, pos, value) rows.

    It refers only to NumPy and PyArrow, so executors need nothing else.
    """
    cols = list(cols)
    p = len(cols)

    def run(batches):
        upper = np.triu_indices(p)
        acc = {g: np.zeros(len(upper[0])) for g in means}
        centre = {g: np.asarray(m) for g, m in means.items()}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([
                np.asarray(batch.column(batch.schema.get_field_index(c))
                           .to_numpy(zero_copy_only=False), dtype=float) for c in cols])
            if group is None:
                groups = np.zeros(batch.num_rows, dtype=np.int64)
            else:
                groups = np.asarray(batch.column(batch.schema.get_field_index(group))
                                    .to_numpy(zero_copy_only=False)).astype(np.int64)
            for g in np.unique(groups):
                z = x[groups == g] - centre[int(g)]
                acc[int(g)] += (z.T @ z)[upper]
        grp, pos, val = [], [], []
        for g, vec in acc.items():
            grp.extend([g] * len(vec))
            pos.extend(range(len(vec)))
            val.extend(vec.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(grp, pa.int32()), pa.array(pos, pa.int32()), pa.array(val, pa.float64())],
            schema=pa.schema([("grp", pa.int32(), False), ("pos", pa.int32(), False),
                              ("value", pa.float64(), False)]))

    return run


def _grouped_moments(df: DataFrame, cols: Sequence[str], label: str | None) -> dict:
    cols = list(cols)
    p = len(cols)
    numeric = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]
    xnames = [f"_x{i}" for i in range(p)]
    if label is None:
        data = df.select(*numeric)
        heads = data.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.avg(c).alias(c) for c in xnames]).collect()
        codes = {0: None}
        rows = {0: heads[0]}
    else:
        data = df.select(F.col(label).cast("double").alias("_label"), *numeric)
        heads = data.groupBy("_label").agg(F.count(F.lit(1)).alias("_n"),
                                           *[F.avg(c).alias(c) for c in xnames]).collect()
        codes = {i: r["_label"] for i, r in enumerate(heads)}
        rows = dict(enumerate(heads))
        index = {v: i for i, v in codes.items()}
        code_col = F.lit(-1)
        for v, i in index.items():
            code_col = F.when(F.col("_label") == F.lit(v), F.lit(i)).otherwise(code_col)
        data = data.withColumn("_grp", code_col)
    means = {g: [float(r[c]) if r[c] is not None else 0.0 for c in xnames]
             for g, r in rows.items() if r["_n"] > 0}
    out = {}
    if not means:
        return out
    sums = (data.mapInArrow(_scatter_fn(xnames, None if label is None else "_grp", means),
                            ENTRY_SCHEMA)
            .groupBy("grp", "pos").agg(F.sum("value").alias("value")).collect())
    upper = np.triu_indices(p)
    packed: dict[int, np.ndarray] = {g: np.zeros(len(upper[0])) for g in means}
    for r in sums:
        packed[r["grp"]][r["pos"]] = r["value"]
    for g in means:
        scatter = np.zeros((p, p))
        scatter[upper] = packed[g]
        scatter = scatter + np.triu(scatter, 1).T
        out[codes[g]] = Moments(cols, int(rows[g]["_n"]), np.array(means[g]), scatter)
    return out


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Row count, means and scatter matrix of ``cols`` over all rows of ``df``.

    ``df`` must have no nulls in ``cols``.
    """
    got = _grouped_moments(df, cols, None)
    if not got:
        p = len(cols)
        return Moments(list(cols), 0, np.full(p, np.nan), np.zeros((p, p)))
    return got[None]


def class_moments(df: DataFrame, label: str, cols: Sequence[str]) -> dict[float, Moments]:
    """The same per value of ``label``."""
    return {float(k): v for k, v in _grouped_moments(df, cols, label).items()}


def pooled(per_class: dict[float, Moments]) -> Moments:
    """Moments of the union of classes from per-class moments (exact merge)."""
    parts = list(per_class.values())
    n = sum(m.n for m in parts)
    mean = sum(m.n * m.mean for m in parts) / n
    scatter = sum(m.scatter + m.n * np.outer(m.mean - mean, m.mean - mean) for m in parts)
    return Moments(parts[0].names, n, mean, scatter)
