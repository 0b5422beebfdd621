"""Helpers to compare a Spark result with a DuckDB statement or with rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("points", "net_stats", "match_info")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, name + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        if pd.api.types.infer_dtype(out[col], skipna=True) == "date":
            out[col] = pd.to_datetime(out[col])
        if isinstance(out[col].dtype, pd.DatetimeTZDtype):
            out[col] = out[col].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    return out


def _same(a, b, tol: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, str):
        return v.tolist()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    df = _normalise(df)
    return [tuple(_plain(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                        tol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    sort_cols = key or list(actual.columns)
    a = rows_of(actual.sort_values(sort_cols, na_position="first").reset_index(drop=True))
    e = rows_of(expected.sort_values(sort_cols, na_position="first").reset_index(drop=True))
    for i, (ra, re_) in enumerate(zip(a, e)):
        for col, va, ve in zip(actual.columns, ra, re_):
            assert _same(va, ve, tol), f"row {i} column {col}: {va!r} != {ve!r}\n{ra}\n{re_}"


def assert_matches_sql(spark_df, sql: str, data_dir: str, key: list[str] | None,
                       tol: float = 1e-6) -> None:
    expected = duck(data_dir).execute(sql).fetchdf()
    actual = spark_df.toPandas()
    assert_frames_match(actual, expected, key, tol)
