"""Column functions shared by the jobs.

All are compositions of built-in Spark expressions, so they stay inside
whole-stage code generation and can be pushed into scans where Spark allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ignore_case(c: str | Column, text: str) -> Column:
    """Literal substring test ignoring case; null input gives null."""
    return F.lower(col_of(c)).contains(text.lower())


def regex_extract(c: str | Column, pattern: str) -> Column:
    """First match of ``pattern``, or null when there is none."""
    return F.regexp_substr(col_of(c), F.lit(pattern))


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the text starts with one of ``prefixes``.

    Written as a disjunction of prefix tests so that Parquet scans receive it
    as pushed ``StringStartsWith`` filters. Null text gives null, which a
    filter drops.
    """
    expr = None
    for p in prefixes:
        test = col_of(c).startswith(p)
        expr = test if expr is None else (expr | test)
    return expr


def contains_none(c: str | Column, words: Iterable[str]) -> Column:
    """True when the text contains none of ``words`` (case-sensitive).

    Null text gives null, which a filter drops.
    """
    expr = None
    for w in words:
        test = ~col_of(c).contains(w)
        expr = test if expr is None else (expr & test)
    return expr


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; 0/0 and x/0 give null instead of failing."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def first_chars(c: str | Column, n: int) -> Column:
    return F.substring(col_of(c), 1, n)


def double_literal(x: float) -> str:
    """A Spark SQL double literal that parses back to exactly ``x``."""
    v = float(x)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"no finite SQL literal for {v!r}")
    return f"({v!r}D)"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def linear_form_sql(weights: Iterable[float], cols: Iterable[str], const: float) -> str:
    """SQL text of ``const + sum(w * col)`` over double-cast columns."""
    terms = [double_literal(const)]
    terms += [f"{double_literal(w)} * CAST({quoted(c)} AS DOUBLE)" for c, w in zip(cols, weights)]
    return "(" + " + ".join(terms) + ")"


def linear_form(weights: Iterable[float], cols: Iterable[str], const: float) -> Column:
    """``const + sum(w * col)`` as one column.

    The expression is handed to Spark as SQL text, so a form over many
    columns costs one call into the JVM instead of several per term.
    """
    return F.expr(linear_form_sql(weights, cols, const))
