"""Aggregate expressions with the missing-value rules the statistics need.

Spark's ``sum`` and ``avg`` skip nulls. A statistic here is missing instead
when any contributing row is unknown, the way a count over flags with a
missing flag cannot be known. Predicates use SQL's three-valued logic, so a
row only contributes an unknown when its predicate evaluates to null (for
example ``isAce`` is null on a point the side served, but a missing
``isAce`` on the other side's serve is irrelevant).

All expressions keep fixed-width buffers, so the aggregate plans as a
``HashAggregate`` with a partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_count(pred: Column) -> Column:
    """Rows where ``pred`` holds; null when ``pred`` is null on any row."""
    return F.when(F.count_if(pred.isNull()) > 0, F.lit(None).cast("long")) \
        .otherwise(F.count_if(pred))


def strict_mean(value: Column, where: Column) -> Column:
    """Mean of ``value`` over rows where ``where`` holds; null if any is null."""
    return F.when(F.count_if(where & value.isNull()) > 0, F.lit(None).cast("double")) \
        .otherwise(F.avg(F.when(where, value)))
