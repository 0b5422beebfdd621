"""Reshaping between the paired per-side layout and long layouts.

Unpivoting uses a generator over an array of structs, so each input row is
expanded in place inside one stage: no shuffle and one scan whatever the
number of sides or statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_sides(df: DataFrame, ids: Sequence[str], stems: Sequence[str],
                  sides: Sequence[int] = (1, 2), side_col: str = "side") -> DataFrame:
    """One row per input row and side; ``<stem><side>`` becomes ``<stem>``."""
    structs = [F.struct(F.lit(s).alias(side_col),
                        *[F.col(f"{stem}{s}").alias(stem) for stem in stems])
               for s in sides]
    return df.select(*ids, F.inline(F.array(*structs)))


def stack_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                  name: str = "metric", value: str = "value") -> DataFrame:
    """One row per input row and metric, values cast to double."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(list(ids), list(metrics), name, value)
