"""Repeatable sampling and an exact train/test split.

Both rank rows by the MD5 digest of ``seed + ':' + key``, which makes the
choice independent of partitioning, file order and row order.

The split is exact: the first ``floor(fraction * n)`` rows in digest order
train. A global sort with one row number would put every row through one
task, so instead rows are bucketed by a digest prefix whose length grows
with ``n`` (about the square root of ``n`` buckets). Bucket counts form a
small table whose running totals give each bucket's offset; a row's global
rank is its bucket offset plus its rank inside the bucket, computed by a
window partitioned by bucket. The digest spreads rows evenly, so no bucket
is large, and the offset table, whose size is fixed by the prefix length, is
broadcast when that size is under a limit and joined by a shuffle otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def digest(key: str, seed: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_rows(df: DataFrame, key: str, n: int, seed: str = "10000") -> DataFrame:
    """``n`` distinct keys without replacement, each equally likely.

    Plans as a distributed top-k: every task keeps its ``n`` lowest digests
    and only those reach the final merge.
    """
    keys = df.select(key).distinct()
    return keys.orderBy(digest(key, seed), F.col(key)).limit(n)


def prefix_length(n: int) -> int:
    """Hex digits of digest prefix so that buckets number about sqrt(n)."""
    if n <= 256:
        return 1
    return max(1, min(8, math.ceil(math.log(n, 16) / 2)))


# Largest bucket-offset table that the split broadcasts; beyond it the offsets
# are joined by a shuffle instead.
MAX_BROADCAST_BUCKETS = 1 << 20


def exact_split(df: DataFrame, key: str, fraction: float = 0.8, seed: str = "10000",
                flag: str = "is_train",
                max_broadcast_buckets: int = MAX_BROADCAST_BUCKETS) -> DataFrame:
    """Add ``flag``: true for exactly ``floor(fraction * n)`` rows.

    Rows are ranked by (digest, key); ``key`` must be unique. The offset
    table has at most ``16 ** width`` rows, known before it is built, so it
    is broadcast only when that bound is within ``max_broadcast_buckets``.
    """
    n = df.count()
    n_train = math.floor(fraction * n)
    width = prefix_length(n)
    ranked = df.withColumn("_digest", digest(key, seed)) \
        .withColumn("_bucket", F.substring("_digest", 1, width))
    counts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    # At most 16**width (about sqrt(n)) rows, so one ordered window is cheap.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_bucket_n").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    within = Window.partitionBy("_bucket").orderBy("_digest", key)
    offsets = offsets.select("_bucket", "_offset")
    if 16 ** width <= max_broadcast_buckets:
        offsets = F.broadcast(offsets)
    out = (ranked.withColumn("_rank", F.row_number().over(within))
           .join(offsets, "_bucket")
           .withColumn(flag, (F.col("_offset") + F.col("_rank")) <= F.lit(n_train)))
    return out.drop("_digest", "_bucket", "_rank", "_offset")
