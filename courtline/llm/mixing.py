"""Mixing sources to target weights: which documents a training mix takes, and how often.

Every source gets a target size in words. What the target holds beyond whole
copies of the source is filled with the documents whose hash lies below a
threshold of the source's own. Thresholds come from histograms: words are summed by
source and hash bucket, the bucket in which the budget runs out is found by
running sums, and only the documents of that bucket are summed again by finer
buckets, until it holds a single hash. So no documents are sorted, and
reruns choose the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents, written

#: A source's words are repeated at most so often.
MAX_REPEATS = 3
#: Sources take these weights in turn, in code-point order.
WEIGHTS = (1, 2, 3)
#: Bits of the hash that one histogram tells apart.
BUCKET_BITS = 12
#: Size up to which the table of sources is broadcast, in bytes of names and numbers.
BROADCAST_BYTES = 32 << 20
#: Sources with more than this share of all documents are broadcast always; there are fewer than 1,000.
LARGE_SOURCE = 0.001


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_source_columns(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``sources`` (a written table with ``source``, ``n_docs`` and more) to ``rows`` by source, null included.

    A small table is broadcast. Of a larger one, only the sources with very
    many documents are, so that no source is hot when the rest is shuffled.
    """
    size = sources.agg(F.sum(F.octet_length(F.coalesce("source", F.lit(""))) + 64), F.sum("n_docs")).first()

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, left.source.eqNullSafe(right._source), how).drop("_source")

    if (size[0] or 0) <= BROADCAST_BYTES:
        return joined(rows, F.broadcast(sources), "inner")
    large = F.col("n_docs") > F.lit(size[1] * LARGE_SOURCE)
    hot = F.broadcast(sources.where(large))
    return joined(rows, hot, "inner").unionByName(joined(joined(rows, hot.select("source"), "left_anti"), sources.where(~large), "inner"))


def ordered_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the sources in code-point order, null last, take ``weights`` in turn.

    Places are counted per range of names, so no task sees all sources.
    """
    ranged = written(sources.withColumn("_last", F.col("source").isNull()).repartitionByRange("_last", "source")
                     .withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition.
    first = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    place = F.col("_first") + F.row_number().over(Window.partitionBy("_range").orderBy("_last", "source")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (ranged.join(F.broadcast(first), "_range").withColumn("weight", F.get(cycle, (place % len(weights)).cast("int")))
            .drop("_last", "_range", "_first"))


def with_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: words for each source (``source_size``, ``weight``), by weight, for the size of all together.

    A target stops at ``max_repeats`` times its source's size. What it would
    have beyond goes to the others by weight, until none is above. Targets
    are then a common factor times the weight, or the limit.
    """
    limit = F.col("source_size") * float(max_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    factor, stopped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(factor) >= limit
        row = sources.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == stopped or not row[2]:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(factor), limit))
        stopped, factor = row[0], (total - (row[1] or 0)) / row[2]


def thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source the hash at which its ``budget`` of words runs out.

    ``rows`` has ``source, size, hash`` (63 bits). Adds to ``sources``
    ``at_hash``, the words still wanted there (``rest``) and those that
    documents with this hash have (``at_size``).
    """
    zero = F.lit(0).cast("long")
    found = sources.withColumns({"at_hash": zero, "at_size": zero, "rest": F.col("budget")})
    above = 63  # Bits below those that earlier histograms told apart.
    while above:
        bits = max(above - BUCKET_BITS, 0)
        open_ = written(found.where("rest > 0").select("source", "n_docs", "rest", "at_hash"))
        inside = with_source_columns(rows, open_)
        if above < 63:
            inside = inside.where(F.shiftright("hash", above) == F.shiftright("at_hash", above))
        sums = inside.groupBy("source", F.shiftright("hash", bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last"), F.first("rest").alias("wanted"))
        # At most 2 ** BUCKET_BITS rows a source.
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = written(sums.withColumn("upto", upto).where("upto > wanted AND upto - words <= wanted").select(
            F.col("source").alias("_source"), F.col("first").alias("_hash"), F.col("words").alias("_size"),
            (F.col("wanted") - F.col("upto") + F.col("words")).alias("_rest"), (F.col("first") < F.col("last")).alias("_several")))
        found = found.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").withColumns(
            {c: F.coalesce(new, c) for c, new in (("at_hash", "_hash"), ("at_size", "_size"), ("rest", "_rest"))}).select(*found.columns)
        if edge.where("_several AND _rest > 0").isEmpty():
            break
        above = bits
    return found


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """What a mix takes of every document: ``doc_id, source, size, source_size, target, taken``.

    ``size`` counts words and ``taken`` the words that the mix takes of the
    document, repeats included; the sum over a source is its target, rounded
    down. One document per source may be taken in part. Texts that are null or
    without words have size 0. A null source counts as one more source. Rows
    that repeat an id share its hash, so where the threshold falls on them each
    gives the same share. Further columns are not read.
    """
    rows = written(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                               F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 1).alias("hash")))
    totals = written(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")))
    sources = written(with_targets(written(ordered_weights(totals, weights)), max_repeats))
    copies = F.floor(F.try_divide(F.floor("target"), F.col("source_size")))
    sources = sources.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long"))
    sources = sources.withColumn("budget", (F.floor("target") - F.col("copies") * F.col("source_size")).cast("long"))
    found = written(thresholds(rows, sources).drop("weight", "budget"))
    further = (F.when(F.col("hash") < F.col("at_hash"), F.col("size"))
               .when((F.col("hash") == F.col("at_hash")) & (F.col("at_size") > 0), F.floor(F.col("size") * F.col("rest") / F.col("at_size")))
               .otherwise(0))
    return with_source_columns(rows, found).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size") + further).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents, as large as they are together."""
    return mix(read_documents(spark, folder))
