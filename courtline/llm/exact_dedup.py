"""Exact duplicates: two-pass Bloom filtering, so that only possibly repeated texts are shuffled.

Texts are equal when their characters other than white space (space, tab,
line feed, vertical tab, form feed, carriage return) are equal; a null text
counts as empty. The first pass notes three bit positions for each text's
hash in a blocked Bloom filter and keeps the bits that two or more texts
hit. The second pass tests every text against those bits: a text with an
equal partner always hits only kept bits; of the others few do. Texts that
miss a kept bit are unique and go straight to the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents, written

#: White space that does not count, as a regular expression.
IGNORED = r"[\x20\x09-\x0D]+"
#: One block of the filter: what Spark's bitmap functions hold in one value.
BLOCK_BITS = 32_768
#: The largest filter, 64 MB, which is broadcast. Past some 30 million texts it
#: fills up, and more texts are shuffled; the result stays the same.
FILTER_BITS = 1 << 29
#: Groups with more than this share of the rows are looked up by broadcast; there are fewer than 1,000.
LARGE_GROUP = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), IGNORED, ""), 256)


def _bits(digest: Column, blocks: int) -> tuple[Column, list[Column]]:
    spread = F.xxhash64(digest)
    return (F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(blocks)),
            [F.shiftrightunsigned(spread, k * 15).bitwiseAND(BLOCK_BITS - 1) for k in range(3)])


def with_possible_repeats(rows: DataFrame, digests: DataFrame, digest: str = "text_sha256") -> DataFrame:
    """Add ``may_repeat`` to ``rows``: false only where ``digest`` occurs once in ``digests``."""
    blocks = 1 << max(0, math.ceil(math.log2(max(1, min(digests.count() * 16, FILTER_BITS)) / BLOCK_BITS)))
    block, bits = _bits(F.col(digest), blocks)
    hits = digests.select(block.alias("block"), F.explode(F.array_distinct(F.array(*bits))).alias("bit"))
    kept = (hits.groupBy("block", "bit").count().where("count > 1")
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("kept_bits")))

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("kept_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1

    found = is_set(bits[0]) & is_set(bits[1]) & is_set(bits[2])
    return (rows.withColumn("block", block).join(F.broadcast(kept), "block", "left")
            .withColumn("may_repeat", F.col("kept_bits").isNotNull() & found).drop("block", "kept_bits"))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its group of equal texts.

    Columns: ``doc_id``, ``keep_id`` (id of the row that stays: the longest
    original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat an id count each, and one of them is
    kept; rows without an id stay only if no equal text of their length has one.
    """
    rows = written(docs.select(
        docs[doc_id].cast("long").alias("doc_id"),
        F.length(F.coalesce(docs[text], F.lit(""))).alias("n_chars"),
        text_digest(docs[text]).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")))
    tested = with_possible_repeats(rows, rows)
    unique = tested.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    repeats = tested.where("may_repeat").drop("may_repeat")
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("by_id"), (-F.col("row")).alias("by_row")))
    groups = written(repeats.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
                     .select("text_sha256", "group_size", (-F.col("best.by_id")).alias("keep_id"),
                             (-F.col("best.by_row")).alias("keep_row")))
    large = F.col("group_size") > F.lit(rows.count() * LARGE_GROUP)
    of_large = F.broadcast(groups.where(large).select("text_sha256", F.struct("group_size", "keep_id", "keep_row")
                                                      .alias("large")))
    # A row found in a large group takes part in the shuffle under a key of its own, so that none is hot.
    key = F.when(F.col("large").isNull(), F.col("text_sha256")).otherwise(F.col("row").cast("string"))
    of_rest = groups.where(~large).select(F.col("text_sha256").alias("key"), F.struct("group_size", "keep_id", "keep_row")
                                          .alias("rest"))
    found = F.coalesce("large", "rest")
    grouped = (repeats.join(of_large, "text_sha256", "left").withColumn("key", key).join(of_rest, "key", "left")
               .select("doc_id", found["keep_id"].alias("keep_id"), found["group_size"].alias("group_size"),
                       (F.col("row") == found["keep_row"]).alias("kept"), "text_sha256"))
    return unique.unionByName(grouped)


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    The row that stays is the one ``duplicate_groups`` keeps. Only possibly
    repeated rows are shuffled, and of each group every task sends one.
    """
    columns = F.struct(*[docs[c] for c in docs.columns])
    rows = docs.select(columns.alias("document"), docs[doc_id].cast("long").alias("doc_id"),
                       F.length(F.coalesce(docs[text], F.lit(""))).alias("n_chars"),
                       text_digest(docs[text]).alias("text_sha256"))
    tested = with_possible_repeats(rows, written(rows.select("text_sha256")))
    order = F.struct("n_chars", (-F.col("doc_id")).alias("by_id"))
    first = (tested.where("may_repeat").groupBy("text_sha256")
             .agg(F.max_by("document", order).alias("document")).select("document.*"))
    return tested.where(~F.col("may_repeat")).select("document.*").unionByName(first)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return duplicate_groups(read_documents(spark, folder))
