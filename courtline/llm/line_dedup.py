"""Boilerplate lines: lines that many sites share, found with one HyperLogLog sketch a line.

A line's spread is its number of distinct sites, or of distinct texts if there
are fewer, so a document copied to many sites isn't taken for boilerplate.
Sketches of the sites and texts of each line merge in Spark's aggregation. A
line whose estimate lies clearly above the threshold is boilerplate; one whose
estimate lies near it is counted exactly. Lines are compared in lower case
without surrounding white space; blank lines always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import keep_matching, read_documents, written

#: Sketches of 2^12 registers have a standard error of about 1.6 %.
SKETCH_BITS = 12
#: Estimates within this share of the threshold, three standard errors, are checked exactly.
MARGIN = 0.05
LINE = ["line_a", "line_b"]
#: A line is boilerplate on so many sites at least, and on this share of all sites.
MIN_SITES, MIN_SHARE = 5, 0.001
#: Shorter lines may be ordinary text on any number of sites.
MIN_WORDS = 3


def _lines(docs: DataFrame, site: str, text: str, min_words: int) -> DataFrame:
    """A row for each line of ``min_words`` words or more: its hash (two longs), site, text hash and place."""
    lines = docs.select(F.coalesce(docs[site].cast("string"), F.lit("")).alias("site"),
                        F.xxhash64(docs[text]).alias("text_a"), F.xxhash64(F.lit(1), docs[text]).alias("text_b"),
                        F.posexplode(F.split(docs[text], "\n")).alias("place", "line"))
    line = F.lower(F.trim(F.regexp_replace("line", r"[\x09\x0B-\x0D]", " ")))
    # One test of the raw line, since Spark would normalise a line again for each test of the result.
    enough = F.col("line").rlike(rf"^\s*+\S++(?:\s++\S++){{{min_words - 1}}}")
    return (lines.where(enough).withColumn("line", line)
            .select("site", "text_a", "text_b", "place", F.xxhash64("line").alias("line_a"),
                    F.xxhash64(F.lit(1), "line").alias("line_b")))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that occur on ``min_sites`` sites or more and in as many different texts."""
    sites, in_texts = (F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)) for c in ("site", "text_a"))
    spread = written(lines.groupBy(*LINE).agg(F.least(sites, in_texts).alias("spread"))
                     .where(F.col("spread") >= min_sites * (1 - MARGIN)))
    near = F.col("spread") <= min_sites * (1 + MARGIN)
    close = keep_matching(lines.select("site", "text_a", *LINE), spread.where(near), LINE)
    counted = (close.groupBy(*LINE).agg(F.count_distinct("site").alias("sites"), F.count_distinct("text_a").alias("texts"))
               .where(F.least("sites", "texts") >= min_sites))
    return spread.where(~near).select(*LINE).unionByName(counted.select(*LINE))


def site_threshold(docs: DataFrame, site: str = "source") -> int:
    """On how many sites a line is boilerplate, which grows with the number of sites."""
    return max(MIN_SITES, round(MIN_SHARE * docs.agg(F.approx_count_distinct(site)).first()[0]))


def remove_boilerplate(docs: DataFrame, min_sites: int, site: str = "source", text: str = "text", min_words: int = 1) -> DataFrame:
    """``docs`` without its boilerplate lines, with ``lines_removed`` added.

    Lines of fewer than ``min_words`` words stay.
    A missing site counts as one more site; a null text stays null. Rows are
    matched by the hash of their text, so ids may be missing or repeated.
    """
    lines = _lines(docs, site, text, min_words)
    found = written(boilerplate_lines(lines, min_sites))
    removed = written(keep_matching(lines.select("text_a", "text_b", "place", *LINE), found, LINE)
                      .groupBy("text_a", "text_b").agg(F.collect_set("place").alias("removed")))
    parts = F.split(docs[text], "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed")
    cleaned = F.array_join(F.transform(places, lambda i: F.get(parts, i)), "\n")
    joined = docs.join(removed, (F.xxhash64(docs[text]) == removed.text_a)
                       & (F.xxhash64(F.lit(1), docs[text]) == removed.text_b), "left")
    columns = [F.when(removed.removed.isNull(), docs[c]).otherwise(cleaned).alias(c) if c == text else docs[c]
               for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size(removed.removed), F.lit(0)).alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that too many sources share."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return remove_boilerplate(docs, site_threshold(docs), min_words=MIN_WORDS)
