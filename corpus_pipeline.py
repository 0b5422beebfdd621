"""From raw documents to packed training sequences.

Documents without a known language go, then toxic ones, then exact copies,
then near copies; what is left is packed. Every stage reads what the one
before it has written, so a stage that fails can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import exact_dedup, language, ngram_join, packing, toxicity
from courtline.llm.tables import keep_matching, read_documents, texts, written
from courtline.llm.wordpieces import tokenizer_path

#: Text whose longest matches with every known language are shorter than this on average is in none of them.
#: Related languages with the same letters reach about 2.7; texts in known ones have 2.9 or more.
MIN_PHRASE_BYTES = 2.8


def beside(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns as ``others``, so that columns that a stage adds can't clash with them."""
    return docs.select("text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("others"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows made by ``beside``."""
    return rows.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; texts that are null or without letters go."""
    found = language.identify(beside(docs), language.fit_languages(docs))
    return restored(found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("phrase_bytes") >= MIN_PHRASE_BYTES)), docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = toxicity.fit_toxicity(texts(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return restored(toxicity.score_toxicity(beside(docs), model).where("score < 0.5"), docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their runs of five words.

    Where ids are missing or repeated, rows are told apart by a number of their own.
    """
    rows, key = docs, "doc_id"
    if docs.agg(F.count("*") != F.count_distinct("doc_id")).first()[0]:
        key = "__row"
        rows = written(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = ngram_join.similar_documents(texts(rows, key), words=5, similarity=80)
    copies = written(groups.where("component_id != doc_id").select(F.col("doc_id").alias(key)))
    return keep_matching(rows, copies, [key], "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack(texts(docs), tokenizer_path())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
