"""Toxic text, learned from confirmed toxic documents and unlabelled ones.

Few toxic documents are confirmed, and the others aren't known to be clean.
Non-negative positive-unlabelled learning (Kiryo et al., 2017) fits a
classifier all the same: the risk on clean text is estimated as the risk on
unlabelled text less the toxic share of it, and never falls below zero.

A text is described by the words and word beginnings it contains, of those
that are much more frequent in toxic than in unlabelled text. One
Aho-Corasick pass over the text finds them all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nsmallest
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import in_fold, read_documents, texts

#: The training sample: so many toxic and so many unlabelled documents.
TOXIC_DOCUMENTS = 3_000
UNLABELLED_DOCUMENTS = 6_000
#: A feature is so many times as frequent in toxic as in unlabelled text, and its number of toxic
#: documents lies so many standard deviations above what its frequency in unlabelled text would give.
MIN_RATIO = 4.0
MIN_DEVIATIONS = 6.0
FEATURES = 2_000
#: Letters of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6)


def plain_words(text: Column) -> Column:
    """The text's words in lower case, each between single spaces."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))


def _marks(words: str) -> set[str]:
    """All words (between spaces) and word beginnings (after a space) of a text."""
    distinct = set(words.split())
    return {f" {w} " for w in distinct} | {f" {w[:k]}" for w in distinct for k in BEGINNINGS if len(w) >= k}


def without_copies(rows: Sequence[str]) -> list[str]:
    """The texts less near copies of earlier ones, whose words would all seem to be signs of their class.

    A copy shares one of the four smallest hashes of its runs of three words
    with an earlier text.
    """
    seen, out = set(), []
    for text in rows:
        words = text.split()
        runs = {crc32(" ".join(words[k:k + 3]).encode()) for k in range(max(len(words) - 2, 1))}
        least = nsmallest(4, runs)
        if seen.isdisjoint(least):
            out.append(text)
        seen.update(least)
    return out


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, the intercept last, that minimise the non-negative PU risk under sigmoid loss.

    That loss is bounded, so confident toxic documents can't make up for others.
    """
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        of_toxic, of_unlabelled = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (toxic, unlabelled))
        clean_risk = of_unlabelled.mean() - prior * of_toxic.mean()
        up_toxic = prior * (toxic.T @ (of_toxic * (1 - of_toxic))) / len(toxic)
        up_unlabelled = unlabelled.T @ (of_unlabelled * (1 - of_unlabelled)) / len(unlabelled)
        slope = up_unlabelled - 2 * up_toxic if clean_risk >= 0 else up_toxic - up_unlabelled
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass
class ToxicityModel:
    """Marks to look for; weights for having each of them, having it twice, and an intercept."""

    marks: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, toxic: Sequence[str], unlabelled: Sequence[str], prior: float) -> ToxicityModel:
        """Learn from texts in the form of ``plain_words``; without toxic ones nothing is toxic."""
        if not toxic or not unlabelled:
            return cls([], np.array([-np.inf]))
        in_toxic, in_all = Counter(), Counter()
        for words in toxic:
            in_toxic.update(_marks(words))
        known = {m for m, n in in_toxic.items() if n >= MIN_DEVIATIONS}
        for words in unlabelled:
            in_all.update(_marks(words) & known)
        usual = {m: in_all[m] * len(toxic) / len(unlabelled) for m in known}
        clear = [m for m in known if in_toxic[m] >= max(MIN_RATIO * usual[m], usual[m] + MIN_DEVIATIONS * np.sqrt(usual[m] + 1))]
        marks = sorted(clear, key=lambda m: (usual[m] - in_toxic[m], m))
        model = cls(marks[:FEATURES], np.zeros(0))
        prior = min(max(prior, 1e-4), 0.5)
        model.weights = fit_positive_unlabelled(model.features(toxic), model.features(unlabelled), prior)
        return model

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for k, mark in enumerate(self.marks):
            found.add_word(mark, k)
        found.make_automaton()
        return found

    def found(self, automaton: ahocorasick.Automaton, words: str) -> list[int]:
        """Numbers of the features of a text: each mark in it, and again each mark that it has twice."""
        once, twice = set(), set()
        for _, mark in automaton.iter(words):
            (twice if mark in once else once).add(mark)
        return [*once, *(len(self.marks) + mark for mark in twice)]

    def features(self, rows: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(rows), 2 * len(self.marks)), np.float32)
        if self.marks:
            automaton = self.automaton()
            for k, words in enumerate(rows):
                out[k, self.found(automaton, words)] = 1
        return out


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The toxic share of all text is taken from the labels. All documents,
    labelled or not, may serve as unlabelled text. The sample is drawn by hash
    of the ids.
    """
    known = labels.where("toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    draw = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").orderBy(draw).limit(TOXIC_DOCUMENTS).select("doc_id", F.lit(1).alias("toxic"))
    others = (docs.select("doc_id").where("doc_id IS NOT NULL")
              .orderBy(draw).limit(UNLABELLED_DOCUMENTS).select("doc_id", F.lit(0).alias("toxic")))
    sample = docs.join(F.broadcast(toxic.unionByName(others)), "doc_id").select("toxic", plain_words(F.col("text")).alias("words"))
    rows: dict[int, list[str]] = {0: [], 1: []}
    for row in sample.toLocalIterator():
        rows[row["toxic"]].append(row["words"])
    return ToxicityModel.fit(without_copies(sorted(rows[1])), without_copies(sorted(rows[0])), float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is toxic; null and empty texts are scored like texts without marks."""
    rest = [c for c in docs.columns if c != "score"]
    words = docs.select(*rest, plain_words(F.coalesce(docs[text], F.lit(""))).alias("__words"))
    schema = docs.select(*rest).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, weights, intercept = model.automaton(), model.weights[:-1], model.weights[-1]
        for batch in batches:
            sums = np.full(batch.num_rows, intercept)
            for k, words in enumerate(batch.column(batch.num_columns - 1)) if model.marks else ():
                sums[k] += weights[model.found(automaton, words.as_py())].sum()
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-sums))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])

    return words.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of them."""
    docs = texts(read_documents(spark, folder))
    learn = ~in_fold(F.col("doc_id"), 5, 0)
    model = fit_toxicity(docs.where(learn), spark.read.parquet(f"{folder}/labels.parquet").where(learn))
    return score_toxicity(docs, model).select("doc_id", (~learn).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
