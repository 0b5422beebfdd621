"""Text quality by attention-based multiple-instance learning (Ilse et al., 2018).

Labels say whether a document is good, not which of its passages make it so.
Every passage is encoded; a gated attention layer, learned from the document
labels alone, weighs the passages; the weighted mean of their codes is
scored. So one passage of junk can decide, wherever it stands.

A passage is a line, or a stretch of a longer line. It is described by its
shares of single characters, of repeated words and of capitals, its length
and whether the document has it twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import in_fold, read_documents, texts
from courtline.llm.textarrays import WordHasher, pieces, text_bytes

#: The training sample: so many labelled documents.
SAMPLE_DOCUMENTS = 5_000
PASSAGE_BYTES = 2_000
SLICE_BYTES = 2 << 20
WIDTH = 16
#: Shares of 127 characters and of all others, and five more.
FEATURES = 133


def passages(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the first passage of each text; an empty text has one passage."""
    data = np.append(data, np.uint8(10))
    breaks = np.flatnonzero(data[:-1] == 10) + 1
    ends = np.union1d(breaks, offsets[1:])
    starts = np.union1d(np.append(ends[ends < offsets[-1]], 0), offsets[:-1])
    extra = [np.arange(a + PASSAGE_BYTES, b, PASSAGE_BYTES) for a, b in zip(starts, np.append(starts[1:], offsets[-1])) if b - a > PASSAGE_BYTES]
    starts = np.unique(np.concatenate([starts, *extra]))
    starts = starts[starts < offsets[-1]]
    if not len(starts):
        return np.zeros((len(offsets) - 1, FEATURES), np.float32), np.arange(len(offsets) - 1)
    sizes = np.diff(np.append(starts, offsets[-1]))
    number = np.repeat(np.arange(len(starts)), sizes)
    chars = np.minimum(data[:-1], 127).astype(np.int64)
    counts = np.bincount(number * 128 + chars, minlength=len(starts) * 128).reshape(-1, 128).astype(np.float32)
    words, first, _ = hasher(data[:-1], offsets)
    at = np.searchsorted(starts, first, "right") - 1
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (words[1:] == words[:-1]) & (at[1:] == at[:-1])
    n_words = np.bincount(at, minlength=len(starts))
    repeats = np.bincount(at, repeated, len(starts))
    content = np.zeros(len(starts), np.uint64)
    np.add.at(content, at, words)
    owner = np.searchsorted(offsets, starts, "right") - 1
    _, same, times = np.unique(np.stack([owner.astype(np.uint64), content]), axis=1, return_inverse=True, return_counts=True)
    length = np.maximum(sizes, 1)[:, None]
    features = np.hstack([
        np.sqrt(counts / length), np.stack([
            counts[:, 65:91].sum(1) / length[:, 0], repeats / np.maximum(n_words, 1), np.log1p(sizes) / 8,
            sizes / np.maximum(n_words, 1) / 10, (times[same.ravel()] > 1)], axis=1)]).astype(np.float32)
    # Empty texts share their start with the next one, so their passages are added here.
    empty = np.flatnonzero(np.diff(offsets) == 0)
    owner = np.append(owner, empty)
    order = np.argsort(owner, kind="stable")
    features = np.vstack([features, np.zeros((len(empty), FEATURES), np.float32)])[order]
    return features, np.searchsorted(owner[order], np.arange(len(offsets) - 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Scaling of the features and the layers' weights."""

    mean: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All intermediate values for standardised passages ``x`` of texts that begin at ``starts``."""
        p = self.layers
        code = np.tanh(x @ p["encode"] + p["encode_bias"])
        signal, gate = np.tanh(code @ p["signal"]), _sigmoid(code @ p["gate"])
        raw = (signal * gate) @ p["attend"]
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        share /= np.add.reduceat(share, starts)[owner]
        mean = np.add.reduceat(share[:, None] * code, starts, axis=0)
        return {"code": code, "signal": signal, "gate": gate, "share": share, "owner": owner, "mean": mean,
                "score": _sigmoid(mean @ p["score"] + p["score_bias"])}

    @classmethod
    def fit(cls, x: np.ndarray, starts: np.ndarray, good: np.ndarray, steps: int = 250, rate: float = 0.02,
            decay: float = 1e-4) -> QualityModel:
        """Learn from passages, the first passage of each document and the documents' labels (Adam, all rows a step)."""
        random = np.random.default_rng(0)
        mean, scale = x.mean(0), x.std(0) + 1e-2
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        p = {"encode": draw(x.shape[1], WIDTH), "encode_bias": np.zeros(WIDTH, np.float32), "signal": draw(WIDTH, WIDTH),
             "gate": draw(WIDTH, WIDTH), "attend": draw(WIDTH), "score": draw(WIDTH), "score_bias": np.zeros(1, np.float32)}
        model, x = cls(mean, scale, p), np.clip((x - mean) / scale, -8, 8)
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            v = model.forward(x, starts)
            error = ((v["score"] - good) / len(good)).astype(np.float32)
            by_mean = error[:, None] * p["score"]
            by_share = (by_mean[v["owner"]] * v["code"]).sum(1)
            by_raw = v["share"] * (by_share - np.add.reduceat(v["share"] * by_share, starts)[v["owner"]])
            by_signal = by_raw[:, None] * p["attend"] * v["gate"] * (1 - v["signal"]**2)
            by_gate = by_raw[:, None] * p["attend"] * v["signal"] * v["gate"] * (1 - v["gate"])
            by_code = v["share"][:, None] * by_mean[v["owner"]] + by_signal @ p["signal"].T + by_gate @ p["gate"].T
            by_code *= 1 - v["code"]**2
            slopes = {"encode": x.T @ by_code, "encode_bias": by_code.sum(0), "signal": v["code"].T @ by_signal,
                      "gate": v["code"].T @ by_gate, "attend": (v["signal"] * v["gate"]).T @ by_raw,
                      "score": v["mean"].T @ error, "score_bias": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + decay * p[k]
                first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope**2
                p[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return model

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.forward(np.clip((x - self.mean) / self.scale, -8, 8), starts)["score"]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality); None without labels.

    Up to ``SAMPLE_DOCUMENTS`` labelled documents are drawn by hash of their ids.
    """
    known = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    drawn = known.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    x, starts, good, hasher, total = [], [], [], WordHasher(), 0
    rows = docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality")
    for row in sorted(rows.toLocalIterator(), key=lambda r: r["doc_id"]):
        data = np.frombuffer(row["text"].encode(), np.uint8)
        features, _ = passages(data, np.array([0, len(data)]), hasher)
        x.append(features)
        starts.append(total)
        good.append(row["quality"])
        total += len(features)
    return QualityModel.fit(np.vstack(x), np.array(starts), np.array(good, np.float32)) if x else None


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is good; 0.5 if there was nothing to learn from."""
    rest = [c for c in docs.columns if c != "score"]
    if model is None:
        return docs.select(*rest, F.lit(0.5).alias("score"))
    shown = docs.select(*rest, F.coalesce(docs[text], F.lit("")).alias("__text"))
    schema = docs.select(*rest).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            scores = [model.score(*passages(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], hasher))
                      for a, b in pieces(offsets, SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([*scores, np.zeros(0)]).astype(float))],
                                             names=[*batch.schema.names[:-1], "score"])

    return shown.mapInArrow(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of them."""
    docs = texts(read_documents(spark, folder))
    learn = ~in_fold(F.col("doc_id"), 4, 2)
    model = fit_quality(docs.where(learn), spark.read.parquet(f"{folder}/labels.parquet").where(learn))
    return score_quality(docs, model).select("doc_id", (~learn).alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))
