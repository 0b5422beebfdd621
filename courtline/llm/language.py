"""Language identification by cross-parsing against labelled text.

A suffix automaton of some labelled text per language accepts exactly the
strings that occur in it. A new text is cut greedily into the longest
phrases that the automaton accepts; the better the language fits, the longer
and so the fewer the phrases. Each phrase costs about the logarithm of the
training text's length, which turns the phrase counts into probabilities.

Only letters tell languages apart, so whatever lies between them counts as one
space. Letters that no training text has are in no phrase but begin one each,
so text in a script never learned has very short phrases.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import in_fold, keep_matching, read_documents, texts, written
from courtline.llm.textarrays import pieces, text_bytes

#: The training text: so many different labelled texts a language, and so many characters from somewhere in each.
SAMPLE_DOCUMENTS = 40
SAMPLE_CHARACTERS = 1_000
UNDETERMINED = "und"
#: Texts are parsed side by side in stretches of so many bytes.
STRETCH = 256
SLICE_BYTES = 8 << 20


def letters_only(text: Column) -> Column:
    """The text in lower case, with one space before, between and after its runs of letters."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = steps[at][symbol]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(steps)
        steps.append(dict(steps[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and steps[at].get(symbol) == target:
            steps[at][symbol] = copy
            at = link[at]
    return steps


@dataclass
class LanguageModel:
    """One table of parsing steps a language, over shared classes of bytes.

    ``tables[l][state + c]`` is twice the next state, plus one if a new
    phrase begins with ``c``; states are numbered by their place in the table.
    Most entries begin a phrase, so the model holds a language's number of
    states, its steps that begin a phrase, and place and value of all others.
    """

    languages: list[str]
    classes: np.ndarray
    automata: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
    cost: np.ndarray

    @cached_property
    def tables(self) -> list[np.ndarray]:
        """The tables in full. They take many times the room, so each worker fills in its own."""
        tables = []
        for states, begin, places, values in self.automata:
            table = np.tile(begin, states)
            table[places] = values
            tables.append(table)
        return tables

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Learn from one lower-case text a language."""
        data = {k: np.frombuffer(v.encode(), np.uint8) for k, v in sorted(samples.items())}
        letters = [b for b in np.unique(np.concatenate([*data.values(), np.zeros(0, np.uint8)])) if b >= 128 or chr(b).isalpha()]
        width, automata = len(letters) + 2, []  # Class 0 is for all but letters, the last for letters not learned.
        classes = np.array([width - 1 if b >= 128 or chr(b).isalpha() else 0 for b in range(256)], np.int32)
        classes[letters] = np.arange(1, len(letters) + 1)
        for text in data.values():
            steps = suffix_automaton(classes[text].tolist())
            begin = np.array([2 * width * steps[0].get(c, 0) + 1 for c in range(width)], np.int32)
            places = np.array([state * width + c for state, known in enumerate(steps) for c in known], np.int32)
            values = np.array([2 * width * x for known in steps for x in known.values()], np.int32)
            automata.append((len(steps), begin, places, values))
        cost = np.log([max(len(x), 2) for x in data.values()])
        return cls(list(data), classes, automata, cost)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        sizes = np.diff(offsets)
        counts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = offsets[:-1][owner] + nth * STRETCH
        size = np.minimum(sizes[owner] - nth * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")
        begin, size, owner = begin[order], size[order], owner[order]
        active = len(size) - np.searchsorted(size[::-1], np.arange(STRETCH), "right")
        symbols = self.classes[data]
        state = [np.zeros(len(size), np.int32) for _ in self.tables]
        found = [np.ones(len(size), np.int32) for _ in self.tables]
        for t, k in enumerate(active):
            if not k:
                break
            symbol = symbols[begin[:k] + t]
            for table, at, count in zip(self.tables, state, found):
                step = table[at[:k] + symbol]
                count[:k] += step & 1
                at[:k] = step >> 1
        return np.stack([np.bincount(owner, x, len(sizes)) for x in found], axis=1) if found else np.zeros((len(sizes), 0))

    def probabilities(self, phrases: np.ndarray) -> np.ndarray:
        bits = -phrases * self.cost
        odds = np.exp(bits - bits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn from up to ``SAMPLE_DOCUMENTS`` different texts of each non-null language, drawn by their hash.

    Of a longer text the characters come from a place that its hash chooses.
    Copies count once, and texts without letters don't count.
    """
    rows = docs.select(docs[lang].alias("lang"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("draw"))
    # The least hash of each of several parts: different texts, found without sorting or sending any.
    parts = (rows.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
             .groupBy("lang", F.pmod("draw", F.lit(8 * SAMPLE_DOCUMENTS)).alias("part")).agg(F.min("draw").alias("draw")))
    drawn = (parts.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
             .where(F.col("nth") <= SAMPLE_DOCUMENTS).select("lang", "draw"))
    chosen = keep_matching(rows, written(drawn), ["lang", "draw"]).withColumn("text", letters_only(F.col("text")))
    place = F.pmod("draw", F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    chosen = chosen.select("lang", "draw", F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in chosen.distinct().orderBy("lang", "draw").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel.fit({k: "\n".join(v) for k, v in samples.items()})


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``phrase_bytes`` (mean length of its phrases).

    The last phrase, which the text's end cuts short, isn't counted for the
    mean, or short texts would seem to have shorter phrases.
    Texts that are null or have no letter, and all texts if no language was
    learned, get ``und`` and zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "phrase_bytes"]
    rest = [c for c in docs.columns if c not in added]
    lowered = docs.select(*rest, F.when(docs[text].rlike(r"\p{L}"), letters_only(docs[text])).otherwise("").alias("__text"))
    lowered = lowered.withColumn("__text", F.coalesce("__text", F.lit("")))
    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double").add("phrase_bytes", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            best = np.full(batch.num_rows, len(names) - 1)
            score, phrase = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for a, b in pieces(offsets, SLICE_BYTES) if model.languages else ():
                part = offsets[a:b + 1] - offsets[a]
                phrases = model.phrases(data[offsets[a]:offsets[b]], part)
                chance = model.probabilities(phrases)
                winner, any_text = chance.argmax(axis=1), np.diff(part) > 0
                best[a:b][any_text] = winner[any_text]
                rows = np.arange(b - a)
                score[a:b] = chance[rows, winner] * any_text
                phrase[a:b] = np.diff(part) / np.maximum(phrases[rows, winner] - 1, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score), pa.array(phrase)],
                names=[*batch.schema.names[:-1], *added])

    return lowered.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, folder)
    model = fit_languages(docs.where(~in_fold(F.col("doc_id"), 5, 0)))
    found = identify(texts(docs), model)
    return found.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score", "phrase_bytes")
