"""Spelling variants: rare words that are one edit away from a far more frequent one.

Two words that differ by one inserted, deleted or replaced character agree in
the first or in the second half of the shorter one. Words are grouped by these
halves, small groups are put together into tiles, and a large group is cut into
blocks of which every pair is a tile. Within a tile words are rows of padded
code-point matrices that are compared block by block: if the common prefix and
the common suffix of two words together reach the longer one's length minus
one, they are a single edit apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import written

#: Basic Latin and Latin-1 letters.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 7, 2
#: A word is a variant of a near one that is at least so many times as frequent.
TIMES = 10
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Rows of a tile, about, and those compared with all their partners at a time; fewer if words are very long.
TILE, ROWS_AT_ONCE, COMPARED_BYTES = 2_048, 64, 64 << 20


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n``: runs of letters with at least ``min_length`` of them, A-Z lower-cased, and how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shorter run matches nowhere, and a longer one from its first letter to its last.
        words, seen = re.compile(f"[{LETTERS}]{{{min_length},}}"), Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes leaves letters beyond A-Z alone.
                seen.update(words.findall(text.as_py().encode().lower().decode()))
                if len(seen) > COUNTED_WORDS:
                    yield table()
                    seen.clear()
        yield table()

    found = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _tiles(words: DataFrame) -> DataFrame:
    """Rows ``tile, i, j, own, key, half, word, n``: every pair of words with an equal half meets in one tile.

    ``half`` is the length of the shorter word of such a pair, negative for
    the second half. ``own`` is the word's block where a group has several.
    """
    length = F.length("word")
    halves = []
    for shorter in (length, length - 1):
        first = F.floor(shorter / 2).cast("int")
        halves += [F.struct(shorter.alias("half"), F.substring("word", F.lit(1), first).alias("part")),
                   F.struct((-shorter).alias("half"), F.substring("word", length - shorter + first + 1, length).alias("part"))]
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("at")).select(
        "word", "n", "at.half", F.xxhash64("at.half", "at.part").alias("key"))
    members = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.count_if(F.length("word") == F.abs("half")).alias("shorter"))
    members = written(members.where("members > 1 AND shorter > 0").drop("shorter"))
    small = members.where(F.col("members") <= TILE).agg(F.sum("members")).first()[0] or 0
    blocks = F.ceil(F.col("members") / TILE).cast("int")
    dealt = keyed.join(members, "key").withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("word"), blocks).cast("int")})
    with_partner = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.when(F.col("blocks") == 1, F.pmod("key", F.lit(small // TILE + 1))).otherwise(F.col("key"))
    return with_partner.select(tile.alias("tile"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                               "own", "key", "half", "word", "n")


def _code_points(words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matrices of the words' code points, left-aligned and reversed, that end in at least one 0."""
    width = int(sizes.max()) + 1
    sides = []
    for side in (words, [w[::-1] for w in words]):
        points = np.array(side, f"U{width}").view(np.uint32).reshape(len(words), width)
        sides.append(points.astype(np.uint8) if points.max() < 256 else points)
    return sides[0], sides[1]


def _compare(table: pa.Table) -> pa.Table:
    """Pairs of words of one tile that are a single edit apart, each in both directions."""
    # Words of like length lie together, so that a very long one doesn't widen the matrices of others.
    table = table.sort_by([("half", "ascending"), ("key", "ascending")])
    key, half, own = (table.column(c).to_numpy() for c in ("key", "half", "own"))
    group = np.concatenate([[0], np.cumsum((key[1:] != key[:-1]) | (half[1:] != half[:-1]))])
    one_block = table.column("i")[0] == table.column("j")[0]
    words = table.column("word").to_pylist()
    size = np.array([len(w) for w in words])
    left, right, a = [], [], 0
    while a < len(words):
        b = min(a + ROWS_AT_ONCE, len(words))
        end = int(np.searchsorted(group, group[b - 1], "right"))
        b = a + min(b - a, max(1, COMPARED_BYTES // int((end - a) * size[a:end].max())))
        end = int(np.searchsorted(group, group[b - 1], "right"))
        forward, backward = _code_points(words[a:end], size[a:end])
        prefix = (forward[:b - a, None] != forward[None]).argmax(axis=2)
        suffix = (backward[:b - a, None] != backward[None]).argmax(axis=2)
        longer, shorter = np.maximum(size[a:b, None], size[a:end]), np.minimum(size[a:b, None], size[a:end])
        near = (prefix + suffix >= longer - 1) & (longer - shorter <= 1) & (group[a:b, None] == group[a:end]) & (np.abs(half[a:b, None]) == shorter)
        # A pair may agree in both halves; then it counts by the first.
        near &= (prefix >= shorter // 2) == (half[a:b, None] > 0)
        near &= np.arange(a, end) > np.arange(a, b)[:, None]
        if not one_block:
            near &= own[a:b, None] != own[a:end]
        i, j = np.nonzero(near)
        left.append(a + i)
        right.append(a + j)
        a = b
    left, right = np.concatenate(left), np.concatenate(right)
    both, partners = np.concatenate([left, right]), np.concatenate([right, left])
    chosen, near = table.select(["word", "n"]).take(pa.array(both)), table.select(["word", "n"]).take(pa.array(partners))
    return pa.table({"word": chosen["word"], "n": chosen["n"], "near": near["word"], "near_n": near["n"]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of distinct ``words`` (word, n) that are a single edit apart, in both directions."""
    return _tiles(words).groupBy("tile", "i", "j").applyInArrow(_compare, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that one reaches by following forms.

    Every step leads to a word at least ``TIMES`` as frequent, so chains are
    short; each round doubles the steps taken.
    """
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        roots = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """One row per word of ``docs.text``: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters, A-Z lower-cased, with at least
    ``min_length`` of them and ``min_count`` occurrences (``n``) in all texts.
    ``form`` is the most frequent word a single edit away (of several the
    first in code-point order) if it is at least ``times`` as frequent, and
    ``root`` the word reached by following forms. Null and empty texts have no
    words; repeated rows count each; further columns are not read.
    """
    words = written(count_words(docs, min_length).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("by_n"), "near"))
    near = (near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"), F.first("n").alias("_n"))
            .withColumn("far_more", -F.col("best.by_n") >= times * F.col("_n")))
    near = written(near.select("word", "n_near", F.when(F.col("far_more"), F.col("best.near")).alias("form"),
                               F.when(F.col("far_more"), -F.col("best.by_n")).alias("form_n")))
    roots = _roots(near.where("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
