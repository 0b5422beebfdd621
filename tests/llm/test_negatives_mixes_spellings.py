"""Hard negatives, source mixes and spelling variants against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import hard_negatives, mixing, spelling

VECTORS = "vec_id long, label int, embedding array<float>, score string, ids int, window int"


def brute_negatives(rows):
    """All scores of whole-number vectors, sorted."""
    rows = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]

    def best(a, alike):
        scored = [(-sum(x * y for x, y in zip(a[2], v)), i) for i, label, v in rows if i != a[0] and (label == a[1]) == alike]
        return [(i, -s) for s, i in sorted(scored)]

    out = []
    for anchor in (r for r in rows if r[0] % 10 == 0):
        for positive, high in best(anchor, True)[:5]:
            inside = [(i, s) for i, s in best(anchor, False) if 30 * high <= 100 * s <= 90 * high][:10]
            out += [(anchor[0], positive, k + 1, i, high, s) for k, (i, s) in enumerate(inside)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = [(i, i % 3, (centres[i % 4] + draw.normal(size=6) * 0.3).tolist()) for i in range(300)]
    rows += [(i, i % 3, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(300, 380)]  # Equal vectors: ties go by id.
    rows += [(380, 1, None), (390, None, [1.0] * 6), (400, 1, [1.0, None]), (401, 2, [float("nan")] * 6), (410, 0, [float("inf")]),
             (420, 1, []), (430, 2, [0.0] * 6), (440, 0, [2.0, 1.0]), (None, 1, [1.0] * 6), (450, 7, [0.5] * 6)]
    vectors = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], VECTORS).repartition(5)
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", 1_000)  # Several groups of anchors.
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_negatives(rows)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


def test_score_bounds_hold():
    draw = np.random.default_rng(5)
    references = np.eye(4)
    near, anchors = draw.normal(size=4) * 50 + draw.normal(size=(40, 4)) * 5, np.floor(draw.normal(size=(200, 4)) * 99)
    angles, norms = hard_negatives.angles_to(references, near), np.linalg.norm(near, axis=1)
    bounds = np.concatenate([angles.min(axis=0), angles.max(axis=0), [norms.min(), norms.max()]])
    low, high = hard_negatives.score_bounds(hard_negatives.angles_to(references, anchors), np.linalg.norm(anchors, axis=1), bounds)
    scores = anchors @ near.T
    assert (low <= scores.min(axis=1)).all() and (high >= scores.max(axis=1)).all()
    assert (high - low < 2 * np.linalg.norm(anchors, axis=1) * norms.max()).mean() > 0.5


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") > 0).count() == 0


DOCS = "doc_id long, text string, source string, size int, weight string, target int"


def mixed(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], DOCS).repartition(4)
    found = [r.asDict() for r in mixing.mix(docs).collect()]
    assert len(found) == len(rows)
    return found


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    targets, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[t] for t in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return targets | share
        targets |= {s: 3 * sizes[s] for s in above}
        left -= sum(targets[s] for s in above)
        free -= above
    return targets


@pytest.mark.parametrize("broadcast", [True, False])
def test_mix_meets_targets(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(mixing, "LARGE_SOURCE", 0.2)
    monkeypatch.setattr(mixing, "BUCKET_BITS", 3)  # Several histograms until one hash is left.
    draw = random.Random(4)
    rows = [(i, "w " * draw.randrange(30), draw.choice(["a", "a", "a", "B", "é", None, "\U0001F600"])) for i in range(400)]
    rows += [(500, "one\ttwo same \x0b three", "tiny"), (501, "long " * 50_000, "single"), (502, None, "silent"), (503, " \n", "silent"),
             (504, "x y", None), (504, "x y", None)]
    found = mixed(spark, rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    assert {r["doc_id"]: r["size"] for r in found if r["doc_id"] > 499} == {500: 3, 501: 50_000, 502: 0, 503: 0, 504: 2}
    targets = expected_targets(sizes)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    for source, target in targets.items():
        assert target - 1.001 <= taken[source] <= target + 0.001
    assert sorted(map(str, found)) == sorted(map(str, mixed(spark, rows)))


def test_mix_takes_repeated_rows_alike(spark):
    found = mixed(spark, [(1, "a b c d", "x")] * 5 + [(2, "a b c d e f g h i j", "y")])
    assert len({r["taken"] for r in found if r["doc_id"] == 1}) == 1
    assert mixed(spark, []) == []
    assert [r["taken"] for r in mixed(spark, [(1, None, None), (2, "", "x")])] == [0, 0]


def edits(word):
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1:]
        for x in letters:
            yield word[:i] + x + word[i:]
            yield word[:i] + x + word[i + 1:]


@pytest.mark.parametrize("tile", [2_048, 8])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)  # A small tile cuts groups into blocks.
    draw, counts = random.Random(6), Counter()
    for stem in ("aaaaaaa", "bababababa", "grandezza", "möglichkeit", "straßenbahn", "international"):
        counts[stem] += 400
        for _ in range(60):
            word = draw.choice([w for w in counts if w[0] == stem[0]])
            counts[draw.choice([w for w in edits(word) if 5 <= len(w)])] += draw.choice([1, 2, 3, 30])
    counts.update({"internationale": 40, "internationalen": 4})  # A chain of two steps.
    text = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(text)
    rows = [(k, " 1, ".join(text[k::40])) for k in range(40)] + [(None, None), (41, ""), (42, "ÄÖÜäöüß"), (42, "ÄÖÜäöüß GRANDEZZA-grandezza")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"word": F.lit(1), "n": F.lit("x")}).repartition(3)
    counts.update({"ÄÖÜäöüß": 2, "grandezza": 2})
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n > 1}
    want = set()
    form = {}
    near = {w: ({*edits(w)} & words.keys()) - {w} for w in words}
    for w in words:
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        want.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(found) == len(want) and set(found) == want
    assert any(r[1] not in (None, r[2]) for r in want)


def test_spelling_of_long_and_missing_texts(spark):
    docs = spark.createDataFrame([("x" * 300_000,), ("x" * 300_000,), ("x" * 299_999 + " short",), (None,)] + [("x" * 299_999 + "y",)] * 20, "text string")
    found = sorted((r.word[-1], len(r.form or ""), r.n, r.n_near) for r in spelling.spelling_variants(docs).collect())
    assert found == [("x", 300_000, 2, 1), ("y", 0, 20, 1)]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    assert re.fullmatch(f"[{spelling.LETTERS}]+", "Àÿ")
