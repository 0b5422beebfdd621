"""Small cases of the text operators: odd rows, brute-force results and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from courtline.llm import (byte_pairs, components, exact_dedup, fingerprints, language, line_dedup, ngram_join,
                           packing, quality, token_files, toxicity, wordpieces)
from courtline.llm.tables import written

SCHEMA = "doc_id long, text string, source string, score double, region string, size long"
WORDS = "the river bends past old mills and quiet farms where people trade wool bread salt tin glass rope".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empty and blank texts, repeated rows, other scripts, a very long text and near copies."""
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One."), (4, "One."), (5, "o N e."), (None, "One ."), (6, base), (7, near),
            (8, base.upper()), (9, prose(2, 60_000)), (10, "Größe  naïve  日本語 🙂\n\n it's  <|endoftext|> 12ab"), (11, "x y"), (12, "x\ty"), (None, None)]
    return [(i, t, None if k % 5 == 0 else f"s{k % 3}", 0.5, "here", 3) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def key(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def test_exact_duplicates(odd, odd_rows, empty):
    rows = exact_dedup.duplicate_groups(odd).collect()
    assert len(rows) == len(odd_rows)
    groups = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(hashlib.sha256(key(text).encode()).hexdigest(), []).append((-len(text or ""), doc_id is None, doc_id))
    for row in rows:
        group = groups[row.text_sha256]
        assert (row.group_size, row.keep_id) == (len(group), min(group, key=lambda x: (x[0], x[1], x[2] or 0))[2])
    assert sum(row.kept for row in rows) == len(groups)
    kept = exact_dedup.drop_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(key(r.text) for r in kept.collect()) == sorted({key(t) for _, t, *_ in odd_rows})
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


def test_large_groups_of_copies(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same text', concat('text ', id)) AS text")
    found = exact_dedup.duplicate_groups(rows).groupBy("kept").count().collect()
    assert {r["kept"]: r["count"] for r in found} == {True: 2001, False: 999}


def test_boilerplate_lines(spark, odd, empty):
    rows = [(i, f"Own line {i}.\nAll rights reserved.\n\n{'Half' if i % 2 else 'Rest'}", f"site{i}") for i in range(8)]
    docs = spark.createDataFrame([*rows, (8, None, "site8")], "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_boilerplate(docs, min_sites=5).collect()}
    assert found[3] == ("Own line 3.\n\nHalf", 1) and found[8] == (None, 0)
    exact = line_dedup.remove_boilerplate(docs, min_sites=4)
    assert {r.lines_removed for r in exact.where("text IS NOT NULL").collect()} == {2}
    assert line_dedup.remove_boilerplate(odd, min_sites=5).count() == 15
    assert line_dedup.remove_boilerplate(empty, min_sites=5).count() == 0


def test_copied_documents_and_short_lines_are_no_boilerplate(spark):
    rows = [(f"A notice on every site.\nAnd so.\nOwn line {k}.", f"site{k}") for k in range(40)]
    rows += [("One document that was copied.\nIts second line.", f"site{k}") for k in range(40)]
    docs = spark.createDataFrame(rows, "text string, source string")
    assert line_dedup.site_threshold(docs) == 5
    found = line_dedup.remove_boilerplate(docs, 5, min_words=3).groupBy("text").count().collect()
    assert {r["text"]: r["count"] for r in found} == {
        "One document that was copied.\nIts second line.": 40, **{f"And so.\nOwn line {k}.": 1 for k in range(40)}}


def test_fingerprints(spark, odd):
    old = "First part, same.\nSecond line. With two, or three clauses.\n\nNew section."
    docs = spark.createDataFrame([(old, old.replace("two", "2")), (old, old), (None, ""), ("a\nb", "a b")], "old string, new string")
    for name in ("old", "new"):
        docs = fingerprints.fingerprint(docs, name, f"of_{name}")
    rows = docs.select("of_old", "of_new", fingerprints.likeness(docs.of_old_clauses, docs.of_new_clauses).alias("near"),
                       fingerprints.changed_clauses(fingerprints.merkle_tree(docs.old), fingerprints.merkle_tree(docs.new)).alias("at")).collect()
    assert [r.of_old == r.of_new for r in rows] == [False, True, True, False]
    assert [tuple(x) for x in rows[0]["at"]] == [(0, 1, 1)] and rows[1]["at"] == [] and 0.5 < rows[0].near < 1 == rows[1].near
    assert fingerprints.fingerprint(odd, "text", "size").count() == 15


def test_half_edited_texts_without_marks_stay_alike(spark):
    # The texts are made up for the test: words without marks, Chinese characters, one word again and again, one letter.
    draw = random.Random(3)
    texts = [prose(7, 300), "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(900)), "spam " * 300, "x" * 2000]
    other = prose(8, 400)
    rows = [(k, t, t[:len(t) // 2] + other[:len(t) // 2], "A few more words " + t, other) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, edited string, longer string, other string")
    for name in ("text", "edited", "longer", "other"):
        docs = fingerprints.fingerprint(docs, name, f"of_{name}")
    near = [fingerprints.likeness(docs.of_text_clauses, docs[f"of_{name}_clauses"]).alias(name) for name in ("edited", "longer", "other")]
    found = docs.select("id", *near, F.size("of_text_clauses").alias("n"), F.size(F.array_distinct("of_text_clauses")).alias("distinct")).orderBy("id").collect()
    for row, text in zip(found, texts):
        assert 0.35 < row.edited < 0.65 and row.longer > 0.8 and row.other < 0.05
        assert row.n == row.distinct >= len(text.encode()) / 48


def test_language(spark, odd, empty):
    samples = {"a": "lorem ipsum dolor sit amet " * 20, "b": "der hund und die katze im garten " * 20}
    model = language.LanguageModel.fit(samples)
    text = samples["b"][:50]
    automaton, phrases, at = samples["a"], 1, ""
    for c in text:  # Greedy phrases by plain substring search.
        if at + c in automaton:
            at += c
        else:
            phrases, at = phrases + 1, c if c in automaton else ""
    data = np.frombuffer(text.encode(), np.uint8)
    assert model.phrases(data, np.array([0, 0, len(data)]))[1].tolist() == [phrases, 1]
    labelled = spark.createDataFrame([(k, v) for k, v in samples.items()] + [(None, "x"), ("a", None)], "lang string, text string")
    found = language.identify(odd, language.fit_languages(labelled))
    got = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[9][0] in "ab" and found.count() == 15
    assert language.identify(odd, language.fit_languages(labelled.limit(0))).where("lang_pred != 'und'").isEmpty()
    assert language.identify(empty, model).count() == 0


def test_languages_are_learned_from_whole_texts_and_not_from_copies(spark):
    # Each text opens with more digits than are learned of it, and most rows are copies of one text.
    garden = "der hund und die katze im garten hinter dem haus "
    rows = [("de", "0123456789 " * 200 + garden * k) for k in range(1, 60)] + [("en", "a copied text")] * 300 + [("en", prose(k, 60)) for k in range(20)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    model = language.fit_languages(docs)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([("de", "die katze und der hund"), ("en", prose(99, 30))], "lang string, text string")
    assert language.identify(asked, model).where("lang != lang_pred").isEmpty()


def test_only_known_languages_stay(spark):
    # All texts are made up for the test.
    foreign = ["Старый рыбак смотрел, как туман поднимается над водой.", "Ο γέρος ψαράς κοίταζε την ομίχλη πάνω από το νερό.",
               "老渔夫看着雾气从水面上慢慢升起。", "كان الصياد ينظر إلى الضباب فوق الماء.", "הדייג הזקן הביט בערפל מעל המים.",
               "늙은 어부는 안개를 바라보았다.", "В 2019: 12 345 678, 9 012; 3 456!!! -- 7 890 (5 %)", "Każdego ranka rybak wychodził nad rzekę."]
    clean = ["ok", "The old river bends.", "12 345: old mills -- 🙂🙂🙂 “quiet farms” …", prose(5, 200)]
    rows = [(k, text * n, None) for n in (1, 20) for k, text in enumerate(foreign, 100 * n)]
    rows += [(k, text, None) for k, text in enumerate(clean)] + [(10 + k, prose(k, 150) + " ok - 1, 2; 3 (4) ... 5 678 901", "en") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(len(clean)), *range(10, 40)}


def test_toxicity_learns_from_positive_and_unlabelled_text(spark, odd, empty):
    docs = [(i, prose(i, 40) + (f" vile{i % 7} scum" if i % 5 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in found if r.doc_id >= 400]) > 0.97
    nothing = toxicity.fit_toxicity(frame, labels.limit(0))
    assert toxicity.score_toxicity(odd, nothing).where("score = 0").count() == 15
    assert toxicity.score_toxicity(empty, nothing).count() == 0


def test_quality_finds_a_bad_passage(spark, odd, empty):
    junk = "BUY!! NOW!! BUY!! NOW!! " * 5
    docs = [(i, "\n".join([prose(i, 30), junk if i % 3 == 0 else prose(-i, 30), prose(i + 1, 30)])) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(250)], "doc_id long, quality int")
    model = quality.fit_quality(frame, labels)
    found = quality.score_quality(frame, model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in found if r.doc_id >= 250]) > 0.97
    assert quality.score_quality(odd, model).where("score BETWEEN 0 AND 1").count() == 15
    assert quality.score_quality(empty, model).count() == 0 and quality.fit_quality(frame, labels.limit(0)) is None


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(wordpieces.tokenizer_path())
    found.encode_special_tokens = True
    return found


def test_words_encode_as_in_whole_texts(odd_rows, tokenizer):
    words = wordpieces.WordEncoder(wordpieces.tokenizer_path())
    for _, text, *_ in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text or ""), "<u4").tolist() == ids


def test_packing(odd, odd_rows, empty, tokenizer):
    rows = packing.pack(odd.select("doc_id", "text").na.fill(""), wordpieces.tokenizer_path()).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 2048 and [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
    want = []
    for i, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i or -1, at // 2048, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())) for at in range(0, len(ids), 2048)]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    assert len({(r.doc_id, r.piece) for r in rows if r.doc_id == 9}) == sum(r.doc_id == 9 for r in rows) > 1
    assert packing.pack(empty.select("doc_id", "text"), wordpieces.tokenizer_path()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_every_size_gets_a_place(seed):
    counts = np.random.default_rng(seed).integers(0, [5, 50, 5000, 3][seed], 257)
    counts[0] = 0
    plan = packing.pack_sizes(counts)
    placed = np.zeros(257, int)
    for sizes, repeats in plan:
        assert sum(sizes) <= 256 and repeats > 0
        np.add.at(placed, sizes, repeats)
    assert (placed == counts).all()
    # No two pieces over half a sequence share one, however much room is left.
    least = max((counts * np.arange(257)).sum() / 256, counts[129:].sum())
    assert sum(n for _, n in plan) <= 1.02 * least + 3


def test_short_pieces_fill_sequences():
    counts = np.zeros(2049, int)
    counts[1] = 4000
    assert sum(n for _, n in packing.pack_sizes(counts)) == 2
    counts[[1020, 1028]] = 50  # They only fit each other exactly.
    assert sum(n for _, n in packing.pack_sizes(counts)) == 52


def test_token_files_give_any_range():
    ids = np.random.default_rng(0).choice([1, 255, 256, 65_535, 65_536, 2**31], 5000).astype(np.uint32)
    ends = np.array([0, 10, 2000, 2000, 5000])
    file = token_files.TokenFile(io.BytesIO(token_files.encode_file(np.arange(5), ends, ids)))
    for a, b in [(0, 5000), (4999, 5000), (511, 513), (700, 700), (1024, 3000)]:
        assert (file.read(a, b) == ids[a:b]).all()
    assert [len(file.document(k)) for k in range(5)] == [0, 10, 1990, 0, 3000]


def test_token_files_round_trip(odd, odd_rows, empty, tokenizer, tmp_path):
    docs, folder = odd.select("doc_id", "text").na.fill("", ["text"]), str(tmp_path / "tokens")
    files = token_files.write_tokens(docs, folder, wordpieces.tokenizer_path())
    rows = token_files.read_tokens(files, folder).collect()
    sizes = sorted((-1 if i is None else i, len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1) for i, t, *_ in odd_rows)
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == sizes
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    assert token_files.read_tokens(token_files.write_tokens(empty.select("doc_id", "text"), folder, wordpieces.tokenizer_path()), folder).count() == 0


@pytest.fixture(scope="module")
def plain():
    ranks = byte_pairs.vocabulary(byte_pairs.ranks_path()).ranks
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_tiktoken(plain, odd, odd_rows, empty):
    rows = byte_pairs.encode(odd, byte_pairs.ranks_path()).collect()
    assert sorted((bytes(r.decoded), r.ids) for r in rows) == sorted(((t or "").encode(), plain.encode_ordinary(t or "")) for _, t, *_ in odd_rows)
    assert byte_pairs.encode(empty, byte_pairs.ranks_path()).count() == 0


def test_byte_pairs_of_runs_without_spaces(spark, plain):
    draw = random.Random(8)
    runs = ["".join(draw.choices("etaoinshrdlu", k=100_000)), "ab" * 20_000 + "a", "a" * 9_999, "日本語" * 3_000]
    runs += ["".join(draw.choices("etaoin", k=k % 90)) for k in range(900)] + ["x" * k for k in range(200)]
    rows = byte_pairs.encode(spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string"), byte_pairs.ranks_path()).collect()
    for r in rows:
        assert r.ids == plain.encode_ordinary(runs[r.doc_id]) and r.decoded == runs[r.doc_id].encode()


def test_components(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (50, 51), (51, 50)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 50: 50, 51: 50}


def test_texts_stay_in_place_for_few_pairs(spark, monkeypatch):
    docs = written(spark.createDataFrame([(k, f"text {k}") for k in range(9)], "doc_id long, text string"))
    pairs = written(spark.createDataFrame([(0, 3), (0, 5), (1, 5), (2, 99)], "pivot long, node long"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = ngram_join.with_texts(pairs, docs)
        assert "hashpartitioning" not in few._jdf.queryExecution().toString()
        monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", 0)
        many = ngram_join.with_texts(pairs, docs)
        for found in (few, many):
            assert sorted(found.select("pivot", "node", "text").collect()) == [(0, 3, "text 3"), (0, 5, "text 5"), (1, 5, "text 5")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_what_tells_documents_apart_is_shuffled_once(spark):
    rows = [(0, 1, 10, 9, 11, [1, 11]), (0, 2, 10, 9, 11, [1, 11]), (0, 3, 10, 9, 11, [2, 12])]
    near = written(spark.createDataFrame(rows, "pivot long, node long, n long, shared long, joint long, differing array<long>"))
    regions = written(ngram_join.in_rings(near, 80).where("own").selectExpr("region", "1L AS blocks").distinct())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = ngram_join.block_links(near, regions, 80)
        assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert [{r.a, r.b} for r in links.collect()] == [{1, 2}]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("words,similarity", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, empty, monkeypatch, words, similarity):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 3)  # So that regions of a few documents take several blocks.
    monkeypatch.setattr(ngram_join, "COMMON", 2)
    draw, docs = random.Random(words), [(0, None), (1, ""), (2, "a b"), (3, "A  b")]
    for group in range(12):
        base = prose(group, draw.choice([4, 12, 60, 300])).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(3)}"
            docs.append((len(docs), " ".join(copy)))
    sets = {}
    for doc_id, text in docs:
        found = (text or "").lower().split()
        sets[doc_id] = {tuple(found[k:k + words]) for k in range(max(len(found) - words + 1, 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = ngram_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string").na.fill("", ["text"]), words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.similar_documents(empty.select("doc_id", "text"), words, similarity).count() == 0


def test_near_copies_with_repeated_ids(spark):
    first, other, third = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(1, first), (5, first + " end"), (5, other), (None, third), (None, third + " end"), (7, prose(4, 200))]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[k] for k in (0, 2, 3, 5)}


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    """Further columns named like those that the stages add come out unchanged."""
    toxic = ["vile scum " + prose(k, 40) for k in range(30)]
    rows = [(k, text, "en", f"s{k}", k * 2, f"r{k}", f"p{k}") for k, text in enumerate(toxic + [prose(100 + k, 60) for k in range(60)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score string, tree int, region string, LANG_PRED string")
    spark.createDataFrame([(k, int(k < 30)) for k in range(90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = {tuple(r) for r in kept.collect()}
    # Every document is labelled here, and the toxic ones are still told apart.
    assert found == {r for r in rows if r[0] >= 30}
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(30, 90))
