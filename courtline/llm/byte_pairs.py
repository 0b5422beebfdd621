"""Byte-level BPE encoding and decoding: ranked merges folded over the bytes of distinct words.

Texts are cut by the split pattern, and each distinct piece of a block of
documents is encoded once. The merges are folded over all pieces of the block
together: in each step every piece joins its leftmost pair of the lowest rank,
and only the two pairs that this makes are looked up in the rank map, a constant
hash table. Decoding puts the bytes of the tokens together. No rows are shuffled,
and a task holds one block at a time.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents, texts
from courtline.llm.textarrays import pieces, text_bytes

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers, other marks (each with a space before it) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces are encoded once for so many bytes of text.
BLOCK_BYTES = 16 << 20
#: Documents are returned in batches of so many words or a single document.
OUTPUT_CHUNKS = 200_000
#: Slots of the rank map and the two multipliers that give a pair its two possible slots.
SLOT_BITS = 18
MULTIPLIERS = (1_640_531_527, 1_013_904_223)
NO_RANK = 65_535
#: Steps that all pieces take together; the few that need more, such as long runs of letters, go on alone.
SHARED_STEPS = 48


def ranks_path(folder: str | None = None) -> str:
    """The file of ranks in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _slot(key, multiplier: int):
    return (key * multiplier >> 20) & ((1 << SLOT_BITS) - 1)


class Vocabulary:
    """Tokens by rank, and the rank map of pairs: ``key * 65536 + rank`` in one of the key's two slots,
    where the key of two tokens is ``left * 65536 + right``."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        if max(self.ranks.values()) >= NO_RANK:
            raise ValueError("the rank map holds ranks below 65535")
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        slots = [-1] * (1 << SLOT_BITS)
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is None or right is None:
                    continue
                entry, at = (left << 16 | right) << 16 | rank, None
                for _ in range(500):  # Cuckoo hashing: an entry pushes another to that one's other slot.
                    first, second = (_slot(entry >> 16, m) for m in MULTIPLIERS)
                    at = second if at == first else first
                    if slots[first] < 0 or slots[second] < 0:
                        slots[first if slots[first] < 0 else second] = entry
                        break
                    slots[at], entry = entry, slots[at]
                else:
                    raise ValueError("the rank map is too full")
        self.pairs = np.array(slots, np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, which is also the token that it makes, or NO_RANK."""
        keys, found = left << 16 | right, np.full(len(left), NO_RANK, np.int64)
        for multiplier in MULTIPLIERS:
            entries = self.pairs[_slot(keys, multiplier)]
            hit = entries >> 16 == keys
            found[hit] = entries[hit] & 65_535
        return found

    def fold(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many non-empty words, given their bytes, and where each word's ids begin and end."""
        tokens, word = self.bytes[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        ranks = np.full(len(tokens), NO_RANK, np.int64)  # Of the pair that a token starts.
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self.pair_ranks(tokens[inner], tokens[inner + 1])
        finished = []
        for _ in range(SHARED_STEPS):
            if not len(tokens):
                break
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            # The smallest rank, then the leftmost place.
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), first)
            at, best = best & 0xFFFFFFFF, best >> 32
            merges = best < NO_RANK
            stays = np.repeat(merges, np.diff(np.append(first, len(tokens))))
            finished.append((word[~stays], tokens[~stays]))
            at = at[merges]
            tokens[at] = best[merges]
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            tokens, word, ranks = tokens[stays], word[stays], ranks[stays]
            ranks[at] = NO_RANK
            new = np.concatenate([at[at > 0] - 1, at[at < len(word) - 1]])
            new = new[word[new] == word[new + 1]]
            ranks[new] = self.pair_ranks(tokens[new], tokens[new + 1])
        for w in np.unique(word) if len(tokens) else ():
            ids = self._fold_alone(tokens[word == w])
            finished.append((np.full(len(ids), w), ids))
        word, tokens = (np.concatenate([part[i] for part in finished]) if finished else np.zeros(0, np.int64) for i in (0, 1))
        order = np.argsort(word, kind="stable")
        return tokens[order], np.searchsorted(word[order], np.arange(len(offsets)))

    def _fold_alone(self, tokens: np.ndarray) -> np.ndarray:
        """The same merges for one long word, with its pairs in a heap: a merge costs the logarithm of its length."""
        ranks = self.pair_ranks(tokens[:-1], tokens[1:])
        heap = [(r, i, i + 1) for i, r in enumerate(ranks.tolist()) if r < NO_RANK]
        heapq.heapify(heap)
        ids, n = tokens.tolist(), len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i, j = heapq.heappop(heap)
            # A pair is gone if one of its tokens is, or has grown since.
            if ids[i] < 0 or after[i] != j or self._rank(ids[i], ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n and (new := self._rank(ids[left], ids[right])) < NO_RANK:
                    heapq.heappush(heap, (new, left, right))
        return np.array([x for x in ids if x >= 0], np.int64)

    def _rank(self, left: int, right: int) -> int:
        return self.ranks.get(self.tokens[left] + self.tokens[right], NO_RANK)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` on, ``sizes`` of them, one range after another, and where each range ends up."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes), ends


def encode(docs: DataFrame, path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) and their decoding: ``doc_id, ids array<int>, decoded binary``.

    Null and empty texts have no ids. Rows may lack ids or repeat them, and
    texts may be of any length; further columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cut = vocabulary(path), regex.compile(pattern)
        # Between two characters that aren't white space a match never spans the space: cut there first.
        double_space, with_space = regex.compile(r"\s\s|\x00"), regex.compile(r"\s*\S+|\s+")
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets, BLOCK_BYTES):
                chunks: dict[str, int] = {}
                of_docs = []
                for text in batch.column(1).slice(a, b - a):
                    text = text.as_py()
                    found = with_space.findall(text) if double_space.search(text) else text.replace(" ", "\0 ").split("\0") if text else []
                    of_docs.append(np.array([chunks.setdefault(x, len(chunks)) for x in found], np.int64))
                words: dict[str, int] = {}
                of_chunks = [[words.setdefault(x, len(words)) for x in cut.findall(chunk)] for chunk in chunks]
                ids, first = encode_words(known, list(words))
                # Tokens of each chunk, in a row: those of its words one after another.
                inner = np.array([w for found in of_chunks for w in found], np.int64)
                places, ends = _ranges(first[inner], first[inner + 1] - first[inner])
                ids, first = ids[places], ends[np.concatenate([[0], np.cumsum([len(found) for found in of_chunks])]).astype(np.int64)]
                decoded = [b"".join([known.tokens[x] for x in ids[i:j].tolist()]) for i, j in zip(first[:-1], first[1:])]
                at = np.concatenate([[0], np.cumsum([len(own) for own in of_docs])]).astype(np.int64)
                for c, d in pieces(at, OUTPUT_CHUNKS):
                    own = np.concatenate(of_docs[c:d])
                    places, ends = _ranges(first[own], first[own + 1] - first[own])
                    parts, cuts = [decoded[x] for x in own.tolist()], (at[c:d + 1] - at[c]).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(a + c, d - c),
                         pa.ListArray.from_arrays(pa.array(ends[cuts], pa.int32()), pa.array(ids[places], pa.int32())),
                         pa.array([b"".join(parts[i:j]) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encode_words(known: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct words one after another, and where each word's ids begin and end."""
    raw = [word.encode() for word in words]
    whole = np.array([known.ranks.get(x, -1) for x in raw], np.int64)
    rest = np.flatnonzero(whole < 0)
    data = np.frombuffer(b"".join([raw[k] for k in rest.tolist()]), np.uint8)
    folded, cuts = known.fold(data, np.concatenate([[0], np.cumsum([len(raw[k]) for k in rest.tolist()])]).astype(np.int64))
    sizes, begins = np.ones(len(words), np.int64), np.arange(len(words)) + len(folded)
    sizes[rest], begins[rest] = np.diff(cuts), cuts[:-1]
    places, ends = _ranges(begins, sizes)
    return np.concatenate([folded, whole])[places], ends


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of their decoding."""
    coded = encode(texts(read_documents(spark, folder)), ranks_path())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
