"""NumPy views of Arrow text columns: bytes, words and word shingles of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WORD_BREAKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and where each text begins and ends."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def pieces(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each; a longer text gets a range of its own."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """64-bit hashes of all words of many texts, from one running sum over their bytes.

    A word's hash is the sum of its byte values times powers of an odd
    factor, counted from the word's start; A-Z count as a-z.
    """

    def __init__(self) -> None:
        self.values = np.arange(1, 257, dtype=np.uint64)
        self.values[0x41:0x5B] += np.uint64(0x20)
        self.values = mix(self.values)
        self.breaks = np.zeros(256, bool)
        self.breaks[list(WORD_BREAKS)] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and text number of each word."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.powers) < n:
            size = max(n, 1 << 20)
            for name, factor in (("powers", _FACTOR), ("inverses", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        inside = ~self.breaks[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:n]
        ends[:-1] &= ~inside[1:] | edge[1:n]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        words = mix((sums[last + 1] - sums[first]) * self.inverses[first])
        return words, first, np.searchsorted(offsets, first, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, hasher: WordHasher) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words.

    A text with fewer words has one run, the whole of it; one without words
    has none.
    """
    hashes, _, owner = hasher(data, offsets)
    texts = len(offsets) - 1
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        runs += hashes[k:k + len(runs)] * weights[k]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            short = (hashes[a:b] * weights[:b - a]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
