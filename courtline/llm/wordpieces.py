"""Token ids of texts, each distinct word tokenized once per worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words that a worker remembers, about 200 bytes each; when they are full, it starts anew.
KNOWN_WORDS = 1_000_000


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins tokens across spaces.

    Special tokens in a text count as ordinary text and none are added.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes]
        self.forget()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            self._learn({word for word, ids in zip(words, found) if ids is None})
            found = list(map(self.known.__getitem__, words))
            if len(self.known) > KNOWN_WORDS:
                self.forget()
        return b"".join(found)

    def forget(self) -> None:
        """Free the memory of the words learned; a worker may go on to other work."""
        self.known = {"": b""}

    def _learn(self, words: set[str]) -> None:
        rest = []
        for word in words:
            # Plain letters need neither normalising nor splitting, and a final mark is a token of its own.
            letters, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            if letters.isascii() and letters.isalpha():
                ids = [token.id for token in self.model.tokenize(letters.lower())]
                ids += [token.id for token in self.model.tokenize(mark)] if mark else []
                self.known[word] = np.array(ids, "<u4").tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder; it stays for the worker's next tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
