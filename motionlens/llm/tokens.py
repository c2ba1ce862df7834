"""Text to token ids with the ``tokenizers`` library, one distinct word at a time.

The vocabulary splits text at white space before anything else, so the ids of a
text are those of its words in a row.  Words repeat, so each distinct word is
encoded once per worker and kept; a word of plain letters skips the library's
normalising steps, which would only lower its case, and goes straight to its
merge model.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(rf"([{LETTERS}]+)([.,]?)")
KEPT_WORDS = 500_000
COUNTED_WORDS = 400_000


class WordEncoder(dict):
    """Maps a word to the bytes of its ids; ``encode`` does so for whole texts.

    ``definition`` is the tokenizer's JSON text.  Ids are unsigned, little-endian,
    two bytes wide if the vocabulary fits and four otherwise.  Memory is bounded:
    past ``KEPT_WORDS`` distinct words, which hold the frequent ones, later words
    are encoded again each time."""

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.dtype = id_type(self.library)
        self.model = self.library.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(256) if re.match(f"[{LETTERS}]", chr(c))]
        self.spelled = {ord(c): level.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self.short_cut = all(
            self._slow(w) == self._model(w) for w in ("Word", "ÉTÉ", "straße", "naïve"))

    def _slow(self, word: str) -> bytes:
        return np.array(self.library.encode(word, add_special_tokens=False).ids,
                        self.dtype).tobytes()

    def _model(self, letters: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(letters.translate(self.spelled))]
        return np.array(ids, self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = self.short_cut and PLAIN.fullmatch(word)
        if not plain:
            found = self._slow(word)
        elif plain[2]:
            found = self[plain[1]] + self[plain[2]]
        else:
            found = self._model(word)
        if len(self) < KEPT_WORDS:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null text."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def id_type(library: Tokenizer) -> str:
    return "<u2" if library.get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """This process's encoder for a definition, made on first use."""
    return WordEncoder(definition)


class WordCounter(dict):
    """How many tokens of a byte-pair vocabulary a text has, counted word by word.

    ``ranks`` is the content of a rank file, with one base64 token and its rank a
    line; ``pattern`` splits text and joins at most one space to the word behind it."""

    def __init__(self, ranks: bytes, pattern: str):
        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding(
            "words", pat_str=pattern, mergeable_ranks=table, special_tokens={})

    def __missing__(self, word: str) -> int:
        found = len(self.library.encode_ordinary(f" {word}"))
        if len(self) < COUNTED_WORDS:
            self[word] = found
        return found

    def count(self, text: str | None) -> int:
        """The tokens of a whole text; none for a null text."""
        words = (text or "").split(" ")
        if "" in words or any(edge in text for edge in ("\n ", " \n", "\t", "\r", "\xa0")):
            return len(self.library.encode_ordinary(text or ""))
        return len(self.library.encode_ordinary(words[0])) + sum(map(self.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def counter(ranks: bytes, pattern: str) -> WordCounter:
    """This process's counter for a vocabulary, made on first use."""
    return WordCounter(ranks, pattern)
