"""Token ids of whole texts from remembered ids of their words.

For tokenizers that drop white space and never merge across it, the ids of a
text are the ids of its white-space separated words, one after another.  Words
repeat a lot, so looking them up is far cheaper than running the tokenizer
over every text, and the ids are the same.  The new words of a text are encoded
together in one call.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Marks that end many words; a tokenizer must keep them apart from a letter before them.
STOPS = ".,;:!?%&*#$()\""


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, checked to be one that words can be encoded with.

    Tasks build the tokenizer from this string, so only the driver needs the
    file.  Raises ``ValueError`` when white space yields tokens or changes them,
    or when a stop joins the letter before it.
    """
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    encode = _encoder(_tokenizer(spec))
    if encode(" \n\t\r") or encode("ab cd\n ef.") != encode("ab") + encode("cd") + encode("ef."):
        raise ValueError(f"{path}: tokens depend on white space, so words cannot be encoded separately")
    if any(encode(f"ef{stop}.") != encode("ef") + encode(f"{stop}.") for stop in STOPS):
        raise ValueError(f"{path}: a letter and the stop after it are not separate tokens")
    return spec


def _tokenizer(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoder(tokenizer: Tokenizer):
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _word_ends(tokenizer: Tokenizer, spec: str) -> np.ndarray | None:
    """For each id whether its token ends a word; ``None`` if the vocabulary does not tell."""
    suffix = json.loads(spec)["model"].get("end_of_word_suffix")
    if not suffix:
        return None
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
    return ends


def _is_plain(word: str) -> bool:
    """Whether a word is letters only, also in lower case, which makes it one piece to the tokenizer."""
    return word.isalpha() and word.lower().isalpha()


def words(text: str | None) -> list[str]:
    """Words between spaces and line ends; other white space stays inside a word for the tokenizer to drop."""
    return (text or "").replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ")


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, remembered for up to ``limit`` words.

    The first words seen are the frequent ones; beyond the limit further words
    are remembered for one text only.
    """

    def __init__(self, spec: str, limit: int = 800_000):
        super().__init__()
        tokenizer = _tokenizer(spec)
        self._encode = _encoder(tokenizer)
        self._ends = _word_ends(tokenizer, spec)
        self._limit = limit
        self._passing: list[str] = []

    def learn(self, text_words: list[str]) -> None:
        """Encodes the new words among these that are letters only, apart from stops after them, in one call."""
        if self._ends is None:
            return
        for word in self._passing:
            self.pop(word, None)
        self._passing = []
        new = {w.rstrip(STOPS) for w in text_words if w not in self}
        plain = [w for w in new if len(w) <= 64 and w not in self and _is_plain(w)]
        if not plain:
            return
        ids = np.array(self._encode(" ".join(plain)), "<u4")
        ends = 4 * (np.flatnonzero(self._ends[ids]) + 1)
        if len(ends) == len(plain):
            data, at = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self[word] = data[at:end]
                at = end
        if len(self) > self._limit:
            self._passing = plain

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(STOPS)
        if len(stem) < len(word) and _is_plain(stem):
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = np.array(self._encode(word), dtype="<u4").tobytes()
        if len(self) <= self._limit and len(word) <= 64:
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        found = words(text)
        self.learn(found)
        return b"".join(map(self.__getitem__, found))


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """The words remembered by this process, shared by the tasks that it runs in turn."""
    return WordIds(spec)
