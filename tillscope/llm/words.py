"""Words of UTF-8 texts, split at ASCII white space only, in memory that very long texts don't exhaust."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text in slices of about `size` bytes that end before white space, so no word is cut."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size) if start + size < len(text) else None
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


# Lower-case Latin letters, then maybe punctuation without an apostrophe: the words that fill most texts.
_PLAIN = re.compile("([a-z\u00df-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@[-`{-~]*)")
_PROBES = ["the", "Through,", "\u00c9cole...", "Stra\u00dfe!", "ni\u00f1o;", "thwhingouor"]


def _byte_characters() -> dict[int, int]:
    """Byte-level tokenizers write a printable byte as itself and the n-th other one as character 256 + n."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + n for n, b in enumerate(others)}


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, each word encoded once.

    Right for tokenizers that drop white space, so that a text's ids are those of its
    words in turn. At most `most` words are remembered at a time. Plain words go straight
    to the tokenizer's model where a few probes show that this gives the same ids, which
    takes a fifth of the time.
    """

    def __init__(self, path: str, most: int = 250_000):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._most = Tokenizer.from_file(path), most
        self._model, self._characters = self._tokenizer.model, _byte_characters()
        self._direct = True
        self._direct = all(self._ids(w) == self._encoded(w) for w in _PROBES)

    def _encoded(self, word: str) -> bytes:
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _ids(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word.lower()) if self._direct else None
        if not plain:
            return self._encoded(word)
        letters, marks = plain.groups()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._characters)
        found = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        return found + self[marks.encode()] if marks else found

    def __missing__(self, word: bytes) -> bytes:
        found = self._ids(word.decode())
        if len(word) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[word] = found
        return found

    def of_text(self, text: bytes) -> bytes:
        return b"".join([b"".join(map(self.__getitem__, part.split())) for part in parts(text)])


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The word ids of a tokenizer file, kept for later tasks of the same Python worker."""
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
    return _LOADED[path]
