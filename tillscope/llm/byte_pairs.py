"""Encoding of texts by a byte-pair vocabulary and back, with words cut at forced boundaries.

A merge only ever joins what lies inside some token of the vocabulary. Two neighbouring
bytes that stand side by side in no token are therefore never joined, whatever is merged
around them: between them a word can be cut for certain. The fragments are encoded each by
itself and their ids put end to end, which gives the ids of the whole word. Fragments are
short and recur in many words, so most are found among those met before.

Meant for tokenizer files of the `tokenizers` library that drop white space, so that a text's
ids are those of its stretches between white space. Special tokens that a text spells out
get their own id, as in the library; the file's settings for truncation and padding are unused.
Null and empty texts have no ids. Rows and their other columns stay as they are; a column that
has the name of the result is replaced.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from operator import add
from typing import AnyStr

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import utf8
from tillscope.llm.words import parts

_REMEMBERED = 200_000  # words and fragments each, per Python worker
_LONGEST = 64  # characters of what is remembered
# How common tokenizers split text of the first 256 characters, once in lower case. It is used where a probe finds it right.
_LATIN = re.compile("[\0-\u00ff]*")
_LETTERS, _DIGITS, _SPACES = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be", "\t-\r \u0085\u00a0"
_LATIN_WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[^{_SPACES}{_LETTERS}{_DIGITS}]+")
_PROBE = " ".join(f"a{chr(c)}b'{chr(c)} {chr(c)}{chr(c)}." for c in range(256)) + " I'll've it's we're I'm d'être 'tis"


def _byte_characters() -> dict[int, int]:
    """Byte-level tokenizers write a printable byte as itself and the n-th other one as character 256 + n."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in printable)}


class _Remembered(dict):
    """Results of `find` by key, ids as bytes; short keys are kept, up to a number."""

    def __init__(self, find: Callable[[AnyStr], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, key: AnyStr) -> bytes:
        found = self._find(key)
        if len(key) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = found
        return found


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class BytePairs:
    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        mark = model["end_of_word_suffix"] or ""
        self.joined = {t[i : i + 2] for token in model["vocab"] for t in [token.removesuffix(mark)] for i in range(len(t) - 1)}
        # Fragments before a word's last one are encoded without the mark for the end of a word.
        last = self.tokenizer.model
        inner = BPE(model["vocab"], [tuple(m) for m in model["merges"]]) if mark else last
        self._last = _Remembered(lambda f: _packed([t.id for t in last.tokenize(f)]))
        self._inner = _Remembered(lambda f: _packed([t.id for t in inner.tokenize(f)]))
        self._latin = _Remembered(lambda word: self._of_word(self._as_bytes(word)))
        self._special = {t.content: _packed([i]) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._characters = _byte_characters()
        self._direct = [self._as_bytes(w) for w in _LATIN_WORDS.findall(_PROBE.lower())] == self._words(_PROBE)
        self._tokens = self.tokenizer.decoder is None and [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def fragments(self, word: str) -> list[str]:
        """The word, in characters that stand for bytes, cut between any two that no token holds side by side."""
        if self.joined.issuperset(map(add, word, word[1:])):
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _of_word(self, word: str) -> bytes:
        if word in self._last:
            return self._last[word]
        *inner, last = self.fragments(word)
        return b"".join(map(self._inner.__getitem__, inner)) + self._last[last]

    def _as_bytes(self, word: str) -> str:
        """The word's UTF-8 bytes as byte-level tokenizers write them."""
        return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self._characters)

    def _words(self, text: str) -> list[str]:
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _of_plain_text(self, text: str) -> bytes:
        if self._direct and _LATIN.fullmatch(text):
            return b"".join(map(self._latin.__getitem__, _LATIN_WORDS.findall(text.lower())))
        return b"".join(map(self._of_word, self._words(text)))

    def _of_text(self, text: str) -> bytes:
        if not any(special in text for special in self._special):
            return self._of_plain_text(text)
        # The special tokens stand at odd places.
        pieces = enumerate(self._specials.split(text))
        return b"".join(self._special[piece] if i % 2 else self._of_plain_text(piece) for i, piece in pieces)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, as unsigned 32-bit ints in the machine's byte order."""
        return b"".join(self._of_text(part.decode()) for part in parts(text))

    def decode(self, ids: list[int]) -> str:
        """The text that the library gives for the ids: without a decoder in the file, tokens with spaces between."""
        if self._tokens:
            return " ".join(map(self._tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


_LOADED: dict[str, BytePairs] = {}


def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a tokenizer file, kept for later tasks of the same Python worker."""
    if path not in _LOADED:
        _LOADED[path] = BytePairs(path)
    return _LOADED[path]


def encoded(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """Add the ids of each text, as an array of ints."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encode_text = byte_pairs(tokenizer_path).encode
        data = [encode_text(t.as_py()) for t in texts]
        offsets = array("i", [0])
        for d in data:
            offsets.append(offsets[-1] + len(d) // 4)
        values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(data))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return docs.withColumn(name, encode(utf8(text_col)))


def decoded(rows: DataFrame, tokenizer_path: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, special tokens included, as the library writes it; null ids count as none."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        text = byte_pairs(tokenizer_path).decode
        return pa.array([text(i.values.to_numpy().tolist() if i.is_valid else []) for i in ids], pa.string())

    return rows.withColumn(name, decode(ids_col))
