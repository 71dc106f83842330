"""Encoding of texts to subword ids and back, with a Viterbi search that streams.

The best segmentation is found in one pass over the characters. Only as many
positions as the longest piece has characters are open at a time; whenever all
paths to them go through one boundary, the ids before it are final and are handed
out. So memory does not grow with the text, except while paths stay apart. Texts
are cut where no piece can cross (before spaces and beside most punctuation), and
the ids of short stretches are remembered. New short stretches of equal length are
searched together, one array operation for all.

Decoding returns the same text. Characters without a piece, and the mark that the
vocabulary uses for spaces, are written as bytes. Null texts count as empty and
have no ids.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.pieces import SPACE, Pieces, pieces
from tillscope.llm.tables import utf8

_REMEMBERED = 250_000
_SHORT = 64  # characters of a stretch that is remembered
_TOGETHER = 1 << 20  # characters of texts whose new stretches are searched together
_LETTERS = 127


def viterbi(text: str, vocabulary: Pieces) -> Iterator[list[int]]:
    """Ids of the best segmentation, in runs that are final. `text` has spaces, not marks."""
    known, longest = vocabulary.prefixes.get, vocabulary.longest
    best: dict[int, tuple[float, int, list[int]]] = {0: (0.0, -1, [])}  # position: score, where its last piece starts, ids
    final, length = 0, len(text)
    for end in range(length + 1):
        if end not in best:
            score, ids = vocabulary.character(text[end - 1])
            best[end] = (best[end - 1][0] + score, end - 1, ids)
        so_far = best[end][0]
        for reach in range(end + 1, length + 1):
            piece = known(text[end:reach])
            if piece is None:  # no piece starts like this
                break
            if piece and (reach not in best or so_far + piece[0] > best[reach][0]):
                best[reach] = (so_far + piece[0], end, piece[1])
        if end - final >= 2 * longest or end == length:
            # Follow all open paths back until they meet.
            open_ends = {end} if end == length else set(range(end - longest + 1, end + 1))
            while len(open_ends) > 1:
                last = max(open_ends)
                open_ends.remove(last)
                open_ends.add(best[last][1] if last > final else final)
            meet, runs = open_ends.pop(), []
            at = meet
            while at > final:
                runs.append(best[at][2])
                at = best[at][1]
            if runs:
                yield [i for run in reversed(runs) for i in run]
            for position in range(final, meet):
                del best[position]
            final = meet


class ShortSearch:
    """The search of `viterbi` for many short stretches of common letters at a time.

    `follow` leads from each beginning of a piece and a letter to the longer beginning, 0 if
    there is none. Each of the letters is a piece by itself, so every position is reached.
    """

    def __init__(self, vocabulary: Pieces):
        known = vocabulary.prefixes
        common = Counter(c for p in known for c in p if known.get(c))
        letters = {c: n for n, (c, _) in enumerate(common.most_common(_LETTERS))}
        self.letter = np.full(0x110000, _LETTERS, np.uint8)
        self.letter[[ord(c) for c in letters]] = list(letters.values())
        places = {"": 1} | {p: n for n, p in enumerate(known, 2)}
        self.follow = np.zeros((len(places) + 1, _LETTERS), np.int32)
        self.score, self.id, self.length = np.full(len(places) + 1, -np.inf), np.zeros(len(places) + 1, np.int32), np.zeros(len(places) + 1, np.int32)
        for piece, found in known.items():
            place = places[piece]
            if piece[-1] in letters:
                self.follow[places[piece[:-1]], letters[piece[-1]]] = place
            if found:
                self.score[place], self.id[place], self.length[place] = found[0], found[1][0], len(piece)

    def ids(self, stretches: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each stretch with its ids, except those with other letters."""
        by_length = defaultdict(list)
        for stretch in stretches:
            by_length[len(stretch)].append(stretch)
        for length, group in by_length.items():
            letters = self.letter[np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), np.uint32)].reshape(-1, length)
            common = (letters < _LETTERS).all(axis=1)
            yield from self._of_length(length, [s for s, c in zip(group, common.tolist()) if c], letters[common].T.copy())

    def _of_length(self, length: int, group: list[str], letters: np.ndarray) -> Iterator[tuple[str, bytes]]:
        best = np.full((length + 1, len(group)), -np.inf)
        best[0], follow = 0, self.follow.ravel()
        last = np.zeros((length + 1, len(group)), np.int32)  # the piece that ends at each position
        for start in range(length):
            rows, place = np.arange(len(group)), np.ones(len(group), np.int32)
            for end in range(start + 1, length + 1):
                place = follow.take(place * _LETTERS + letters[end - 1].take(rows))
                goes_on = place.nonzero()[0]
                if not len(goes_on):
                    break
                if len(goes_on) < len(rows):
                    rows, place = rows.take(goes_on), place.take(goes_on)
                score = best[start].take(rows) + self.score.take(place)
                better = (score > best[end].take(rows)).nonzero()[0]
                found = rows.take(better)
                best[end][found], last[end][found] = score.take(better), place.take(better)
        # From the end back, filling each row of ids from its right.
        rows, at, ids = np.arange(len(group)), np.full(len(group), length), np.zeros((len(group), length), np.int32)
        first = np.full(len(group), length)
        while (open_rows := at > 0).any():
            piece = last[at, rows]
            first -= open_rows
            ids[rows[open_rows], first[open_rows]] = self.id[piece[open_rows]]
            at = at - np.where(open_rows, self.length[piece], 0)
        data = ids.tobytes()
        for row, (stretch, begin) in enumerate(zip(group, first.tolist())):
            yield stretch, data[4 * (row * length + begin) : 4 * (row + 1) * length]


class _Encoder(dict):
    def __init__(self, vocabulary: Pieces):
        super().__init__()
        self.vocabulary = vocabulary
        self.short = None if vocabulary.crossing else ShortSearch(vocabulary)

    def __missing__(self, stretch: str) -> bytes:
        found = b"".join(array("i", run).tobytes() for run in viterbi(stretch, self.vocabulary))
        if len(stretch) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[stretch] = found
        return found

    def _learn(self, stretches: set[str]) -> None:
        new = stretches - self.keys()
        if len(self) + len(new) > _REMEMBERED:
            self.clear()
            new = stretches
        self.update(self.short.ids(s for s in new if len(s) <= _SHORT))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        if self.short is None:
            yield from (self[" " + text] if text else b"" for text in texts)
            return
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.vocabulary.stretches.findall(" " + text) if text else [])
            size += len(text)
            if size >= _TOGETHER:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[list[str]]) -> Iterator[bytes]:
        self._learn(set().union(*texts))
        for stretches in texts:
            yield b"".join(map(self.__getitem__, stretches))


_ENCODERS: dict[str, _Encoder] = {}


def encoder(path: str) -> _Encoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = _Encoder(pieces(path))
    return _ENCODERS[path]


def encoded(docs: DataFrame, vocabulary_path: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """Add the ids of each text, as an array of ints."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        data = list(encoder(vocabulary_path).encode(t.as_py().decode() for t in texts))
        offsets = array("i", [0])
        for d in data:
            offsets.append(offsets[-1] + len(d) // 4)
        values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(data))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return docs.withColumn(name, encode(utf8(text_col)))


def decoded(rows: DataFrame, vocabulary_path: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; null ids count as none."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        text = pieces(vocabulary_path).text.__getitem__
        of_row = lambda i: i.values.to_numpy().tolist() if i.is_valid else []
        return pa.array([b"".join(map(text, of_row(i)))[1:].decode() for i in ids], pa.string())

    return rows.withColumn(name, decode(ids_col))
