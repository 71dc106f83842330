"""Subword pieces of a SentencePiece vocabulary, with a log10 probability for each.

A unigram vocabulary holds such scores. In a merge vocabulary the scores are ranks,
0, -1, -2 and so on; there a piece's probability is taken as inverse to its rank
(Zipf's law), which keeps the order and gives longer pieces their due.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import pairwise

SPACE = "▁"


def _joined(character: str, found: Iterable[str]) -> set[str]:
    """The character and all that pieces hold next to it, directly or through others."""
    beside: dict[str, set[str]] = {}
    for piece in found:
        for a, b in pairwise(piece.strip(SPACE)):
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    seen, waiting = {character}, [character]
    while waiting:
        new = beside.get(waiting.pop(), set()) - seen
        seen |= new
        waiting += new
    return seen


class Pieces:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.IsControl(i) or model.IsUnknown(i) or model.IsUnused(i))]
        self.of_byte = {int(model.IdToPiece(i)[3:5], 16): i for i in ids if model.IsByte(i)}
        whole = [i for i in ids if not model.IsByte(i)]
        scores = [model.GetScore(i) for i in whole]
        if all(s == int(s) for s in scores):
            weights = [1 / (2 - s) for s in scores]
        else:
            weights = [math.exp(s) for s in scores]
        total = sum(weights)
        self.scores = {model.IdToPiece(i): (math.log10(w / total), i) for i, w in zip(whole, weights)}
        self.longest = max(map(len, self.scores))
        # Each beginning of a piece, with spaces for marks; where it is a piece itself, its score and ids, else ().
        spaced = {p.replace(SPACE, " "): (score, [i]) for p, (score, i) in self.scores.items()}
        self.prefixes = {p[:n]: () for p in spaced for n in range(1, len(p))} | spaced
        self.byte_score = min(s for s, _ in self.scores.values()) - 1
        # Whether a piece has a space mark after another character: if none has, no piece crosses a word's start.
        self.crossing = any(SPACE in p.lstrip(SPACE) for p in self.scores)
        # Else texts can be cut before spaces, and between letters and what no piece joins to them.
        letters = "".join(map(re.escape, sorted(_joined("a", self.scores))))
        self.stretches = re.compile(f" *[{letters}]+| *[^ {letters}]+| +")
        self.text = {i: p.replace(SPACE, " ").encode() for p, (_, i) in self.scores.items()}
        self.text |= {i: bytes([b]) for b, i in self.of_byte.items()}

    def character(self, c: str) -> tuple[float, list[int]]:
        """Score and ids of a character that no piece stands for: its bytes."""
        data = c.encode()
        return self.byte_score * len(data), [self.of_byte[b] for b in data]


_LOADED: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The pieces of a vocabulary file, kept for later tasks of the same Python worker."""
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]
