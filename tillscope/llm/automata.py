"""Probabilistic automata inferred from example strings by merging compatible prefix-tree states.

The examples form a prefix tree that counts how often each state is passed and how
often a string ends there. States are merged when, by Hoeffding's bound, the counts
of the two and of all states below them could come from one distribution. What
remains is an automaton whose loops describe the format of the strings.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

# Each state: log2 probability to end there, and for each symbol the next state and its log2 probability. The first is the start.
Automaton = list[tuple[float, dict[str, tuple[int, float]]]]
_FLOOR = -12.0  # log2 probability of a symbol or end that the automaton does not know


class _State:
    """Counts of strings: how many reach the state, end there, and go on by each symbol (to a state)."""

    __slots__ = ("ended", "goes", "next", "passed")

    def __init__(self):
        self.passed, self.ended, self.goes, self.next = 0, 0, {}, {}


def _tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        state.passed += 1
        for symbol in example:
            state.goes[symbol] = state.goes.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, _State())
            state.passed += 1
        state.ended += 1
    return root


def _alike(state: _State, tree: _State, strictness: float) -> bool:
    pairs = [(state, tree)]
    while pairs:
        a, b = pairs.pop()
        bound = strictness * (a.passed**-0.5 + b.passed**-0.5)
        if abs(a.ended / a.passed - b.ended / b.passed) > bound:
            return False
        if any(abs(a.goes.get(s, 0) / a.passed - b.goes.get(s, 0) / b.passed) > bound for s in {**a.goes, **b.goes}):
            return False
        pairs += [(a.next[s], below) for s, below in b.next.items() if s in a.next]
    return True


def _fold(state: _State, tree: _State) -> None:
    """Add the counts of a tree to the states that its strings reach from `state`."""
    pairs = [(state, tree)]
    while pairs:
        a, b = pairs.pop()
        a.passed, a.ended = a.passed + b.passed, a.ended + b.ended
        for symbol, below in b.next.items():
            a.goes[symbol] = a.goes.get(symbol, 0) + b.goes[symbol]
            if symbol in a.next:
                pairs.append((a.next[symbol], below))
            else:
                a.next[symbol] = below


def infer(examples: Iterable[str], confidence: float = 0.05) -> Automaton:
    """Merge the states of the examples' prefix tree, the most frequent first."""
    root, strictness = _tree(examples), math.sqrt(0.5 * math.log(2 / confidence))
    kept = [root]
    while True:
        known = {id(s) for s in kept}
        open_edges = [(s.goes[c], -i, c) for i, s in enumerate(kept) for c, t in s.next.items() if id(t) not in known]
        if not open_edges:
            break
        _, i, symbol = max(open_edges)
        tree = kept[-i].next[symbol]
        same = next((s for s in kept if _alike(s, tree, strictness)), None)
        if same is None:
            kept.append(tree)
        else:
            kept[-i].next[symbol] = same
            _fold(same, tree)
    number = {id(s): i for i, s in enumerate(kept)}
    log = lambda n, of: math.log2(n / of) if n else _FLOOR
    return [(log(s.ended, s.passed), {c: (number[id(t)], log(s.goes[c], s.passed)) for c, t in s.next.items()}) for s in kept]


def log_likelihood(automaton: Automaton, text: str) -> float:
    """Mean log2 probability of the text's symbols and its end. A symbol without an edge keeps the state."""
    state, total = 0, 0.0
    for symbol in text:
        state, log = automaton[state][1].get(symbol, (state, _FLOOR))
        total += log
    return (total + automaton[state][0]) / (len(text) + 1)
