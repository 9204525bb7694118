"""Suffix automaton of a sequence of symbols, with the least label of each substring's occurrences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every substring of the symbols it was built from, in one pass over them."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.label = [-1], [0], [float("inf")]
        self.last = 0

    def _state(self, moves: dict, link: int, length: int, label: float) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.label.append(label)
        return len(self.next) - 1

    def extend(self, symbols: Iterable, label: int) -> None:
        """Appends symbols; substrings that end in them occur under `label`."""
        moves, link, length = self.next, self.link, self.length
        for symbol in symbols:
            new = self._state({}, 0, length[self.last] + 1, label)
            at = self.last
            while at != -1 and symbol not in moves[at]:
                moves[at][symbol] = new
                at = link[at]
            if at != -1:
                to = moves[at][symbol]
                if length[to] != length[at] + 1:
                    copy = self._state(dict(moves[to]), link[to], length[at] + 1, float("inf"))
                    while at != -1 and moves[at].get(symbol) == to:
                        moves[at][symbol] = copy
                        at = link[at]
                    link[to] = copy
                    to = copy
                link[new] = to
            self.last = new

    def close(self) -> None:
        """Gives every substring the least label under which it occurs; call once after the last symbol."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            to = self.link[state]
            self.label[to] = min(self.label[to], self.label[state])

    def least_labels(self, symbols: Sequence, window: int) -> list:
        """Matching statistics of `symbols`, as the least label of each window, or None where it occurs nowhere."""
        moves, link, length, label = self.next, self.link, self.length, self.label
        at, matched, found = 0, 0, []
        for i, symbol in enumerate(symbols):
            while at and symbol not in moves[at]:
                at = link[at]
                matched = length[at]
            if symbol in moves[at]:
                at, matched = moves[at][symbol], matched + 1
            # Only the last `window` symbols matter; their state is the one whose shorter link no longer holds them.
            while at and length[link[at]] >= window:
                at = link[at]
                matched = length[at]
            if i >= window - 1:
                found.append(label[at] if matched >= window else None)
        return found
