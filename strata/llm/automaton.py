"""A generalised suffix automaton over sequences of word hashes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class SuffixAutomaton:
    """All word runs of a set of items, and which windows and short items they contain.

    A window is ``window`` consecutive words of an item; an item with fewer words, but not none, is one window.
    """

    def __init__(self, items: Iterable[tuple[int, np.ndarray]], window: int):
        self.window = window
        self.next, self.link, self.length = [{}], [-1], [0]
        self.owners, self.whole = [set()], [()]  # items with a prefix that ends in the state; short items that the state spells
        for item, words in items:
            self._add(item, words.tolist())
        self._spread()
        self.vocabulary = np.array(sorted({w for step in self.next for w in step}), np.uint64)
        pairs = [mixed_pair(a, b) for _, a, b in self._pairs()]
        self.pairs = np.unique(np.array(pairs, np.uint64))
        self.shortest = min([window, *(self.length[s] for s in range(len(self.next)) if self.whole[s])])
        self._found = {}

    def _state(self, length: int, link: int, steps: dict) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.owners.append(set())
        self.whole.append(())
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of the longest run that ends in ``before`` and takes one more word: split off where it is shared with longer ones."""
        after = self.next[before][word]
        if self.length[after] == self.length[before] + 1:
            return after
        copy = self._state(self.length[before] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while before >= 0 and self.next[before].get(word) == after:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _add(self, item: int, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                state, at = self._state(self.length[last] + 1, 0, {}), last
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = state
                    at = self.link[at]
                if at >= 0:
                    self.link[state] = self._split(at, word)
                last = state
            self.owners[last].add(item)
        if 0 < len(words) < self.window:
            self.whole[last] += (item,)

    def _spread(self) -> None:
        """Give each state the items of all longer runs that it ends, from the longest states to the shortest."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= self.window:  # shorter runs than a window need no owners
                self.owners[self.link[state]] |= self.owners[state]
            elif self.length[state] < self.window:
                self.owners[state] = set()

    def _pairs(self) -> Iterable[tuple[int, int, int]]:
        """Every two words that follow each other in an item."""
        for word, state in self.next[0].items():
            for after in self.next[state]:
                yield state, word, after

    def _short(self, state: int, matched: int) -> list[tuple[int, tuple]]:
        """Lengths and items of the short items that end where ``matched`` words led to ``state``."""
        found = []
        while state > 0:
            if self.whole[state] and self.length[state] <= matched:
                found.append((self.length[state], self.whole[state]))
            state = self.link[state]
        return found

    def _windows(self, state: int) -> set:
        """Items with the window that ends in this state."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return self.owners[state]

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Follow a run of words, tracking the longest match that ends at each: the ranges hit, and the items found."""
        hits, items, state, matched = [], set(), 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            else:
                continue
            key = state, min(matched, self.window)
            if key not in self._found:
                short = self._short(state, key[1])
                whole = {i for _, names in short for i in names}
                longest = max([n for n, _ in short], default=0)
                self._found[key] = (self.window, whole | self._windows(state)) if matched >= self.window else (longest, whole)
            length, found = self._found[key]
            if length:
                hits.append((at - length, at))
                items |= found
        return hits, items


def mixed_pair(a, b):
    """One number for two word hashes in order, for numbers and arrays alike."""
    if isinstance(a, np.ndarray):
        return a * np.uint64(3) ^ b
    return (a * 3 & (1 << 64) - 1) ^ b
