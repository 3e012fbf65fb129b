"""Suffix automaton of word sequences, and matching statistics against it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every run of neighbouring words of the sequences added so far."""

    def __init__(self) -> None:
        self.follow: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, follow: dict, link: int) -> int:
        self.follow.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state reached from ``state`` by ``word`` that holds no longer runs than that step makes."""
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._state(length, dict(self.follow[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.follow[state].get(word) == target:
            self.follow[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Iterable) -> None:
        last = 0
        for word in words:
            if word in self.follow[last]:
                last = self._split(last, word, self.follow[last][word])
                continue
            state, last = last, self._state(self.length[last] + 1, {}, 0)
            while state >= 0 and word not in self.follow[state]:
                self.follow[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word, self.follow[state][word])

    def matches(self, words: Iterable) -> Iterator[int]:
        """For each word, the length of the longest run ending there that is known."""
        state = size = 0
        for word in words:
            while state and word not in self.follow[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.follow[state]:
                state, size = self.follow[state][word], size + 1
            yield size
