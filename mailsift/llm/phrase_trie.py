"""A double-array trie over word numbers, which all positions of a text pass through at once."""

from __future__ import annotations

import numpy as np

#: Words are spelled in digits of this radix, so that the states after one state lie close together.
RADIX = 512
#: States with more followers than this get a stretch of slots of their own.
CROWD = 16
_ROOT, _DEAD, _FREE = 0, 1, -1


def _digits(words: np.ndarray, count: int) -> list[np.ndarray]:
    """First digit first; 0 for no word stays 0 in all digits."""
    return [words // RADIX**i % RADIX for i in reversed(range(count))]


class PhraseTrie:
    """Recognises phrases of one length: different rows of a matrix of word numbers from 1 up.

    The state after digit d in state s is slot base[s] + d, if owner[slot] is s.
    """

    def __init__(self, phrases: np.ndarray):
        self.length, self.digits = phrases.shape[1], 1
        while RADIX**self.digits <= phrases.max(initial=0):
            self.digits += 1
        self.base, self.owner = np.full(2, 2, np.int64), np.full(2, _DEAD, np.int64)
        self._grow(4 * len(phrases) + RADIX)
        state = np.zeros(len(phrases), np.int64)
        for column in phrases.T:
            for digit in _digits(column, self.digits):
                steps, each = np.unique(state * RADIX + digit, return_inverse=True)
                state = self._place(*np.divmod(steps, RADIX))[each]
        self.number = np.zeros(len(self.base), np.int64)
        self.number[state] = np.arange(1, len(phrases) + 1)

    def _grow(self, more: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.owner = np.concatenate([self.owner, np.full(more, _FREE, np.int64)])

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Slots for new states, given in the order of their parents. Large families get new room; the others try places at random."""
        if not len(parents):
            return parents
        family = np.cumsum(np.diff(parents, prepend=parents[0]) > 0)
        owners, sizes = np.unique(parents), np.bincount(family)
        base = np.zeros(len(owners), np.int64)
        large = np.flatnonzero(sizes > CROWD)
        base[large] = len(self.base) + RADIX * np.arange(len(large))
        self._grow(RADIX * (len(large) + 1))
        done, random = sizes > CROWD, np.random.default_rng(0)
        member = done[family]
        self.owner[base[family[member]] + digits[member]] = parents[member]
        tries = 0
        while not done.all():
            tries += 1
            if tries % 20 == 0:
                self._grow(len(parents) + RADIX)
            waiting = np.flatnonzero(~done[family])
            base[~done] = random.integers(2, len(self.base) - RADIX, (~done).sum())
            slots, who = base[family[waiting]] + digits[waiting], family[waiting]
            claimed = np.full(len(self.base), _FREE, np.int64)
            claimed[slots] = who
            failed = who[(self.owner[slots] != _FREE) | (claimed[slots] != who)]
            won = ~done
            won[failed] = False
            member = won[who]
            self.owner[slots[member]] = parents[waiting[member]]
            done |= won
        self.base[owners] = base
        return base[family] + digits

    def find(self, words: np.ndarray) -> np.ndarray:
        """For each place in a text (word numbers, 0 where none may match) the row of the phrase that starts there, from 1; else 0."""
        count = max(0, len(words) - self.length + 1)
        state = np.full(count, _ROOT, np.int64)
        spelled = _digits(np.where(words < RADIX**self.digits, words, 0), self.digits)
        for i in range(self.length):
            for digit in spelled:
                slot = self.base[state] + digit[i : i + count]
                state = np.where(self.owner[slot] == state, slot, _DEAD)
        return self.number[state]
