"""Cumulative-link regression on sparse rows: one weight vector shared by all ordered thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """Rows one after another: the columns and values of each, and where it ends."""

    columns: np.ndarray
    values: np.ndarray
    ends: np.ndarray

    def _blocks(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Rows, their entries, and where each row ends in them: about a million entries at a time."""
        row, start = 0, 0
        while row < len(self.ends):
            stop = max(row + 1, int(np.searchsorted(self.ends, start + (1 << 20), "right")))
            yield slice(row, stop), slice(start, int(self.ends[stop - 1])), self.ends[row:stop] - start
            row, start = stop, int(self.ends[stop - 1])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.ends))
        for rows, entries, ends in self._blocks():
            totals = np.concatenate([[0.0], np.cumsum(weights[self.columns[entries]] * self.values[entries])])
            out[rows] = np.diff(totals[ends], prepend=0.0)
        return out

    def spread(self, amounts: np.ndarray, size: int) -> np.ndarray:
        """Sum over the rows of each row's values times its amount, by column."""
        out = np.zeros(size)
        for rows, entries, ends in self._blocks():
            out += np.bincount(self.columns[entries], np.repeat(amounts[rows], np.diff(ends, prepend=0)) * self.values[entries], size)
        return out


class OrdinalModel(NamedTuple):
    """P(grade > k) = sigmoid(score - thresholds[k]); thresholds ascend. One threshold is plain logistic regression."""

    weights: np.ndarray
    thresholds: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x)))


def fit_ordinal(rows: SparseRows, grades: np.ndarray, classes: int, size: int, decay: float, steps: int = 200, rate: float = 0.15) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty of ``decay`` on the weights, by proximal Adam steps over all rows.

    ``grades`` are 0 to classes - 1. Where only one grade occurs, the thresholds alone tell it.
    """
    share = (np.bincount(grades, minlength=classes)[::-1].cumsum()[::-1][1:] + 0.5) / (len(grades) + 1)
    first, gaps = -np.log(share[0] / (1 - share[0])), np.log(np.maximum(np.diff(-np.log(share / (1 - share))), 1e-3))
    state = np.concatenate([np.zeros(size), [first], gaps])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        bounds = np.concatenate([[-np.inf], state[size] + np.concatenate([[0], np.cumsum(np.exp(state[size + 1 :]))]), [np.inf]])
        score = rows.dot(state[:size])
        above, below = sigmoid(score - bounds[grades]), sigmoid(score - bounds[grades + 1])
        likely = np.maximum(above - below, 1e-12)
        up, down = above * (1 - above) / likely, below * (1 - below) / likely  # slopes at both bounds of a row's grade
        slope = (down - up) / len(grades)
        bound_slope = np.bincount(grades, up / len(grades), classes)[1:] - np.bincount(grades, down / len(grades), classes)[:-1]
        tail = bound_slope[::-1].cumsum()[::-1]
        gradient = np.concatenate([rows.spread(slope, size), tail[:1], tail[1:] * np.exp(state[size + 1 :])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        pace = rate * (1 - step / (steps + 1)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        state = state - pace * mean / (1 - 0.9**step)
        state[:size] = np.sign(state[:size]) * np.maximum(np.abs(state[:size]) - pace[:size] * decay, 0)
    return OrdinalModel(state[:size], state[size] + np.concatenate([[0], np.cumsum(np.exp(state[size + 1 :]))]))
