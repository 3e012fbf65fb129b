"""Anchors of word windows: equal windows have the same anchor at the same place, in whatever text they stand."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Bytes that are hashed together; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, 0x5851F42D4C957F2D, np.uint64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """64-bit hash of every word (run of anything but ASCII white space) of each text."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size < CHUNK_BYTES):
            size += len(texts[stop] or b"") + 1
            stop += 1
        part = texts[start:stop]
        data = np.frombuffer(b"".join((t or b"") + b"\n" for t in part), np.uint8)
        inside = ~_SPACE[data]
        begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(begins):
            word = np.zeros(len(data), np.int64)
            word[begins] = begins
            at = np.arange(len(data)) - np.maximum.accumulate(word)
            block = (at >> 12).astype(np.uint64) + np.uint64(1)  # powers repeat in very long words; this tells the rounds apart
            hashed = _mix(np.add.reduceat(np.where(inside, (data + np.uint64(1)) * _POWERS[at & 4095] * (block * _ODD | np.uint64(1)), np.uint64(0)), begins))
        else:
            hashed = np.zeros(0, np.uint64)
        ends = np.cumsum([len(t or b"") + 1 for t in part])
        yield from np.split(hashed, np.searchsorted(begins, ends[:-1]))
        start = stop


class Runs(NamedTuple):
    """Neighbouring windows with a common anchor: its value, the first window's first word, and how many windows."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def anchored_runs(words: np.ndarray, window: int) -> Runs:
    """All windows of a text (word hashes), by anchor: the half-window word sequence with the smallest hash, the first if equal."""
    if len(words) < window:
        return Runs(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    value = _folded(words, window // 2, lambda a, b: _mix(a * _ODD + b))
    places = np.arange(len(value))
    least = _folded(places, window - window // 2 + 1, lambda a, b: np.where(value[b] < value[a], b, a), overlap=True)
    cuts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return Runs(value[least[cuts]], cuts, np.diff(np.append(cuts, len(least))))


def _folded(values: np.ndarray, width: int, join, overlap: bool = False) -> np.ndarray:
    """``join`` over every ``width`` neighbours, by doubling. With ``overlap`` neighbours may be joined twice."""
    whole, done, power, size = None, 0, values, 1
    while True:
        if overlap and 2 * size > width:
            rest = width - size
            return join(power[: len(values) - width + 1], power[rest : rest + len(values) - width + 1])
        if not overlap and width & size:
            whole = power if whole is None else join(whole[: len(values) - done - size + 1], power[done : done + len(values) - done - size + 1])
            done += size
            if done == width:
                return whole[: len(values) - width + 1]
        power, size = join(power[: len(power) - size], power[size:]), 2 * size
