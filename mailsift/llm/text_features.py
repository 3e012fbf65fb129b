"""Hashed word and character n-grams of UTF-8 texts, by array operations over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that are hashed together; what a task holds at once follows from it and from its longest text.
CHUNK_BYTES = 1 << 20
_LETTERS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64))


def _mixed(values: np.ndarray, bits: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return (values >> np.uint64(64 - bits)).astype(np.int64)


def ngrams(texts: list[bytes | None], bits: int, words: int, chars: int, stems: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray]]:
    """(position in ``texts``, bucket of each n-gram occurrence), for every text in turn.

    Word n-grams of 1 to ``words`` words (runs of letters and digits, A-Z in lower case) and character n-grams
    of ``chars`` bytes (none at 0; case and punctuation count) share 2**bits buckets, as do the first bytes of each
    word for each length in ``stems``. NULL and empty texts have no n-grams.
    """
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size < CHUNK_BYTES):
            size += len(texts[stop] or b"") + 1
            stop += 1
        yield from _chunk(texts[start:stop], start, bits, words, chars, stems)
        start = stop


def _chunk(texts: list[bytes | None], first: int, bits: int, words: int, chars: int, stems: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(b"".join((text or b"") + b"\0" for text in texts), np.uint8)
    ends = np.cumsum([len(text or b"") + 1 for text in texts])
    inside = _LETTERS[data]
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    grams: list[tuple[np.ndarray, np.ndarray]] = []  # text of each, bucket of each
    if words and len(begins):
        word = np.zeros(len(data), np.int64)
        word[begins] = begins
        at = np.arange(len(data)) - np.maximum.accumulate(word)
        letters = np.where(inside, (_LOWER[data] + np.uint64(1)) * _POWERS[at & 255], np.uint64(0))
        value = hashed = np.add.reduceat(letters, begins)
        owner = np.searchsorted(ends, begins, "right")
        for stem in stems:
            grams.append((owner, _mixed(np.add.reduceat(np.where(at < stem, letters, np.uint64(0)), begins) + np.uint64(stem << 8), bits)))
        for n in range(min(words, len(begins))):
            if n:
                value = value[:-1] * _ODD + hashed[n:]
            same = owner[: len(value)] == owner[n:]
            grams.append((owner[n:][same], _mixed(value + np.uint64(n), bits)[same]))
    if chars and len(data) > chars:
        value = np.zeros(len(data) - chars + 1, np.uint64)
        for i in range(chars):
            value = value * np.uint64(257) + data[i : len(data) - chars + 1 + i]
        owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(value)]
        same = np.arange(chars - 1, len(data)) < (ends - 1)[owner]
        grams.append((owner[same], _mixed(value + _ODD, bits)[same]))
    splits = [np.split(buckets, np.searchsorted(owner, np.arange(1, len(texts)))) for owner, buckets in grams]
    for i in range(len(texts)):
        yield first + i, np.concatenate([parts[i] for parts in splits] or [np.zeros(0, np.int64)])
