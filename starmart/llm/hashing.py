"""Vectorised hashes of the words of one text, for use inside tasks."""

from __future__ import annotations

import numpy as np

_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
END = np.uint64(0)  # stands for the end of a text


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def utf8(text: str | None, lower: bool = True) -> np.ndarray:
    """The text's bytes, A-Z in lower case if wanted."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    return _LOWER[raw] if lower else raw


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word between white space, in order."""
    letters = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))[:-1], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` words in a row; fewer words give one hash of them all, none give none."""
    size = min(size, len(words))
    if not size:
        return words
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        mixed = scramble(mixed * np.uint64(_BASE) + words[place : place + len(mixed)])
    return mixed
