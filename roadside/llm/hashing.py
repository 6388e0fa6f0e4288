"""Hashes of words and word sequences, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers modulo 2**64, kept for later texts."""
    if len(_powers[base]) < n:
        factors = np.full(2 * n, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word; words hold no spaces."""
    if not words:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(letters == SPACE)
    sums = np.cumsum(letters * powers(BASE, len(letters)))[ends]
    starts = np.concatenate([[0], ends[:-1] + 1])
    return mixed(np.diff(sums, prepend=np.uint64(0)) * powers(INVERSE, len(letters))[starts])


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of `length` words, by where it starts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(hashes)))])
    return mixed((sums[length:] - sums[:-length]) * powers(INVERSE, n))


def is_member(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted `members`."""
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values
