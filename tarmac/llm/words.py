"""Hashing of words and word runs, one document at a time.

A word is a run of bytes other than space and U+0009 to U+000D. Hashes are 64
bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20240229)
_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power_table(length: int, inverse: bool) -> np.ndarray:
    """Powers 0 to length - 1 of the hash base, or of its inverse, modulo 2^64."""
    if len(_powers[inverse]) < length:
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        steps = np.full(max(length, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return _powers[inverse][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the values from each start to its end."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(len(values), False), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(len(values) + 1, True)[starts])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, lower: bool = True) -> np.ndarray:
    """One hash per word; `lower` makes A-Z equal to a-z."""
    starts, ends = word_spans(data)
    codes = (_LOWER_CODES if lower else _CODES)[np.frombuffer(data, np.uint8)]
    return span_hashes(codes, starts, ends)


def byte_codes(data: bytes) -> np.ndarray:
    """One random 64-bit code per byte value."""
    return _CODES[np.frombuffer(data, np.uint8)]


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive values; none if there are fewer."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(values) - length + 1)
    return span_hashes(values, starts, starts + length)


def shingle_set(data: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `length` words; a shorter text counts as one run."""
    words = word_hashes(data)
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words
