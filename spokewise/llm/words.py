"""Words of a text as arrays of hashes, computed without a Python step per word."""

from __future__ import annotations

import numpy as np

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_MULTIPLIER, n, 1 << 64))


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than the six ASCII white-space characters."""
    inside = np.concatenate([[False], ~_BLANK[np.frombuffer(raw, dtype=np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial of its bytes."""
    starts, ends = word_spans(raw)
    if not starts.size:
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    # The bytes of all words side by side, each with its place in its word.
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    code = np.frombuffer(raw, dtype=np.uint8)[place + np.repeat(starts, lengths)]
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _MULTIPLIER, dtype=np.uint64))
    return mix(np.add.reduceat(_BYTE[code] * powers[place], first))


def run_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """A polynomial hash of every run of `n` consecutive symbols, joined from runs of half the length."""
    size = symbols.size - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    if n == 1:
        return symbols
    half = n // 2
    left = run_hashes(symbols, half)
    right = left if n == 2 * half else run_hashes(symbols, n - half)
    return left[:size] * _power(n - half) + right[half : half + size]


def byte_run_hashes(raw: bytes, n: int) -> np.ndarray:
    """A 64-bit hash of every run of `n` consecutive bytes, at least 8, from the 8-byte numbers that cover the run."""
    size = len(raw) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    numbers = np.ndarray(len(raw) - 7, dtype=np.uint64, buffer=raw, strides=(1,)).copy()
    total = numbers[:size] * _power(1)
    for k, at in enumerate([*range(8, n - 8, 8), n - 8] if n > 8 else [], 2):
        total += numbers[at : at + size] * _power(k)
    total ^= total >> np.uint64(32)
    total *= _power(1)
    return total
