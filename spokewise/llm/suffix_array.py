"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

A suffix is S-type when it is smaller than the suffix after it and L-type
otherwise; an S-type suffix after an L-type one is a leftmost-smaller one.  The
leftmost-smaller suffixes are sorted first, and the order of all others follows
from them in two sweeps over the symbols' buckets.  A sweep handles a bucket at
once, so its cost is one numpy step per symbol rather than one per suffix.
"""

from __future__ import annotations

import numpy as np

_NONE = np.zeros(0, dtype=np.int32)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is S-type; runs of one symbol follow the symbol after them."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = text[change + 1] > text[change]
    return np.repeat(np.append(rises, True), np.diff(np.concatenate([[-1], change, [text.size - 1]])))


def _sweep(text: np.ndarray, moves: np.ndarray, seeds: list, symbols: list) -> list:
    """Places the suffixes flagged in `moves` by the order of the suffixes after them.

    Buckets are visited in the order of `symbols`; in each, the placed suffixes
    come before its seeds.
    """
    placed: list[list] = [[] for _ in range(len(seeds))]

    def induce(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        before = suffixes[suffixes > 0] - 1
        before = before[moves[before]]
        if not before.size:
            return _NONE
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        begins = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist()]
        again = _NONE
        for c, a, b in zip(first[begins].tolist(), begins, [*begins[1:], first.size], strict=True):
            placed[c].append(before[a:b])
            if c == bucket:
                again = before[a:b]
        return again

    for c in symbols:
        # Suffixes of the bucket that it places in itself are swept in turn.
        suffixes = np.concatenate(placed[c]) if placed[c] else _NONE
        while suffixes.size:
            suffixes = induce(suffixes, c)
        if seeds[c].size:
            induce(seeds[c], c)
    return [np.concatenate(p) if p else _NONE for p in placed]


def _by_symbol(text: np.ndarray, suffixes: np.ndarray, size: int) -> list:
    """`suffixes` split by first symbol, each part in the given order."""
    order = np.argsort(text[suffixes], kind="stable")
    return np.split(suffixes[order], np.cumsum(np.bincount(text[suffixes], minlength=size))[:-1])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost-smaller suffixes."""
    size = int(text.max()) + 1
    large = _sweep(text, ~smaller, _by_symbol(text, seeds, size), list(range(size)))
    small = _sweep(text, smaller, [x[::-1] for x in large], list(range(size - 1, -1, -1)))
    small[text[-1]] = np.append(small[text[-1]], np.int32(text.size - 1))
    return np.concatenate([part for c in range(size) for part in (large[c], small[c][::-1])])


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of `names`, which are their own ranks.

    Every round compares as many names as fit one number, so what a name tells
    apart grows at least twofold; only suffixes that are still tied are sorted again.
    """
    order, tied, reach = np.arange(names.size), np.arange(names.size), 1
    names = names.astype(np.int64) + 1  # 0 is the end
    while tied.size:
        bits = int(names.max()).bit_length()
        count = 63 // bits
        padded = np.append(names, np.zeros(reach * (count - 1), dtype=np.int64))
        moved = order[tied]
        keys = names[moved]
        for k in range(1, count):
            keys = (keys << bits) | padded[moved + k * reach]
        by_key = np.argsort(keys)
        moved, keys = moved[by_key], keys[by_key]
        order[tied] = moved
        fresh = np.append(True, keys[1:] != keys[:-1])
        # A name is the place of the first suffix that has it, so those of settled suffixes stay.
        names[moved] = tied[np.maximum.accumulate(np.where(fresh, np.arange(tied.size), 0))] + 1
        tied, reach = tied[~(fresh & np.append(fresh[1:], True))], reach * count
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix array of `text`, an array of uint8 or uint16 whose last symbol is 0 and occurs nowhere else."""
    smaller = _smaller_than_next(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if not leftmost.size:
        return _induce(text, smaller, np.array([text.size - 1], dtype=np.int32))
    # Induced from text order, the leftmost-smaller suffixes come out sorted by the substring up to the next of them.
    is_leftmost = np.zeros(text.size, dtype=bool)
    is_leftmost[leftmost] = True
    induced = _induce(text, smaller, leftmost)
    sorted_parts = induced[is_leftmost[induced]]
    length = np.zeros(text.size, dtype=np.int32)
    length[leftmost] = np.append(np.diff(leftmost), 0) + 1
    a, b = sorted_parts[:-1], sorted_parts[1:]
    differ = length[a] != length[b]
    open_pairs = np.flatnonzero(~differ)
    offset = 0
    while open_pairs.size:
        open_pairs = open_pairs[length[a[open_pairs]] > offset]
        unequal = text[a[open_pairs] + offset] != text[b[open_pairs] + offset]
        differ[open_pairs[unequal]] = True
        open_pairs = open_pairs[~unequal]
        offset += 1
    name = np.zeros(text.size, dtype=np.int32)
    name[sorted_parts] = np.concatenate([[0], np.cumsum(differ)])
    return _induce(text, smaller, leftmost[_sort_names(name[leftmost])])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """By position, the length shared with the preceding suffix in the array, exact up to `most`.

    Where the symbols before both suffixes are equal the length is one less than
    at the position before; only the others are compared.
    """
    before = np.full(text.size, -1, dtype=np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    place = np.arange(text.size, dtype=np.int32)
    fresh = (place == 0) | (before <= 0)
    fresh[1:] |= text[:-1] != text[before[1:] - 1]
    padded = np.concatenate([text, np.zeros(most + 8, dtype=text.dtype)])
    shared = np.zeros(text.size, dtype=np.int32)
    going = np.flatnonzero(fresh & (before >= 0))
    for offset in range(most):
        going = going[padded[going + offset] == padded[before[going] + offset]]
        if not going.size:
            break
        shared[going] = offset + 1
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return np.maximum(shared[last] - (place - last), 0)
