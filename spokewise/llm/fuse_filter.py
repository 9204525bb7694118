"""Binary fuse filters: small, immutable sets of 64-bit keys that answer "surely not" or "probably".

Every key has one slot in each of three neighbouring segments, and its 8-bit
check value is the exclusive or of the three.  A filter takes about nine bits a
key, holds every key it was built from, and takes one other key in 256 for one
of them.  It is built by peeling: keys that are alone in a slot are set aside
until none are left, then given their slots in the opposite order.
"""

from __future__ import annotations

import numpy as np

from spokewise.llm.words import mix

_HEADER = np.dtype([("seed", "<u8"), ("segment_bits", "<u4"), ("segments", "<u4")])
_ARITY = 3


def _places(keys: np.ndarray, header: np.void) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of every key, one row for each segment, and its check value."""
    spread = mix(keys ^ header["seed"])
    first = ((spread >> np.uint64(32)) * np.uint64(header["segments"])) >> np.uint64(32)
    bits, inside = np.uint64(header["segment_bits"]), mix(spread)
    slots = [((first + np.uint64(k)) << bits) + ((inside >> np.uint64(21 * k)) & ((np.uint64(1) << bits) - np.uint64(1))) for k in range(_ARITY)]
    return np.stack(slots).astype(np.int64), spread.astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rounds of (keys, own slots): each key is the only one left in its own slot; fewer keys than given mean failure."""
    held = np.bincount(slots.reshape(-1), minlength=size)
    # The numbers of all keys of a slot, summed; with one key left the sum is its number.
    total = np.bincount(slots.reshape(-1), weights=np.tile(np.arange(slots.shape[1], dtype=np.float64), _ARITY), minlength=size).astype(np.int64)
    rounds, alone = [], np.flatnonzero(held == 1)
    while alone.size:
        keys, at = np.unique(total[alone], return_index=True)
        rounds.append((keys, alone[at]))
        touched = slots[:, keys].reshape(-1)
        np.subtract.at(held, touched, 1)
        np.subtract.at(total, touched, np.tile(keys, _ARITY))
        touched = np.unique(touched)
        alone = touched[held[touched] == 1]
    return rounds


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of `keys`; repeats count once."""
    keys = np.unique(keys.astype(np.uint64))
    if not keys.size:
        return b""
    # Segment length and slots per key as published for three slots a key.
    bits = max(2, int(np.log(keys.size) / np.log(3.33) + 2.25))
    slots_per_key = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(keys.size, 2)))
    segments = max(1, int(np.ceil(keys.size * slots_per_key / 2**bits)) - _ARITY + 1)
    header = np.zeros(1, dtype=_HEADER)
    header["segment_bits"], header["segments"] = bits, segments
    for seed in range(1, 1000):
        header["seed"] = mix(np.array([seed], dtype=np.uint64))
        slots, checks = _places(keys, header[0])
        table = np.zeros((segments + _ARITY - 1) << bits, dtype=np.uint8)
        rounds = _peel(slots, table.size)
        if sum(k.size for k, _ in rounds) == keys.size:
            for found, own in reversed(rounds):
                # The own slot is still empty, so it takes what the other two lack.
                table[own] = checks[found] ^ np.bitwise_xor.reduce(table[slots[:, found]], axis=0)
            return header.tobytes() + table.tobytes()
    raise RuntimeError("no filter found for these keys")


def may_contain(built: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; never false for a key that it was built from."""
    if not built:
        return np.zeros(keys.size, dtype=bool)
    slots, checks = _places(keys.astype(np.uint64), np.frombuffer(built, dtype=_HEADER, count=1)[0])
    table = np.frombuffer(built, dtype=np.uint8, offset=_HEADER.itemsize)
    return np.bitwise_xor.reduce(table[slots], axis=0) == checks
