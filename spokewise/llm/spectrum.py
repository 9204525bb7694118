"""Eigenvalues and eigenvectors of scatter matrices that grow by one vector at a time.

A spectrum describes the vectors seen so far: their number, their mean, and the
eigenpairs of the sum of (x - mean)(x - mean)'.  A further vector adds a matrix of
rank one, whose new eigenvalues are the roots of a secular equation, one between
each two old ones.  Several spectra are updated side by side, since each numpy
call then does the work for all of them; updates change them in place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

EPS = np.finfo(np.float64).eps
MAX_STEPS = 60
# A root is final after a step below this share of it, since the next would be below its square.
LAST_STEP = 1e-9


@dataclass
class Spectra:
    """K spectra of d dimensions."""

    n: np.ndarray  # (K,)
    mean: np.ndarray  # (K, d)
    values: np.ndarray  # (K, d), rising
    vectors: np.ndarray  # (K, d, d), one eigenvector in each column

    @staticmethod
    def empty(k: int, d: int) -> Spectra:
        return Spectra(np.zeros(k), np.zeros((k, d)), np.zeros((k, d)), np.tile(np.eye(d), (k, 1, 1)))

    def part(self, which: slice) -> Spectra:
        return Spectra(self.n[which], self.mean[which], self.values[which], self.vectors[which])


@lru_cache(maxsize=16)
def _room(k: int, d: int) -> np.ndarray:
    """Four scratch arrays for K square matrices; new ones for every result would cost more than the arithmetic."""
    return np.empty((4, k, d, d))


def _merge_equal_values(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: np.ndarray) -> None:
    """Turns the eigenvectors of equal eigenvalues so that only one of them has a part in the new vector."""
    close = np.diff(values, axis=1) <= tolerance
    for i in np.flatnonzero(close.any(axis=0)):
        turn = np.flatnonzero(close[:, i] & (z[:, i] != 0))
        if turn.size:
            a, b = z[turn, i], z[turn, i + 1]
            r = np.hypot(a, b)
            c, s = (b / r)[:, None], (a / r)[:, None]
            left, right = vectors[turn, :, i], vectors[turn, :, i + 1]
            vectors[turn, :, i], vectors[turn, :, i + 1] = c * left - s * right, s * left + c * right
            z[turn, i], z[turn, i + 1] = 0.0, r


def _roots(values: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(z2 / (values - root)), one above each value with a weight, and all values less each root.

    Distances are kept from the nearest value, so that they are exact to the
    last digits.  Values without a weight stay as they are.
    """
    active = z2 > 0
    places = np.where(active, np.arange(values.shape[1]), values.shape[1])
    after = np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1]
    after = np.concatenate([after[:, 1:], np.full((len(values), 1), values.shape[1])], axis=1)
    last = after == values.shape[1]
    following = np.minimum(after, values.shape[1] - 1)
    gap = np.where(last, z2.sum(axis=1, keepdims=True), np.take_along_axis(values, following, 1) - values)
    gap = np.where(active, gap, 1.0)
    # Values without a weight are moved out of reach.
    poles = np.where(active, values, -np.inf)
    weights = z2[:, :, None]

    base, distance, inverse, _ = _room(*values.shape)
    with np.errstate(all="ignore"):
        np.subtract(poles[:, None, :], (values + gap / 2)[:, :, None], out=distance)
        middle = 1 + np.matmul(np.divide(1, distance, out=inverse), weights)[:, :, 0]
        above = (middle < 0) & ~last
        origin = np.where(above, np.take_along_axis(values, following, 1), values)
        np.subtract(poles[:, None, :], origin[:, :, None], out=base)
        left, right = np.where(above, -gap, 0.0), np.where(above, 0.0, gap)
        fixed = np.where(above, np.take_along_axis(z2, following, 1), z2)
        low, high = np.where(above, -gap / 2, 0.0), np.where(above, 0.0, np.where(last, gap, gap / 2))
        # First guess: the part of all other values as it is in the middle.
        at = fixed / (middle + fixed / np.where(above, -gap / 2, gap / 2))
        at = np.where((at > low) & (at < high), at, (low + high) / 2)
        for _ in range(MAX_STEPS):
            np.subtract(base, at[:, :, None], out=distance)
            np.divide(1, distance, out=inverse)
            f = 1 + np.matmul(inverse, weights)[:, :, 0]
            slope = np.matmul(np.multiply(inverse, inverse, out=inverse), weights)[:, :, 0]
            low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
            to_left, to_right = left - at, right - at
            near, far = np.where(above, to_right, to_left), np.where(above, to_left, to_right)
            c = f - far * slope - (near - far) * fixed / (near * near)
            a, b = (to_left + to_right) * f - to_left * to_right * slope, to_left * to_right * f
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step = np.where(last, to_left * f / (f - slope * to_left), step)
            new = at + step
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
            small = np.abs(new - at) <= LAST_STEP * np.abs(new)
            settled = np.abs(f) <= 4 * EPS * (1 + np.abs(at) * slope)
            at = np.where(settled, at, new)
            if (small | settled | ~active).all():
                break
        np.subtract(base, at[:, :, None], out=distance)
        return np.where(active, origin + at, values), distance


def add_outer(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> None:
    """Turns the eigenpairs of K matrices into those after the matrix `added` `added`' has been added to each."""
    z = np.matmul(added[:, None, :], vectors)[:, 0, :]
    length = np.sqrt((z * z).sum(axis=1, keepdims=True))
    tolerance = 8 * EPS * np.maximum(values[:, -1:], length * length)
    # Eigenvectors that the new vector hardly touches keep their values.
    z = np.where(np.abs(z) * length <= tolerance, 0.0, z)
    if (np.diff(values, axis=1) <= tolerance).any():
        _merge_equal_values(values, vectors, z, tolerance)
    active = z != 0
    roots, distance = _roots(values, z * z)
    factors, _, turned, product = _room(*values.shape)
    diagonal = np.arange(values.shape[1])
    with np.errstate(all="ignore"):
        # Weights for which the computed roots are exact make the eigenvectors orthogonal.
        np.subtract(values[:, None, :], values[:, :, None], out=factors)
        factors[:, diagonal, diagonal] = -1.0
        np.divide(distance, factors, out=factors)
        if not active.all():
            factors[~(active[:, :, None] & active[:, None, :])] = 1.0
        exact = np.copysign(np.sqrt(np.abs(np.prod(factors, axis=1))), z)
        np.divide(exact[:, None, :], distance, out=turned)
    if not active.all():
        turned[:] = np.where(active[:, :, None], np.where(active[:, None, :], turned, 0.0), np.eye(values.shape[1]))
    turned /= np.sqrt(np.einsum("kij,kij->ki", turned, turned))[:, :, None]
    np.matmul(vectors, turned.transpose(0, 2, 1), out=product)
    if (np.diff(roots, axis=1) < 0).any():
        order = np.argsort(roots, axis=1, kind="stable")
        roots, product = np.take_along_axis(roots, order, 1), np.take_along_axis(product, order[:, None, :], 2)
    values[:], vectors[:] = roots, product


def add_vectors(spectra: Spectra, x: np.ndarray) -> None:
    """Takes one further vector into each of the K spectra, row k of `x` into spectrum k."""
    before = spectra.n.copy()
    spectra.n += 1
    away = x - spectra.mean
    spectra.mean += away / spectra.n[:, None]
    add_outer(spectra.values, spectra.vectors, away * np.sqrt(before / spectra.n)[:, None])


def add_rows(spectra: Spectra, rows: np.ndarray) -> None:
    """Deals `rows` to the K spectra in turn."""
    k = len(spectra.n)
    for at in range(0, len(rows), k):
        add_vectors(spectra.part(slice(min(k, len(rows) - at))), rows[at : at + k])


def merge_spectra(spectra: Spectra) -> Spectra:
    """The one spectrum of all vectors: halves are merged pair by pair, each by one update for every eigenpair."""
    while len(spectra.n) > 1:
        half = (len(spectra.n) + 1) // 2
        pairs = len(spectra.n) - half
        a, b = spectra.part(slice(pairs)), spectra.part(slice(half, None))
        n = a.n + b.n
        share = np.divide(b.n, n, out=np.zeros(pairs), where=n > 0)
        away = b.mean - a.mean
        add_outer(a.values, a.vectors, away * np.sqrt(a.n * share)[:, None])
        for i in range(away.shape[1]):
            added = b.vectors[:, :, i] * np.sqrt(np.maximum(b.values[:, i], 0.0))[:, None]
            if added.any():
                add_outer(a.values, a.vectors, added)
        a.mean += away * share[:, None]
        a.n[:] = n
        spectra = spectra.part(slice(half))
    return spectra
