"""Whitening against numpy's eigenvectors of the whole covariance, on vectors made up for the tests."""

import numpy as np
import pytest

from spokewise.llm.spectrum import Spectra, add_rows, merge_spectra
from spokewise.llm.whitening import COMPONENTS, whiten, whiten_embeddings

# Columns named like the operator's own work columns.
SCHEMA = "vec_id long, embedding array<float>, x string, n int"


@pytest.mark.parametrize("streams", [1, 3, 8])
@pytest.mark.parametrize("kind", ["random", "integers", "constant", "few values", "dependent"])
def test_spectra_equal_the_whole_scatter_matrix(streams, kind):
    rng = np.random.default_rng(2)
    rows = {"random": rng.normal(size=(301, 12)), "integers": rng.integers(0, 3, (60, 7)).astype(float), "constant": np.ones((20, 5)),
            "few values": np.repeat(rng.normal(size=(3, 6)), 20, axis=0), "dependent": np.repeat(rng.normal(size=(80, 4)), 2, axis=1)}[kind]
    spectra = Spectra.empty(streams, rows.shape[1])
    add_rows(spectra, rows)
    one = merge_spectra(spectra)
    away = rows - rows.mean(axis=0)
    vectors = one.vectors[0]
    assert one.n[0] == len(rows) and np.allclose(one.mean[0], rows.mean(axis=0))
    assert np.allclose(vectors.T @ vectors, np.eye(rows.shape[1]), atol=1e-12)
    assert np.allclose((vectors * one.values[0]) @ vectors.T, away.T @ away, atol=1e-8)


def check(found: list, vectors: dict[int, list[float]]) -> None:
    """`found` equals the whitening of `vectors` by numpy, up to the sign of each component."""
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for v in vectors.values()], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    away = (x - sums / n).astype(float)
    variances, directions = np.linalg.eigh(away.T @ away / n)
    variances, directions = variances[::-1][:COMPONENTS], directions[:, ::-1][:, :COMPONENTS]
    expected = away @ directions / np.sqrt(variances)
    deviation = {i: sum(int(c) ** 2 for c in n * row - sums) for i, row in zip(vectors, x, strict=True)}
    k = len(variances)
    table = np.full((n, k), np.nan)
    place = {i: at for at, i in enumerate(vectors)}
    assert len(found) == n * k
    for r in found:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error <= 1e-9
        assert r.explained == pytest.approx(variances[r.component - 1] / (away**2).sum() * n, rel=1e-9)
        table[place[r.vec_id], r.component - 1] = r.whitened
    signs = np.sign((table * expected).sum(axis=0))
    assert np.allclose(table * signs, expected, atol=1e-7)


def test_odd_rows_are_left_out(spark):
    rng = np.random.default_rng(4)
    good = {i: (rng.normal(size=10) * np.arange(1, 11)).astype(np.float32).tolist() for i in range(200)}
    odd = [None, [], [1.0, None] * 5, [float("nan")] * 10, [float("inf")] * 10, [1.0] * 3]
    rows = [(i, v, "a", 1) for i, v in good.items()] + [(1000 + i, v, "a", 1) for i, v in enumerate(odd)]
    check(whiten(spark.createDataFrame(rows, SCHEMA).repartition(37)).collect(), good)


def test_vectors_without_variance(spark):
    found = whiten(spark.createDataFrame([(1, [1.0, 2.0], "a", 1), (1, [1.0, 2.0], "a", 1), (None, [1.0, 2.0], "a", 1)], SCHEMA)).collect()
    assert len(found) == 6
    assert all((r.n, r.deviation, r.whitened, r.explained, r.identity_error) == (3, 0, None, None, None) for r in found)


def test_an_empty_table_gives_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_embeddings_of_the_test_tables(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    check(whiten_embeddings(spark, sf001).collect(), {r.vec_id: r.embedding for r in rows})
