"""Whitening of embeddings: rotated and scaled so that their covariance is the identity.

Entries become whole numbers, so that means are exact.  Each task takes its
vectors one by one into the eigenpairs of their scatter matrix, and the tasks'
spectra are merged in groups until one is left.  One more pass over all vectors
projects them onto the eigenvectors found and solves the small remaining problem
exactly (Rayleigh-Ritz), which removes the rounding errors of many updates.
Only sums of a vector's length squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.spectrum import Spectra, add_rows, merge_spectra
from spokewise.llm.tables import read_table, written

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
# Spectra that a task updates side by side, and partial results that one task merges.
STREAMS = 8
FAN_IN = 16
# Directions with less than this share of the variance have none but rounding errors.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What turns whole-number vectors into whitened ones."""

    n: int
    sums: np.ndarray  # of every dimension
    directions: np.ndarray  # one unit eigenvector of the covariance in each column
    variances: np.ndarray  # their eigenvalues, falling
    total: float  # variance of all dimensions together

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of `x`; those without variance are NaN."""
        scale = np.sqrt(np.where(self.variances > NO_VARIANCE * self.total, self.variances, np.nan))
        return (x - self.sums / self.n) @ self.directions / scale


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) with entries floor(1024 * c) + 100000, written once.

    Left out are vectors that are null or empty, that hold null or non-finite
    entries, or that have another length than most.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    clean = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    clean = clean.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    x = written(clean.select("vec_id", F.transform("embedding", lambda c: F.floor(c * SCALE) + OFFSET).alias("x")), "whole-vectors")
    usual = x.groupBy(F.size("x").alias("d")).count().agg(F.max_by("d", F.struct("count", "d"))).first()[0]
    return x.where(F.size("x") == F.lit(usual))


def _merged(parts: DataFrame, merge: Callable[[pd.DataFrame], dict]) -> dict:
    """The one result of all tasks' `parts` (part, ...), merged in groups of at most `FAN_IN`."""
    parts = written(parts, "partial-results")
    last = parts.agg(F.max("part")).first()[0]

    def merge_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"part": key[0], **merge(group)}])

    while last:
        parts = parts.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part").applyInPandas(merge_group, parts.schema)
        last //= FAN_IN
    return parts.first().asDict()


def _merge_spectra(group: pd.DataFrame) -> dict:
    d = len(group["mean"].iloc[0])
    one = merge_spectra(Spectra(group["n"].to_numpy(dtype=np.float64), np.stack(group["mean"]), np.stack(group["eigenvalues"]),
                                np.stack(group["eigenvectors"]).reshape(-1, d, d)))
    return {"n": group["n"].sum(), "sums": np.stack(group["sums"]).sum(axis=0), **_spectrum_row(one)}


def _spectrum_row(one: Spectra) -> dict:
    return {"mean": one.mean[0], "eigenvalues": one.values[0], "eigenvectors": one.vectors[0].reshape(-1)}


def _merge_moments(group: pd.DataFrame) -> dict:
    n, means = group["n"].to_numpy(), np.stack(group["mean"])
    mean = n @ means / n.sum()
    away = means - mean
    return {"n": n.sum(), "mean": mean, "scatter": np.stack(group["scatter"]).sum(axis=0) + ((away * n[:, None]).T @ away).reshape(-1)}


def covariance(x: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of `project` applied to the vectors of `x`, every part centred before it is multiplied."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for batch in batches:
            if len(batch):
                y = project(np.stack(batch["x"]))
                mean = y.mean(axis=0)
                parts.append({"n": len(y), "mean": mean, "scatter": ((y - mean).T @ (y - mean)).reshape(-1)})
                parts = [_merge_moments(pd.DataFrame(parts))]
        if parts:
            yield pd.DataFrame([{"part": TaskContext.get().partitionId(), **parts[0]}])

    whole = _merged(x.select("x").mapInPandas(moments, "part long, n long, mean array<double>, scatter array<double>"), _merge_moments)
    return np.reshape(whole["scatter"], (len(whole["mean"]), -1)) / whole["n"]


def fit_whitening(x: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of all vectors of `x`, which has at least one, to their leading `components`."""

    def spectrum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, spectra = 0, None, None
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["x"])
                if spectra is None:
                    spectra, sums = Spectra.empty(STREAMS, rows.shape[1]), np.zeros(rows.shape[1], dtype=np.int64)
                n, sums = n + len(rows), sums + rows.sum(axis=0)
                add_rows(spectra, rows.astype(np.float64))
        if n:
            yield pd.DataFrame([{"part": TaskContext.get().partitionId(), "n": n, "sums": sums, **_spectrum_row(merge_spectra(spectra))}])

    schema = "part long, n long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"
    whole = _merged(x.select("x").mapInPandas(spectrum, schema), _merge_spectra)
    n, sums = whole["n"], np.array(whole["sums"])
    found = np.reshape(whole["eigenvectors"], (sums.size, -1))
    variances, turned = np.linalg.eigh(covariance(x, lambda rows: (rows - sums / n) @ found))
    leading = slice(None, -min(components, sums.size) - 1, -1)
    return Whitening(n, sums, (found @ turned)[:, leading], np.maximum(variances[leading], 0.0), float(variances.sum()))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector of `embeddings` (vec_id, embedding) and leading component.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted),
    deviation (squared length of n * x - sums, exact, null beyond a long),
    whitened, explained (share of all variance) and identity_error (the largest
    entry by which the covariance of `whitened` differs from the identity).
    `whitened` is null in directions in which the vectors do not differ.
    Repeated rows each count and are each returned; a table without usable
    vectors gives no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    x = whole_vectors(embeddings)
    if x.isEmpty():
        return embeddings.sparkSession.createDataFrame([], schema)
    fit = fit_whitening(x, components)
    varied = fit.variances > NO_VARIANCE * fit.total
    explained = fit.variances / fit.total if fit.total > 0 else np.full(varied.size, np.nan)
    error = np.nan
    if varied.any():
        error = float(np.abs(covariance(x, lambda rows: fit.apply(rows)[:, varied]) - np.eye(varied.sum())).max())

    def components_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["x"])
                away, k = fit.n * rows - fit.sums, varied.size
                deviation = pd.Series((away * away).sum(axis=1), dtype="Int64")
                deviation[(away.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63] = pd.NA
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].repeat(k).array, "component": np.tile(np.arange(1, k + 1), len(rows)), "n": fit.n,
                    "deviation": deviation.repeat(k).array, "whitened": fit.apply(rows).reshape(-1), "explained": np.tile(explained, len(rows)),
                    "identity_error": error})

    return x.select("vec_id", "x").mapInPandas(components_of, schema)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
