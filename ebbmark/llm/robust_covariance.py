"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

Runs the concentration steps of Rousseeuw and Van Driessen (1999), initialized at the coordinate-wise median and with
ridge regularization of the scatter matrix, as in Boudt et al. (2020). Each step bins *all* points by Mahalanobis
distance and pre-aggregates their moments before the shuffle. This reduces a group of any size to a few hundred
narrow bins, and the lowest-distance bins give the next estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, log2, median, rint

from ebbmark.llm.batches import apply_arrow_udf
from ebbmark.llm.frames import materialize

_BINS_PER_DOUBLING = 16
_ESTIMATE_SCHEMA = "size long, mean array<double>, scatter array<double>, whitener array<double>, log_det double"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return (
        dof
        * NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5).inv_cdf(probability)
        ** 3
    )


def _chi_square_probability(value: float, dof: int) -> float:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5).cdf(
        (value / dof) ** (1 / 3)
    )


def squared_distance(dimensions: int) -> Column:
    """Compute the squared Mahalanobis distance between the ``point`` and ``mean`` columns using ``whitener``."""
    components = (
        " + ".join(
            f"whitener[{i * dimensions + j}] * (point[{j}] - mean[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({component}, 2)" for component in components))


def whitening_matrix(scatter: Column, dimensions: int) -> Column:
    """Compute the inverse Cholesky factor of a scatter matrix. Input and output are flat, row-major arrays."""

    def invert_cholesky(matrices: pa.Array) -> list[np.ndarray]:
        stacked = matrices.flatten().to_numpy().reshape(-1, dimensions, dimensions)
        return list(
            np.linalg.inv(np.linalg.cholesky(stacked)).reshape(len(stacked), -1)
        )

    return apply_arrow_udf(invert_cholesky, "array<double>", scatter)


def fit_robust_covariance(
    points: DataFrame,
    std_floors: Sequence[float],
    coverage: float,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``size``, ``mean``, ``scatter``, ``whitener`` and ``log_det`` of the ``point`` arrays per string ``group``.

    Each estimate uses the most concentrated ``coverage`` fraction of its group. ``std_floors`` are per-dimension
    standard deviations that keep the scatter matrix invertible for constant features or tiny groups. A group
    converges when a step lowers its log-determinant by less than ``tolerance``; the floors bound it from below.
    """
    dimensions = len(std_floors)
    # Round to limit the number of distinct values that the exact median has to count.
    medians = [
        median(rint(col("point")[i] * (8 / floor))) * (floor / 8)
        for i, floor in enumerate(std_floors)
    ]
    active_df = points.groupBy("group").agg(
        array(*medians).alias("mean"),
        lit(np.diag(1 / np.array(std_floors)).ravel().tolist()).alias("whitener"),
        lit(float("inf")).alias("log_det"),
    )
    active_df = materialize(active_df)
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        estimates = materialize(
            _run_concentration_step(
                points.join(active_df, "group"), dimensions, std_floors, coverage
            )
        )
        converged_dfs.append(estimates.where(col("gain") < tolerance))
        active_df = estimates.where(col("gain") >= tolerance).select(*active_df.columns)
    return reduce(DataFrame.unionByName, converged_dfs).drop("gain")


def _run_concentration_step(
    points: DataFrame, dimensions: int, std_floors: Sequence[float], coverage: float
) -> DataFrame:
    """Refit each group on the points nearest its previous estimate. ``gain`` is the decrease in log-determinant."""
    tril_idx = np.tril_indices(dimensions)
    terms = [f"point[{i}]" for i in range(dimensions)] + [
        f"point[{i}] * point[{j}]" for i, j in zip(*tril_idx)
    ]
    distance_bin = F.floor(
        log2(squared_distance(dimensions) + 1e-6) * _BINS_PER_DOUBLING
    )
    binned_df = points.groupBy("group", distance_bin.alias("shell")).agg(
        count("*").alias("size"),
        F.max("log_det").alias("log_det"),
        expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias("sums"),
    )
    # Correct for a truncated normal distribution having lower variance than the full distribution.
    consistency_factor = coverage / _chi_square_probability(
        chi_square_quantile(coverage, dimensions), dimensions + 2
    )

    def fit_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("shell")
        sizes = bins["size"].to_numpy()
        support_size = np.ceil(coverage * sizes.sum())
        weights = np.clip((support_size - (np.cumsum(sizes) - sizes)) / sizes, 0, 1)
        moments = weights @ np.stack(bins["sums"].to_numpy()) / support_size
        mean = moments[:dimensions]
        second_moments = np.zeros((dimensions, dimensions))
        second_moments[tril_idx] = second_moments.T[tril_idx] = moments[dimensions:]
        scatter = consistency_factor * (
            second_moments - np.outer(mean, mean)
        ) + np.diag(np.square(std_floors))
        log_det = np.linalg.slogdet(scatter)[1]
        row = {
            "group": bins["group"][0].as_py(),
            "gain": bins["log_det"][0].as_py() - log_det,
            "size": sizes.sum(),
            "mean": mean,
            "scatter": scatter.ravel(),
            "whitener": np.linalg.inv(np.linalg.cholesky(scatter)).ravel(),
            "log_det": log_det,
        }
        return pa.Table.from_pylist([row])

    return binned_df.groupBy("group").applyInArrow(
        fit_group, f"group string, gain double, {_ESTIMATE_SCHEMA}"
    )
