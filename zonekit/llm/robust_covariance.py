"""Minimum-covariance-determinant (MCD) estimates per group, for groups of any size.

The search follows Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator" (1999). Each group is hash-partitioned into small blocks, and multiple
initial subsets are tried in each. The best support (about half the points) from each block is
pooled, then refined by concentration steps over the whole group until the determinant converges.
A final reweighting step refits on all inliers.

A concentration step needs the half of a group nearest to its current estimate. Spark aggregates
the points' moments into narrow distance bands, and the nearest bands form that half. The per-group
task therefore receives only band aggregates, never individual points.

As in Boudt et al., "The Minimum Regularized Covariance Determinant Estimator" (2020), a floor is
added to each variance. This keeps the covariance invertible when a feature is mostly constant.
"""

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_spread
from zonekit.storage import materialize

BLOCK_POINTS = 2_048

_RANDOM_STARTS = 12
_BINS_PER_DOUBLING = 32
_MIN_DISTANCE = 2.0**-20
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHT_QUANTILE = 0.975
_ESTIMATE_SCHEMA = (
    "group string, center array<double>, whitening array<double>, log_determinant double, "
    "gain double"
)


class _Estimate(NamedTuple):
    center: np.ndarray
    whitening: np.ndarray
    log_determinant: float


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    half_value = value / 2
    shape = 0.5 if dof % 2 else 1.0
    probability = (
        math.erf(math.sqrt(half_value)) if dof % 2 else -math.expm1(-half_value)
    )
    while shape < dof / 2:
        probability -= half_value**shape * math.exp(-half_value) / math.gamma(shape + 1)
        shape += 1
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10.0 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def fit_groups(
    points: DataFrame, min_stddevs: Sequence[float], block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Fit a ``center`` and ``whitening`` matrix to the ``vector`` values of each ``group``.

    ``min_stddevs`` gives the minimum standard deviation of each feature. Points are deduplicated
    first, so that heavily duplicated ones can't dominate the estimate.
    """
    ridge = np.diag(np.square(min_stddevs))
    points = points.select("group", "vector").distinct()
    with_counts = join_spread(
        points, points.groupBy("group").count(), ["group"], ["vector"]
    )
    block = F.pmod(F.hash("vector"), F.ceil(F.col("count") / block_points))
    points = materialize(with_counts.select("group", "vector", block.alias("block")))

    def split_block(table: pa.Table) -> pa.Table:
        vectors = np.unique(np.stack(table["vector"].to_numpy()), axis=0)
        support_moments = compute_mcd_moments(vectors, ridge)
        moments = [support_moments, _compute_moments(vectors) - support_moments]
        return pa.table(
            {"group": table["group"].take([0, 0]), "band": [0, 1], "moments": moments}
        )

    block_moments = points.groupBy("group", "block").applyInArrow(
        split_block, "group string, band long, moments array<double>"
    )
    pooled = block_moments.withColumn("log_determinant", F.lit(math.inf))
    estimates = _estimate_groups(pooled, ridge, _concentration_weights)
    while not estimates.filter(F.col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
        estimates = _estimate_groups(
            _bin_by_distance(points, estimates, len(min_stddevs)),
            ridge,
            _concentration_weights,
        )
    reweighted = _estimate_groups(
        _bin_by_distance(points, estimates, len(min_stddevs)), ridge, _inlier_weights
    )
    return reweighted.select("group", "center", "whitening")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from its joined group estimate."""
    return F.expr(
        " + ".join(f"pow({value}, 2)" for value in _whitening_expressions(dimensions))
    )


def reduced_variance_squared_distance(
    dimensions: int, first_reduction: Column, second_reduction: Column
) -> Column:
    """Return the squared distance after reducing the last two variances by the given amounts.

    Each reduction must be less than its variance floor. The whitening matrix is triangular, so only
    the last two whitened values lose their unit covariance and need to be whitened again.
    """
    *others, first, second = map(F.expr, _whitening_expressions(dimensions))
    end = dimensions**2
    upper, cross, lower = (
        F.col("whitening")[end - offset] for offset in (dimensions + 2, 2, 1)
    )
    first_variance = 1 - upper**2 * first_reduction
    slope = -upper * cross * first_reduction / first_variance
    second_variance = (
        1 - cross**2 * first_reduction / first_variance - lower**2 * second_reduction
    )
    last_two_terms = (
        first**2 / first_variance + (second - slope * first) ** 2 / second_variance
    )
    return sum((value**2 for value in others), last_two_terms)


def _whitening_expressions(dimensions: int) -> list[str]:
    diffs = [f"(vector[{axis}] - center[{axis}])" for axis in range(dimensions)]
    return [
        " + ".join(
            f"whitening[{row * dimensions + col}] * {diffs[col]}"
            for col in range(row + 1)
        )
        for row in range(dimensions)
    ]


def _bin_by_distance(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    distance = F.greatest(squared_distance(dimensions), F.lit(_MIN_DISTANCE))
    factors = ["1d", *(f"vector[{axis}]" for axis in range(dimensions))]
    products = (
        f"{left} * {right}" for left, right in combinations_with_replacement(factors, 2)
    )
    return join_spread(points, estimates, ["group"], ["block"]).select(
        "group",
        "log_determinant",
        F.ceil(F.log2(distance) * _BINS_PER_DOUBLING).alias("band"),
        F.expr(f"array({', '.join(products)})").alias("moments"),
    )


def _estimate_groups(
    binned: DataFrame, ridge: np.ndarray, weight_fn: Callable
) -> DataFrame:
    """Sum the moments per band, then fit each group from its bands, weighted by ``weight_fn``."""
    dimensions = len(ridge)
    sums = (f"sum(moments[{i}])" for i in range(math.comb(dimensions + 2, 2)))
    bands = binned.groupBy("group", "band").agg(
        F.expr(f"array({', '.join(sums)})").alias("moments"),
        F.max("log_determinant").alias("before"),
    )

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        moments = np.stack(table["moments"].to_numpy())
        weights, support_fraction = weight_fn(
            table["band"].to_numpy(), moments[:, 0], dimensions
        )
        estimate = _estimate_from_moments(weights @ moments, support_fraction, ridge)
        columns = {
            "group": table["group"][:1],
            "center": [estimate.center],
            "whitening": [estimate.whitening.ravel()],
            "log_determinant": [estimate.log_determinant],
            "gain": [table["before"][0].as_py() - estimate.log_determinant],
        }
        return pa.table(columns)

    return materialize(bands.groupBy("group").applyInArrow(fit_group, _ESTIMATE_SCHEMA))


def _support_size(num_points: float, dimensions: int) -> int:
    """Return the support size that maximizes the breakdown point, capped at ``num_points``."""
    return int(min(num_points, (num_points + dimensions + 1) // 2))


def _concentration_weights(
    _: np.ndarray, counts: np.ndarray, dimensions: int
) -> tuple[np.ndarray, float]:
    support_size = _support_size(counts.sum(), dimensions)
    support_counts = np.clip(support_size - (counts.cumsum() - counts), 0, counts)
    return support_counts / np.maximum(counts, 1), support_size / counts.sum()


def _inlier_weights(
    bands: np.ndarray, _: np.ndarray, dimensions: int
) -> tuple[np.ndarray, float]:
    max_band = (
        math.log2(chi_square_quantile(_REWEIGHT_QUANTILE, dimensions))
        * _BINS_PER_DOUBLING
    )
    return 1.0 * (bands <= max(max_band, bands[0])), _REWEIGHT_QUANTILE


def _compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the count, sums and sums of cross-products of the vectors."""
    augmented = np.hstack([np.ones((len(vectors), 1)), vectors])
    return (augmented.T @ augmented)[np.triu_indices(augmented.shape[1])]


def _estimate_from_moments(
    moments: np.ndarray, fraction: float, ridge: np.ndarray
) -> _Estimate:
    """Fit an estimate to the innermost ``fraction`` of points, with a consistency correction."""
    dimensions = len(ridge)
    means = np.zeros((dimensions + 1, dimensions + 1))
    means[np.triu_indices(dimensions + 1)] = moments / moments[0]
    means += np.triu(means, 1).T
    center = means[0, 1:]
    correction = fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )
    cholesky = np.linalg.cholesky(
        correction * (means[1:, 1:] - np.outer(center, center)) + ridge
    )
    return _Estimate(
        center, np.linalg.inv(cholesky), 2 * np.log(cholesky.diagonal()).sum()
    )


def compute_mcd_moments(vectors: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Return the moments of a block's lowest-determinant support found from any initial subset."""
    num_points, dimensions = vectors.shape
    support_size = _support_size(num_points, dimensions)
    rng = np.random.default_rng(0)
    distances_to_median = np.square(vectors - np.median(vectors, axis=0)) @ (
        1 / ridge.diagonal()
    )
    random_starts = [
        rng.permutation(num_points)[: dimensions + 1] for _ in range(_RANDOM_STARTS)
    ]
    results = {}
    for start in [np.argsort(distances_to_median)[:support_size], *random_starts]:
        estimate = _estimate_from_moments(
            _compute_moments(vectors[start]), support_size / num_points, ridge
        )
        while True:
            distances = np.square(
                (vectors - estimate.center) @ estimate.whitening.T
            ).sum(axis=1)
            subset = np.sort(
                np.argpartition(distances, support_size - 1)[:support_size]
            )
            if subset.tobytes() in results:
                break
            moments = _compute_moments(vectors[subset])
            estimate = _estimate_from_moments(moments, support_size / num_points, ridge)
            results[subset.tobytes()] = estimate.log_determinant, moments
    return min(results.values(), key=lambda result: result[0])[1]
