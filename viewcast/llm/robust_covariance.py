"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

A group's estimate is the mean and covariance of the fixed-size subset of its rows with the smallest covariance
determinant. It is found with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the rows closest
to the current estimate and refit on them. Ridge regularization keeps the covariance invertible when a statistic has
near-zero variance (Boudt et al., 2020).
"""

import math
from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.llm.batches import with_kernel_columns
from viewcast.llm.salting import Salting
from viewcast.operators.grouping import aggregate_by
from viewcast.sources.workspace import materialize

ESTIMATE_SCHEMA = "centre array<double>, whitener array<double>"
# Rows are bucketed into shells of width 1/16 in ln(1 + squared distance). Rows in the same shell are treated as
# equidistant; their distances differ by up to about 3%.
SHELLS_PER_LOG_UNIT = 16
NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty (1931) approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def squared_mahalanobis_distance(dimension: int) -> Column:
    """Return the squared Mahalanobis distance of the ``point`` array, given ``centre`` and ``whitener`` columns."""
    whitened = (
        " + ".join(
            f"whitener[{row * (row + 1) // 2 + k}] * (point[{k}] - centre[{k}])"
            for k in range(row + 1)
        )
        for row in range(dimension)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def fit_robust_estimates(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
    tolerance: float = 0.01,
    spread_by: str = "point",
) -> DataFrame:
    """Return ``group``, ``n_rows``, ``centre`` and ``whitener`` for each ``group`` of ``point`` arrays, of any size.

    The whitener is the row-major lower triangle of the inverse Cholesky factor of the covariance. ``support`` is the
    fraction of rows used for an estimate, and ``min_stddevs`` holds the minimum standard deviation of each coordinate.
    Each group is initialised from its medians and quartiles, then iterated until its log-determinant improves by no
    more than ``tolerance``.

    Each iteration is a single pass and does not sort the rows. They are aggregated map-side into distance buckets
    (shells), so a task sees only a few dozen shells per group, regardless of group size. The join to the estimates
    salts large groups with a hash of the ``spread_by`` column to distribute their rows across tasks.
    """
    dimension = len(min_stddevs)
    terms = ["1d", *(f"point[{k}]" for k in range(dimension))]
    moment_exprs = [
        f"sum({terms[row]} * {terms[column]})"
        for row, column in zip(*np.tril_indices(dimension + 1))
    ]
    shell = F.floor(
        SHELLS_PER_LOG_UNIT * F.log1p(squared_mahalanobis_distance(dimension))
    )

    def run_c_step(groups: pa.Array) -> dict:
        estimates = [
            _estimate_from_shells(np.array(shells), np.array(min_stddevs), support)
            for shells in groups.to_pylist()
        ]
        return dict(zip(("centre", "whitener", "log_det"), zip(*estimates)))

    active = materialize(_initial_estimates(points, min_stddevs), "covariance-start")
    salting = Salting.from_sizes(active, "group", "n_rows")
    converged = [active.limit(0)]
    keys = ["group", "n_rows", "previous"]
    while not active.isEmpty():
        bucketed = salting.join(points, active, spread_by).withColumns(
            {"shell": shell, "previous": F.col("log_det")}
        )
        shells = aggregate_by(
            bucketed, [*keys, "shell"], f"array({', '.join(moment_exprs)}) AS sums"
        )
        groups = aggregate_by(
            shells, keys, "sort_array(collect_list((shell, sums))).sums AS shells"
        )
        updated = with_kernel_columns(
            groups, run_c_step, f"{ESTIMATE_SCHEMA}, log_det double", "shells"
        ).drop("shells")
        updated = materialize(updated, "covariance-step")
        has_improved = F.col("log_det") < F.col("previous") - tolerance
        active = updated.filter(has_improved)
        converged.append(updated.filter(~has_improved))
    estimates = reduce(
        DataFrame.union,
        (df.select("group", "n_rows", "centre", "whitener") for df in converged),
    )
    return materialize(estimates, "covariance-estimates")


def shrink_estimates(
    hierarchies: DataFrame, estimates: DataFrame, half_weight_rows: float
) -> DataFrame:
    """Return ``groups``, ``centre``, ``whitener`` and ``weight`` for distinct ``groups`` arrays, ordered root to leaf.

    A group's centre and covariance are a weighted mean of its own and its parent's, which are shrunk recursively. With
    n rows, its own estimate has ``weight`` n^2 / (n^2 + ``half_weight_rows``^2). Squaring prevents a small group of
    outliers from masking itself. The root group has weight 1, and a group without an estimate has weight 0.
    """

    def shrink_batch(chains: pa.Array) -> dict:
        shrunk_estimates = [
            _blend_estimates(chain, half_weight_rows) for chain in chains.to_pylist()
        ]
        return dict(zip(("centre", "whitener", "weight"), zip(*shrunk_estimates)))

    levels = materialize(
        hierarchies.selectExpr("groups", "posexplode(groups) AS (level, group)"),
        "covariance-levels",
    )
    level_estimates = Salting.from_sizes(
        levels.groupBy("group").count(), "group", "count"
    ).join(levels, estimates, "groups")
    chains = aggregate_by(
        level_estimates,
        ["groups"],
        "sort_array(collect_list((level, n_rows, centre, whitener))) AS chain",
    )
    return with_kernel_columns(
        chains, shrink_batch, f"{ESTIMATE_SCHEMA}, weight double", "chain"
    ).selectExpr(
        "groups",
        "centre",
        "whitener",
        "IF(size(chain) = size(groups), weight, 0) AS weight",
    )


def _initial_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Initialise each group's estimate from its medians and interquartile ranges.

    Coordinates are rounded to multiples of half their minimum standard deviation. This lowers their cardinality, so
    exact quartiles need only a small histogram.
    """
    axes = range(len(min_stddevs))
    rounded = (
        F.rint(F.col("point")[k] / (min_stddevs[k] / 2)) * (min_stddevs[k] / 2)
        for k in axes
    )
    quartiles = [
        F.percentile(value, [0.25, 0.5, 0.75]).alias(f"q{k}")
        for k, value in enumerate(rounded)
    ]
    group_stats = points.groupBy("group").agg(F.count("*").alias("n_rows"), *quartiles)
    scales = [
        f"1 / hypot((q{k}[2] - q{k}[0]) / {NORMAL_IQR}, {min_stddevs[k]})" for k in axes
    ]
    return group_stats.selectExpr(
        "group",
        "n_rows",
        f"array({', '.join(f'q{k}[1]' for k in axes)}) AS centre",
        f"array({', '.join(scales[row] if k == row else '0d' for row in axes for k in range(row + 1))}) AS whitener",
        "double('infinity') AS log_det",
    )


def _estimate_from_shells(
    shells: np.ndarray, min_stddevs: np.ndarray, support: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit an estimate on the innermost shells, weighting the shell at the ``support`` cutoff proportionally."""
    dimension, counts = len(min_stddevs), shells[:, 0]
    n_support = support * counts.sum()
    weights = np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1)
    moments = _unpack_lower_triangle(weights @ shells / n_support)
    moments += np.tril(moments, -1).T
    centre = moments[0, 1:]
    scatter = _consistency_factor(support, dimension) * (
        moments[1:, 1:] - np.outer(centre, centre)
    )
    covariance = scatter + np.diag(min_stddevs**2)
    return centre, _whitener(covariance), np.linalg.slogdet(covariance).logabsdet


def _blend_estimates(
    chain: list[dict], half_weight_rows: float
) -> tuple[np.ndarray, np.ndarray, float]:
    centre = covariance = 0
    for estimate in chain:
        weight = (
            1 / (1 + (half_weight_rows / estimate["n_rows"]) ** 2)
            if estimate["level"]
            else 1.0
        )
        cholesky_factor = np.linalg.inv(_unpack_lower_triangle(estimate["whitener"]))
        centre = weight * np.array(estimate["centre"]) + (1 - weight) * centre
        covariance = (
            weight * (cholesky_factor @ cholesky_factor.T) + (1 - weight) * covariance
        )
    return centre, _whitener(covariance), weight


def _whitener(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance))[
        np.tril_indices(len(covariance))
    ]


def _unpack_lower_triangle(entries: Sequence[float]) -> np.ndarray:
    matrix = np.zeros((math.isqrt(2 * len(entries)),) * 2)
    matrix[np.tril_indices(len(matrix))] = entries
    return matrix


def _consistency_factor(support: float, dimension: int) -> float:
    """Return the factor that scales the covariance of a trimmed normal sample to estimate the untrimmed covariance."""
    cutoff = chi_square_quantile(support, dimension)
    return support / _wilson_hilferty_distribution(dimension + 2).cdf(
        math.cbrt(cutoff / (dimension + 2))
    )


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))
