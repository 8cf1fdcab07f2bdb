"""Damped Newton minimisation over a few parameters, vectorised across series."""

from collections.abc import Callable
from itertools import combinations

import numpy as np

# Takes points with axes (parameter, candidate, series) and series indices; returns losses by (candidate, series).
Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]

FINITE_DIFFERENCE_STEP = 1e-3
STEP_LIMITS = np.array([0.01, 0.06, 0.3, 1.0])


def select_best_candidates(
    loss: Loss, candidates: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the ``count`` candidates with the lowest loss for each series."""
    losses = _finite_loss(loss, candidates, np.arange(candidates.shape[2]))
    return np.take_along_axis(
        candidates, np.argsort(losses, axis=0, kind="stable")[None, :count], axis=1
    )


def minimise(loss: Loss, initial_points: np.ndarray, tolerance: float) -> np.ndarray:
    """Minimise the loss from every initial point and return the best solution for each series.

    Each run stops once a step improves the loss by no more than ``tolerance``.
    """
    n_params, n_starts, n_series = initial_points.shape
    points = initial_points.reshape(n_params, -1).copy()
    series_idx = np.tile(np.arange(n_series), n_starts)
    axes = np.eye(n_params)
    pairs = list(combinations(range(n_params), 2))
    diagonals = [sign * (axes[i] + axes[j]) for i, j in pairs for sign in (1, -1)]
    stencil = FINITE_DIFFERENCE_STEP * np.column_stack(
        [np.zeros(n_params), *axes, *-axes, *diagonals]
    )
    min_loss = np.empty(len(series_idx))
    active = np.arange(len(series_idx))
    while len(active):
        losses = _finite_loss(
            loss, points[:, None, active] + stencil[:, :, None], series_idx[active]
        )
        forward_diff, backward_diff, diagonal_diff = np.split(
            losses[1:] - losses[0], [n_params, 2 * n_params]
        )
        hessian = (forward_diff + backward_diff).T[:, :, None] * axes
        for (i, j), second_diff in zip(pairs, diagonal_diff[::2] + diagonal_diff[1::2]):
            hessian[:, i, j] = hessian[:, j, i] = (
                second_diff - hessian[:, i, i] - hessian[:, j, j]
            ) / 2
        curvature, directions = np.linalg.eigh(hessian)
        gradient = np.einsum(
            "spd,ps->sd", directions, (forward_diff - backward_diff) / 2
        )
        full_step = (
            -FINITE_DIFFERENCE_STEP * gradient / np.maximum(np.abs(curvature), 1e-18)
        )
        limits = STEP_LIMITS[:, None, None]
        trials = points[:, None, active] + np.einsum(
            "spd,ksd->pks", directions, np.clip(full_step, -limits, limits)
        )
        trial_loss = _finite_loss(loss, trials, series_idx[active])
        gain = losses[0] - trial_loss.min(axis=0)
        best = trials[:, trial_loss.argmin(axis=0), np.arange(len(active))]
        points[:, active] = np.where(gain > 0, best, points[:, active])
        min_loss[active] = np.minimum(losses[0], trial_loss.min(axis=0))
        active = active[gain > tolerance]
    best_start = min_loss.reshape(n_starts, n_series).argmin(axis=0)
    return points.reshape(initial_points.shape)[:, best_start, np.arange(n_series)]


def build_candidate_grid(n_series: int, *axes) -> np.ndarray:
    """Return the Cartesian product of ``axes`` as the candidates for each series."""
    grid = np.array(np.meshgrid(*axes, indexing="ij")).reshape(len(axes), -1, 1)
    return np.repeat(grid, n_series, axis=2)


def _finite_loss(loss: Loss, points: np.ndarray, series_idx: np.ndarray) -> np.ndarray:
    """Evaluate the loss, substituting a large penalty where unstable parameters make a recursion overflow."""
    with np.errstate(all="ignore"):
        return np.nan_to_num(loss(points, series_idx), nan=1e12, posinf=1e12)
