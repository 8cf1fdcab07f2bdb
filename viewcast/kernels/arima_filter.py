"""ARIMA(1,1,1) with drift at given parameters: predictions, likelihood and standard errors."""

from itertools import product

import numpy as np

from viewcast.kernels.padding import Series, get_lengths, pad_to_matrix

# Keeps the likelihood finite when the model fits a series perfectly.
MIN_SQUARED_ERROR = 1e-30


def predict_one_step(
    differences: Series, mu, phi, theta, initial_prediction=None, initial_variance=None
):
    """Compute one-step-ahead predictions for every difference and the next one, using the innovations recursion.

    Returns two time-by-series matrices: the predictions and their variances in units of sigma2. To resume from
    an earlier call, pass its last entries as ``initial_prediction`` and ``initial_variance``.
    """
    centred = pad_to_matrix(differences) - mu
    predicted, variance = np.empty((2, len(centred) + 1, len(differences)))
    predicted[0] = 0 if initial_prediction is None else initial_prediction - mu
    variance[0] = (
        1 + (phi + theta) ** 2 / (1 - phi**2)
        if initial_variance is None
        else initial_variance
    )
    for t, z in enumerate(centred):
        gain = theta / variance[t]
        predicted[t + 1] = phi * z + gain * (z - predicted[t])
        variance[t + 1] = 1 + theta * (theta - gain)
    return predicted + mu, variance


def evaluate(differences: Series, mu, phi, theta) -> dict[str, np.ndarray]:
    """Return goodness-of-fit statistics, fitted values and the forecast state for the given parameters."""
    n = get_lengths(differences)
    series_idx = np.arange(len(differences))
    predicted, variance = predict_one_step(differences, mu, phi, theta)
    squared_errors = (pad_to_matrix(differences) - predicted[:-1]) ** 2
    rss, weighted_rss, log_determinant = (
        terms.cumsum(axis=0)[n - 1, series_idx]
        for terms in (squared_errors, squared_errors / variance[:-1], np.log(variance))
    )
    return {
        "sigma2": weighted_rss / n,
        "loglik": gaussian_loglik(n, weighted_rss, log_determinant),
        "rss": rss,
        "fitted": [values[:size] for values, size in zip(predicted.T, n)],
        "next_step": predicted[n, series_idx],
        "next_variance": variance[n, series_idx],
    }


def standard_errors(
    differences: np.ndarray, mu: float, phi: float, theta: float
) -> np.ndarray:
    """Compute standard errors from the inverse Hessian of the negative log-likelihood; NaN unless positive definite."""
    if np.ptp(differences) == 0:
        return np.full(3, np.nan)
    # Use central differences, with steps that are well below the standard errors and keep phi inside (-1, 1).
    steps = np.array(
        [
            1e-2 * np.std(differences) / len(differences),
            1e-3 * min(1 - abs(phi), 0.1),
            3e-5,
        ]
    )
    signs = np.array([1, -1])
    step_vectors = np.diag(steps)
    offsets = [
        a * step_i + b * step_j
        for step_i, step_j, a, b in product(step_vectors, step_vectors, signs, signs)
    ]
    points = np.add((mu, phi, theta), offsets)
    loglik = evaluate([differences] * len(points), *points.T)["loglik"].reshape(
        3, 3, 2, 2
    )
    hessian = -(loglik @ signs @ signs) / 4
    if np.linalg.eigvalsh(hessian)[0] <= 0:
        return np.full(3, np.nan)
    return steps * np.sqrt(np.diag(np.linalg.inv(hessian)))


def gaussian_loglik(n, sum_squares, log_determinant):
    """Return the log-likelihood of ``n`` points at the maximum-likelihood innovation variance, ``sum_squares / n``."""
    return -0.5 * (
        n * (np.log(np.maximum(sum_squares, MIN_SQUARED_ERROR) * (2 * np.pi / n)) + 1)
        + log_determinant
    )
