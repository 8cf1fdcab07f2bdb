"""Autocorrelation and partial autocorrelation."""

import numpy as np

from viewcast.kernels.padding import Series, get_lengths

# Variation in log differences below this threshold is treated as rounding error.
ROUNDING_TOLERANCE = 1e-13
SINGULARITY_TOLERANCE = 1e-10


def autocorrelations(series: Series, max_lag: int) -> np.ndarray:
    """Return S(k)/S(0) for k up to ``max_lag``, where S(k) is the sum of products of centred values at lag k."""
    acf = np.full((len(series), max_lag + 1), np.nan)
    for row, values in zip(acf, series):
        z = values - values.mean()
        if np.abs(z).max() > ROUNDING_TOLERANCE:
            sums = np.correlate(np.append(z, np.zeros(max_lag)), z)
            row[:] = sums / sums[0]
    return acf


def correlogram(series: Series, max_lag: int) -> dict[str, np.ndarray]:
    """Return ``acf`` and ``pacf``. The PACF solves the Yule-Walker equations on the autocovariances S(k)/(n - k)."""
    acf = autocorrelations(series, max_lag)
    n = get_lengths(series)[:, None]
    return {
        "acf": acf,
        "pacf": partial_autocorrelations(acf * n / (n - np.arange(max_lag + 1))),
    }


def partial_autocorrelations(rho: np.ndarray) -> np.ndarray:
    """Compute each row's PACF with the Durbin-Levinson recursion. Orders without a unique solution are NaN."""
    pacf = rho.copy()
    ar_coefs = np.zeros((len(rho), 0))
    variance = rho[:, 0].copy()
    is_singular = np.zeros(len(rho), bool)
    for k in range(1, rho.shape[1]):
        is_singular |= np.abs(variance) < np.sqrt(SINGULARITY_TOLERANCE)
        explained = (ar_coefs * rho[:, k - 1 : 0 : -1]).sum(axis=1)
        pacf[:, k] = np.divide(
            rho[:, k] - explained, variance, out=np.zeros(len(rho)), where=~is_singular
        )
        ar_coefs = np.column_stack(
            [ar_coefs - pacf[:, k, None] * ar_coefs[:, ::-1], pacf[:, k]]
        )
        variance *= 1 - pacf[:, k] ** 2
    # The recursion stops at a singular order, but later orders may still have a solution, so solve them directly.
    for row in np.flatnonzero(is_singular):
        for k in range(1, rho.shape[1]):
            toeplitz = rho[row, np.abs(np.subtract.outer(range(k), range(k)))]
            solution, _, rank, _ = np.linalg.lstsq(
                toeplitz, rho[row, 1 : k + 1], rcond=SINGULARITY_TOLERANCE
            )
            pacf[row, k] = solution[-1] if rank == k else np.nan
    return pacf
