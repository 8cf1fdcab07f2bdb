"""Brute-force reference implementations of the statistics, sharing no code with the library."""

import math
from itertools import product

import numpy as np


def arma_covariance(n: int, ar, ma) -> np.ndarray:
    """Compute the n-by-n covariance of an ARMA process with unit innovation variance from its state-space form."""
    transition = np.eye(3, k=1)
    shock = np.array([1, *ma, 0, 0][:3], dtype=float)
    transition[: len(ar), 0] = ar
    state_cov = np.linalg.solve(
        np.eye(9) - np.kron(transition, transition), np.outer(shock, shock).ravel()
    ).reshape(3, 3)
    autocovariances = []
    for _ in range(n):
        autocovariances.append(state_cov[0, 0])
        state_cov = transition @ state_cov
    return toeplitz(np.array(autocovariances))


def toeplitz(first_row: np.ndarray) -> np.ndarray:
    positions = np.arange(len(first_row))
    return first_row[np.abs(positions[:, None] - positions)]


def dense_loglik(diffs, mu, ar, ma) -> tuple[float, float]:
    """Return the multivariate normal log-likelihood at the MLE of the innovation variance, and that estimate."""
    covariance = arma_covariance(len(diffs), ar, ma)
    n = len(diffs)
    sigma2 = (diffs - mu) @ np.linalg.solve(covariance, diffs - mu) / n
    return (
        -(n * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(covariance)[1]) / 2,
        sigma2,
    )


def predict_differences(diffs, mu, phi, theta) -> np.ndarray:
    """Return one-step-ahead predictions for every observed difference and for the next one."""
    z = np.append(diffs - mu, 0)
    factor = np.linalg.cholesky(arma_covariance(len(z), [phi], [theta]))
    return mu + z - factor.diagonal() * np.linalg.solve(factor, z)


def forecast_levels(x, mu, phi, theta, horizon: int) -> np.ndarray:
    n = len(x) - 1
    covariance = arma_covariance(n + horizon, [phi], [theta])
    return x[-1] + np.cumsum(
        mu + covariance[n:, :n] @ np.linalg.solve(covariance[:n, :n], np.diff(x) - mu)
    )


def grid_search(loss, n_parameters: int, grid_size: int) -> tuple[float, np.ndarray]:
    """Minimize ``loss`` over the unit cube with a grid search, repeatedly refining around the best points."""
    points = np.array(
        list(product(np.linspace(0, 1, grid_size), repeat=n_parameters))
    ).T
    with np.errstate(all="ignore"):
        centres = points[:, np.argsort(loss(*points))[:8]]
        offsets = np.array(list(product([-1, 0, 1], repeat=n_parameters))).T[:, None]
        for step in 0.6 ** np.arange(9) / grid_size:
            points = np.clip(centres[:, :, None] + step * offsets, 0, 1)
            losses = np.nan_to_num(loss(*points), nan=np.inf)
            centres = points[:, range(8), losses.argmin(axis=1)]
    return losses.min(), centres[:, losses.min(axis=1).argmin()]


def coefficient(unit):
    return -0.99999 * np.cos(np.pi * unit)


def fit_arima(diffs, p: int = 1, q: int = 1) -> tuple[float, float]:
    """Fit an ARMA(p,q) with a mean and return its maximum log-likelihood and one-step-ahead forecast."""

    def run_kalman_filter(ar_unit, ma_unit):
        phi = p * coefficient(ar_unit)
        theta = q * coefficient(ma_unit)
        variance = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
        data_pred = ones_pred = s_dd = s_d1 = s_11 = log_determinant = 0
        for value in diffs:
            error = value - data_pred
            unit_error = 1 - ones_pred
            gain = theta / variance
            s_dd = s_dd + error**2 / variance
            s_d1 = s_d1 + error * unit_error / variance
            s_11 = s_11 + unit_error**2 / variance
            log_determinant = log_determinant + np.log(variance)
            data_pred = phi * value + gain * error
            ones_pred = phi + gain * unit_error
            variance = 1 + theta * (theta - gain)
        loss = (
            len(diffs) * (np.log(2 * np.pi * (s_dd - s_d1**2 / s_11) / len(diffs)) + 1)
            + log_determinant
        ) / 2
        return loss, data_pred + s_d1 / s_11 * (1 - ones_pred)

    min_loss, best_params = grid_search(
        lambda *params: run_kalman_filter(*params)[0], 2, 41
    )
    return -min_loss, run_kalman_filter(*best_params)[1]


def dickey_fuller(x) -> tuple[int, int, float] | None:
    """Return the ADF lag order, sample size and statistic, or None if a regression is singular or fits perfectly."""
    diffs = np.diff(x)
    max_lags = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)

    def fit_ols(lags, start):
        design = np.array(
            [
                [1, x[t], *(diffs[t - j] for j in range(1, lags + 1))]
                for t in range(start, len(diffs))
            ],
            dtype=float,
        )
        design /= np.abs(design).max(axis=0).clip(min=1e-9)
        coefs, _, rank, _ = np.linalg.lstsq(design, diffs[start:], rcond=1e-11)
        sse = np.sum((diffs[start:] - design @ coefs) ** 2)
        if rank < lags + 2 or sse <= 1e-20 * np.sum(diffs[start:] ** 2):
            return None
        std_error = math.sqrt(
            sse / (len(design) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return (
            len(design) * math.log(sse / len(design)) + 2 * (lags + 2),
            coefs[1] / std_error,
        )

    candidates = [fit_ols(lags, max_lags) for lags in range(max_lags + 1)]
    if None in candidates:
        return None
    lags = int(np.argmin([aic for aic, _ in candidates]))
    return lags, len(diffs) - lags, fit_ols(lags, lags)[1]


def correlogram(values, max_lag: int = 30) -> tuple[np.ndarray, list[float]]:
    z, n = values - np.mean(values), len(values)
    sums = np.array(
        [sum(z[t] * z[t - k] for t in range(k, n)) for k in range(max_lag + 1)]
    )
    adjusted_acov = sums / (n - np.arange(max_lag + 1))
    pacf = [
        np.linalg.solve(toeplitz(adjusted_acov[:k]), adjusted_acov[1 : k + 1])[-1]
        for k in range(1, max_lag + 1)
    ]
    return sums / sums[0], [1.0, *pacf]


def seasonal_arima(x, phi, theta, theta_7):
    """Return the sum of squared residuals and a seven-step forecast."""
    x, diffs, residuals = list(x), [0], [0] * 8
    for t in range(8, len(x) + 7):
        predicted = (
            phi * diffs[-1]
            + theta * residuals[-1]
            + theta_7 * residuals[-7]
            + theta * theta_7 * residuals[-8]
        )
        if t == len(x):
            x.append(predicted + x[t - 1] + x[t - 7] - x[t - 8])
        diffs.append(x[t] - x[t - 1] - x[t - 7] + x[t - 8])
        residuals.append(diffs[-1] - predicted)
    return sum(error**2 for error in residuals), x[-7:]


def holt_winters(x, alpha, beta, gamma):
    """Return the sum of squared errors and a seven-step forecast."""
    level, slope, sse = np.mean(x[:7]), 0, 0
    seasonal = list(x[:7] - level)
    for t in range(7, len(x)):
        error = x[t] - (level + slope + seasonal[t % 7])
        level, slope, sse = (
            level + slope + alpha * error,
            slope + beta * error,
            sse + error**2,
        )
        seasonal[t % 7] = seasonal[t % 7] + gamma * error
    return sse, [
        level + h * slope + seasonal[(len(x) + h - 1) % 7] for h in range(1, 8)
    ]


def detect_level_shifts(x, start: int = 0, depth: int = 1) -> list[tuple]:
    costs = {
        split: split * np.var(x[:split]) + (len(x) - split) * np.var(x[split:])
        for split in range(22, len(x) - 21)
    }
    if not costs:
        return []
    min_cost = min(costs.values())
    split = next(split for split, cost in costs.items() if cost < min_cost + 1e-10)
    mean_before = x[:split].mean()
    mean_after = x[split:].mean()
    if abs(mean_before - mean_after) < 0.7:
        return []
    nested = detect_level_shifts(x[:split], start, depth + 1) + detect_level_shifts(
        x[split:], start + split, depth + 1
    )
    return [(start + split, depth, mean_before, mean_after), *nested]


def dickey_fuller_p_value(statistic: float) -> float:
    """Approximate the p-value using MacKinnon's (1994) coefficients for a regression with a constant."""
    if not -18.83 <= statistic <= 2.74:
        return float(statistic > 0)
    coefs = (
        (2.1659, 1.4412, 0.038269)
        if statistic <= -1.61
        else (1.7339, 0.93202, -0.12745, -0.010368)
    )
    return (
        math.erfc(
            -sum(coef * statistic**power for power, coef in enumerate(coefs))
            / math.sqrt(2)
        )
        / 2
    )
