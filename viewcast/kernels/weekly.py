"""Seasonal ARIMA and Holt-Winters models of weekly seasonality, fitted by least squares on one-step-ahead errors."""

import numpy as np

from viewcast.kernels import newton
from viewcast.kernels.padding import Series, pad_to_matrix

DAYS_PER_WEEK = 7
COEFFICIENT_LIMIT = 1 - 1e-6
# The optimiser stops when a step reduces the sum of squared errors by less than this fraction.
TOLERANCE = 2e-4
EPSILON = 1e-30


def seasonal_arima(series: Series, horizon: int) -> dict[str, np.ndarray]:
    """Fit ARIMA(1,1,1)(0,1,1) with a weekly period and forecast each series, assuming future errors are 0."""
    x = pad_to_matrix([values[-DAYS_PER_WEEK - 1 :] for values in series])
    w = pad_to_matrix(
        [
            np.diff(values[DAYS_PER_WEEK:] - values[:-DAYS_PER_WEEK])
            for values in series
        ],
        align_ends=True,
    )
    w = np.pad(w, ((2 * DAYS_PER_WEEK - len(w) % DAYS_PER_WEEK, 0), (0, 0)))

    def filter_and_fit_ar(angles, series_idx):
        """Invert both moving-average filters, then fit the remaining autoregression's phi in closed form."""
        theta, theta_7 = COEFFICIENT_LIMIT * np.sin(angles)
        a = np.repeat(w[:, None, series_idx], len(theta), axis=1)
        weeks = a.reshape(-1, DAYS_PER_WEEK, *theta.shape)
        for previous, week in zip(weeks, weeks[1:]):
            week -= theta_7 * previous
        for previous, day in zip(a, a[1:]):
            day -= theta * previous
        lag_sum_sq = np.einsum("tks,tks->ks", a[:-1], a[:-1])
        cross_sum = np.einsum("tks,tks->ks", a[1:], a[:-1])
        phi = np.clip(
            cross_sum / (lag_sum_sq + EPSILON), -COEFFICIENT_LIMIT, COEFFICIENT_LIMIT
        )
        return lag_sum_sq * (1 + phi**2) + a[-1] ** 2 - 2 * phi * cross_sum, phi, a

    def loss(angles, series_idx):
        return np.log(filter_and_fit_ar(angles, series_idx)[0] + EPSILON)

    # The AR and MA terms cancel along phi = -theta, creating several local minima, so start once per range of theta.
    daily_grids = ([-1.45, -1.2], [-0.9, -0.55, -0.15], [0.3, 0.9, 1.4])
    weekly_grid = [-1.2, -0.7, 0.3]
    initial_points = np.hstack(
        [
            newton.select_best_candidates(
                loss, newton.build_candidate_grid(len(series), grid, weekly_grid)
            )
            for grid in daily_grids
        ]
    )
    angles = newton.minimise(loss, initial_points, TOLERANCE)
    theta, theta_7 = COEFFICIENT_LIMIT * np.sin(angles)
    _, (phi,), a = filter_and_fit_ar(angles[:, None], np.arange(len(series)))
    errors = a[1:, 0] - phi * a[:-1, 0]
    path = list(x)
    e = list(errors[-DAYS_PER_WEEK - 1 :])
    step = w[-1]
    for _ in range(horizon):
        step = (
            phi * step
            + theta * e[-1]
            + theta_7 * (e[-DAYS_PER_WEEK] + theta * e[-DAYS_PER_WEEK - 1])
        )
        path.append(step + path[-1] + path[-DAYS_PER_WEEK] - path[-DAYS_PER_WEEK - 1])
        e.append(0)
    sse = (errors**2).sum(axis=0)
    return {
        "phi": phi,
        "theta": theta,
        "theta_7": theta_7,
        "sse": sse,
        "path": np.transpose(path[-horizon:]),
    }


def holt_winters(series: Series, horizon: int) -> dict[str, np.ndarray]:
    """Fit exponential smoothing with additive trend and weekly seasonality, and forecast each series."""
    # The first week is the initial state. Subtracting it makes all states start at 0, so zero padding has no effect.
    first_week = [
        np.resize(values[:DAYS_PER_WEEK], len(values) + horizon) for values in series
    ]
    x = pad_to_matrix(
        [values - week[:-horizon] for values, week in zip(series, first_week)],
        align_ends=True,
    )

    def to_smoothing_params(angles):
        alpha, beta_fraction, gamma_fraction = np.sin(angles) ** 2
        return alpha, alpha * beta_fraction, (1 - alpha) * gamma_fraction

    def smooth(angles, series_idx):
        alpha, beta, gamma = to_smoothing_params(angles)
        sse, level, trend, *seasonal = np.zeros((3 + DAYS_PER_WEEK, *alpha.shape))
        for t, value in enumerate(x.take(series_idx, axis=1)):
            level += trend
            error = value - level - seasonal[t % DAYS_PER_WEEK]
            level += alpha * error
            trend += beta * error
            seasonal[t % DAYS_PER_WEEK] += gamma * error
            sse += error * error
        return sse, level, trend, seasonal

    def loss(angles, series_idx):
        return np.log(smooth(angles, series_idx)[0] + EPSILON)

    candidates = newton.build_candidate_grid(
        len(series), [0.1, 0.3, 0.6, 0.9, 1.3], [0.05, 0.5, 1.3], [0.25, 0.6, 1.2]
    )
    angles = newton.minimise(
        loss, newton.select_best_candidates(loss, candidates, 2), TOLERANCE
    )
    (sse,), level, trend, seasonal = smooth(angles[:, None], np.arange(len(series)))
    forecast = np.vstack(
        [
            level + (h + 1) * trend + seasonal[(len(x) + h) % DAYS_PER_WEEK]
            for h in range(horizon)
        ]
    )
    path = forecast.T + [week[-horizon:] for week in first_week]
    return {
        **dict(zip(("alpha", "beta", "gamma"), to_smoothing_params(angles))),
        "sse": sse,
        "path": path,
    }
