"""Exact Gaussian fits of ARIMA(p,1,q) with drift for p and q up to 2.

A model is parameterised by four angles: the arcsines of two autoregressive and two moving-average partial
autocorrelations. Any angles give a stationary, invertible model, and zero angles give a lower order.
"""

import math
from functools import reduce
from itertools import combinations, product

import numpy as np

from viewcast.kernels import arima_filter, arima_fit, arima_products, newton
from viewcast.kernels.padding import Series, split_into_batches

ORDERS = tuple(product(range(3), range(3)))
LIMITS = np.array([arima_fit.PHI_LIMIT, *[arima_fit.THETA_LIMIT] * 3])
# Starting angles for single-coefficient models. An MA likelihood can have a local maximum in each of these ranges.
START_RANGES = (
    (-0.9, -0.5, 0, 0.5, 0.9),
    (-1.42, -1.3, -1.15, 1.15, 1.3, 1.42),
    (-1.55, 1.55),
)
# Two nearly cancelling pairs of roots with a roughly weekly period, which lower-order warm starts do not reach.
WEEKLY_START = np.arcsin([np.cos(2 * np.pi / 7), -0.99, np.cos(2 * np.pi / 7), -0.93])
TOLERANCE = 2e-3
# Days between full searches of the nested orders in a backtest. Refits in between warm-start from earlier optima.
DAYS_PER_SEARCH = 26
COEFFICIENTS = ("ar_1", "ar_2", "ma_1", "ma_2")
# Total days across all prefixes in one refit batch, which bounds the memory usage of a backtest.
CELLS_PER_REFIT = 600_000
# Number of likelihood evaluations that fit in the CPU cache at once.
MODELS_PER_PASS = 8192


def fit_all(differences: Series) -> dict[str, np.ndarray]:
    """Fit every order and return arrays with one row per series and one column per entry of ``ORDERS``."""
    sample = _PrefixSample(differences)
    angles = np.stack(list(_search_nested_orders(sample, ORDERS[-1]).values()), axis=1)
    results = (
        *np.transpose([ORDERS] * len(differences)),
        *_angles_to_coefficients(angles),
        *sample.likelihood(angles)[:2],
    )
    return dict(
        zip(("p", "q", *COEFFICIENTS, "loglik", "mu"), map(np.transpose, results))
    )


def fit_prefixes(
    differences: Series, order: tuple[int, int], arima111_fits: np.ndarray
) -> np.ndarray:
    """Fit ``order`` to each series' longest prefixes. Return mu, the ``COEFFICIENTS`` and the expected next difference.

    ``arima111_fits`` is the output of ``arima_fit.estimate_prefixes`` for the same prefixes. To avoid look-ahead bias,
    each fit is initialised only from its own prefix or a shorter one, so later days cannot affect the optimum chosen.
    """
    count = arima111_fits.shape[2]
    search_prefixes = [
        d[:length]
        for d in differences
        for length in range(len(d) + 1 - count, len(d) + 1, DAYS_PER_SEARCH)
    ]
    search_angles = _search_nested_orders(_PrefixSample(search_prefixes), order)[
        order
    ].reshape(4, len(differences), -1)
    fits = []
    past_search_idx = np.minimum(
        np.arange(search_angles.shape[2])[:, None], np.arange(count) // DAYS_PER_SEARCH
    )
    base_order = min(order[0], 1), min(order[1], 1)
    for batch in split_into_batches(differences, CELLS_PER_REFIT // count):
        sample = _PrefixSample(differences[batch], count)
        angles = (
            _params_to_angles(*arima111_fits[1:3, batch].reshape(2, -1))
            if base_order == (1, 1)
            else _search_nested_orders(sample, base_order)[base_order]
        )
        if order != base_order:
            selector, loss = sample.loss(order)
            warm_starts = (
                search_angles[:, batch, past_search_idx]
                .swapaxes(1, 2)
                .reshape(4, len(past_search_idx), -1)
            )
            starts = np.tensordot(
                selector.T, np.hstack([warm_starts, angles[:, None]]), 1
            )
            angles = selector @ newton.minimise(
                loss, newton.select_best_candidates(loss, starts), TOLERANCE / 20
            )
        _, mu, next_diff = sample.likelihood(angles[:, None])
        fits.append(
            np.vstack([mu, *_angles_to_coefficients(angles[:, None]), next_diff])
        )
    return np.hstack(fits).reshape(-1, len(differences), count)


class _PrefixSample(arima_fit.Prefixes):
    """The ``count`` longest prefixes of each series. Angles have the axes (parameter, candidate, prefix)."""

    def __init__(self, differences: Series, count: int = 1):
        super().__init__(differences, count, math.isqrt(max(map(len, differences))) + 1)
        self.differences = [
            d[:length]
            for d in differences
            for length in range(len(d) + 1 - count, len(d) + 1)
        ]

    def likelihood(
        self, angles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log-likelihood maximised over mu, the optimal mu and the expected next difference."""
        loglik, drift, next_diff = _likelihood(angles, self, np.arange(len(self.n)))
        return loglik, drift + self.centre.T, next_diff + self.centre.T

    def loss(self, order: tuple[int, int]) -> tuple[np.ndarray, newton.Loss]:
        """Return the selection matrix that maps the free angles of ``order`` to all four, and their loss function."""
        selector = np.eye(4)[:, [*range(order[0]), *range(2, 2 + order[1])]]

        def negative_loglik(angles, members):
            return -_likelihood(np.tensordot(selector, angles, 1), self, members)[0]

        return selector, negative_loglik


def _search_nested_orders(
    sample: _PrefixSample, max_order: tuple[int, int]
) -> dict[tuple[int, int], np.ndarray]:
    """Fit the angles of all orders up to ``max_order``. Each warm-starts from its best submodel, so never fits worse."""
    n_series, fitted = len(sample.n), {}
    for p, q in product(range(max_order[0] + 1), range(max_order[1] + 1)):
        if p == q < 2:
            fitted[p, q] = (
                _params_to_angles(*arima_fit.estimate(sample.differences)[1:])
                if p
                else np.zeros((4, n_series))
            )
            continue
        selector, loss = sample.loss((p, q))
        if p + q == 1:
            ranges = START_RANGES if q else START_RANGES[:1]
            starts = np.hstack(
                [
                    newton.select_best_candidates(
                        loss, newton.build_candidate_grid(n_series, angles)
                    )
                    for angles in ranges
                ]
            )
        else:
            nested_angles = [
                selector.T @ fitted[order]
                for order in ((p - 1, q), (p, q - 1))
                if order in fitted
            ]
            starts = newton.select_best_candidates(
                loss, np.stack(nested_angles, axis=1)
            )
        if p + q == 4:
            starts = np.hstack(
                [starts, newton.build_candidate_grid(n_series, *WEEKLY_START)]
            )
        fitted[p, q] = selector @ newton.minimise(loss, starts, TOLERANCE)
    return fitted


def _params_to_angles(phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    return np.arcsin(
        np.clip([phi, 0 * phi, -theta, 0 * theta] / LIMITS[:, None], -1, 1)
    )


def _angles_to_coefficients(angles):
    ar_1, ar_2, ma_1, ma_2 = LIMITS[:, None, None] * np.sin(angles)
    return ar_1 * (1 - ar_2), ar_2, ma_1 * (ma_2 - 1), -ma_2


def _likelihood(angles, sample, members):
    """Return the log-likelihood maximised over drift and variance, the drift and the expected next centred difference.

    Residuals computed with zero presample values are offset by the filter's response to two unknown initial
    states. Both are integrated out under their stationary covariance.
    """
    if angles[0].size > MODELS_PER_PASS:
        halves = zip(np.array_split(angles, 2, axis=2), np.array_split(members, 2))
        return np.dstack(
            [
                _likelihood(batch_angles, sample, batch_members)
                for batch_angles, batch_members in halves
            ]
        )
    ar_1, ar_2, ma_1, ma_2 = _angles_to_coefficients(angles)
    arma_1 = ar_1 + ma_1
    arma_2 = ar_2 + ma_2
    ar_poly = 1 - ar_1 - ar_2
    variance = (
        (1 - ar_2) * (arma_1**2 + arma_2**2) + 2 * ar_1 * arma_1 * arma_2
    ) / ((1 + ar_2) * ar_poly * (ar_poly + 2 * ar_1))
    chol_11 = np.sqrt(np.maximum(variance, 1e-300))
    chol_21 = (ar_1 * ar_2 * variance + arma_1 * arma_2) / (1 - ar_2) / chol_11
    chol_22 = np.sqrt(np.maximum(ar_2**2 * variance + arma_2**2 - chol_21**2, 0))
    # The weights combine the six filtered columns into the two initial states, the drift and the residuals. The last
    # entry selects their next-day values, so Gaussian elimination leaves the next day's residual in that column.
    weights = (
        {0: chol_11, 1: chol_21},
        {1: chol_22},
        {0: 1 - ar_poly, 1: ar_2, 2: ar_poly},
        {3: 1, 4: -ar_1, 5: -ar_2},
        {6: 1},
    )
    products = arima_products.inner_products(sample, members, ma_1, ma_2)
    gram = {
        (i, j): _weighted_sum(
            weights[i],
            {
                column: _weighted_sum(weights[j], products[column])
                for column in weights[i]
            },
        )
        for i in range(4)
        for j in range(i, 5)
    }
    gram[0, 0] += 1
    gram[1, 1] += 1
    for pivot, i in combinations(range(4), 2):
        factor = gram[pivot, i] / gram[pivot, pivot]
        for j in range(i, 5):
            gram[i, j] -= factor * gram[pivot, j]
    loglik = arima_filter.gaussian_loglik(
        sample.n[members, 0], gram[3, 3], np.log(gram[0, 0]) + np.log(gram[1, 1])
    )
    return np.array([loglik, gram[2, 3] / gram[2, 2], -gram[3, 4]])


def _weighted_sum(weights, values):
    return reduce(
        np.add, [weight * values[column] for column, weight in weights.items()]
    )
