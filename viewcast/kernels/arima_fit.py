"""Exact Gaussian maximum likelihood for ARIMA(1,1,1) with drift.

The differences d of a series follow z(t) = phi*z(t-1) + e(t) + theta*e(t-1), where z = d - mu. Passing
d, a unit impulse and a unit step through the filter 1/(1 + theta*B) gives a, h and b with

    a(t) - phi*a(t-1) = mu*(1 - phi)*b(t) + (mu*phi + u)*h(t) + e(t).

Here u is the presample contribution, with variance sigma2*(phi + theta)^2 / (1 - phi^2). For a given
theta, the likelihood therefore depends on the data only through the inner products of a, h and b.
These are polynomials in theta, so a fit is a one-dimensional global search and takes about 0.1 ms.
Backtest prefixes share the computation for their overlapping days.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viewcast.kernels.arima_filter import MIN_SQUARED_ERROR, gaussian_loglik
from viewcast.kernels.padding import Series, get_lengths

# Grid search steps over theta for up to 24^2 days. Longer series have narrower likelihood peaks and use more steps.
GRID_STEPS = 32
# Upper bound on theta for up to 24^2 days. The bound is proportionally closer to 1 for longer series.
THETA_LIMIT = 1 - 1e-4
# When the AR and MA terms nearly cancel at the boundary, phi must get much closer to it than theta.
PHI_LIMIT = 1 - 1e-8


def estimate(differences: Series) -> np.ndarray:
    """Return the maximum-likelihood mu, phi and theta as rows, with one column per series."""
    return estimate_prefixes(differences, 1)[:3, :, 0]


def estimate_prefixes(differences: Series, count: int) -> np.ndarray:
    """Estimate mu, phi, theta, the next difference and sigma2 for the ``count`` longest prefixes of each series."""
    sides = 8 * np.ceil(np.sqrt(get_lengths(differences)) / 8).astype(int)
    estimates = np.empty((5, len(differences), count))
    # Padding depends only on a series' own length, so the rest of the batch affects only floating-point rounding.
    for side in np.unique(sides):
        series_idx = np.flatnonzero(sides == side)
        likelihood = _Likelihood([differences[i] for i in series_idx], count, side)
        estimates[:, series_idx] = np.reshape(
            likelihood.model_at(_search_theta(likelihood)), (5, -1, count)
        )
    return estimates


class Prefixes:
    """Precomputed likelihood inputs for series of at most ``side**2`` differences, with one row per prefix."""

    def __init__(self, differences: Series, count: int, side: int):
        n = get_lengths(differences)[:, None] + np.arange(1 - count, 1)
        width = side * side
        means = [d[:size].sum() / size for d, size in zip(differences, n[:, 0])]
        padded, padded_reversed = np.zeros((2, len(n), width + count))
        for d, mean, forward_row, reversed_row in zip(
            differences, means, padded, padded_reversed
        ):
            forward_row[: len(d)] = reversed_row[len(d) - 1 :: -1] = d - mean
        # Polynomial coefficients: each prefix in forward and reverse order, and its sums of lagged products.
        coefs = np.empty((*n.shape, 3, width))
        windows = sliding_window_view(padded_reversed, width + 1, axis=1)[:, ::-1]
        coefs[:, :, 0], coefs[:, :, 1] = (
            padded[:, None, :width] * (np.arange(width) < n[:, :, None]),
            windows[:, :, :-1],
        )
        lag_products = windows * windows[:, :, :1]
        spectrum = np.fft.rfft(coefs[:, 0, 0], 2 * width)
        lag_products[:, 0] = np.fft.irfft(spectrum.real**2 + spectrum.imag**2)[
            :, : width + 1
        ]
        for prefix_idx in range(count - 1):
            lag_products[:, prefix_idx + 1] += lag_products[:, prefix_idx]
        coefs[:, :, 2] = lag_products[:, :, 1:]
        self.side = side
        self.coefficients = coefs.reshape(n.size, 3 * side, side)
        columns = (
            n,
            np.repeat(means, count),
            coefs[:, :, 0].sum(axis=2),
            lag_products[:, :, 0],
        )
        self.n, self.centre, self.total, self.squares = (
            column.reshape(-1, 1) for column in columns
        )


class _Likelihood(Prefixes):
    """Profile likelihood as a function of theta."""

    def __init__(self, differences: Series, count: int, side: int):
        super().__init__(differences, count, side)
        self.steps = GRID_STEPS * math.ceil(side / 24)
        self.limit = 1 - (1 - THETA_LIMIT) * min(24**2 / side**2, 1)

    def profile(self, positions: np.ndarray) -> np.ndarray:
        """Return the profile log-likelihood at each grid position. Non-maximal values in a row may be underestimated."""
        terms, _ = self._regression(
            self.limit * _fraction_to_theta(positions / self.steps)
        )
        phi = _least_squares_phi(terms)
        loglik = _profile_likelihood(phi, *terms)[0]
        # Least squares gives an upper bound on the likelihood, so most positions can skip optimising phi.
        rss_a, resid_cross, rss_lag = terms[-3:]
        upper_bound = gaussian_loglik(self.n, rss_a - resid_cross**2 / rss_lag, 0)
        candidate_idx = np.nonzero(upper_bound >= loglik.max(axis=1)[:, None])
        candidate_terms = np.array([term[candidate_idx] for term in terms])
        loglik[candidate_idx] = _profile_likelihood(
            _optimise_phi(candidate_terms), *candidate_terms
        )[0]
        return loglik

    def model_at(self, position: np.ndarray):
        """Return mu, phi, theta, the expected next difference and sigma2 of the best fit at each row's position."""
        theta = self.limit * _fraction_to_theta(position / self.steps)
        terms, (a, h, b) = self._regression(theta)
        phi = _optimise_phi(np.array(terms)[:, :, 0])[:, None]
        _, mu, u, sum_squares = _profile_likelihood(phi, *terms)
        next_diff = (
            mu * (1 - phi) * (1 - theta * b)
            + (phi + theta) * a
            - theta * (mu * phi + u) * h
        )
        return (
            mu + self.centre,
            phi,
            theta,
            next_diff + self.centre,
            np.maximum(sum_squares, MIN_SQUARED_ERROR) / self.n,
        )

    def _polynomials(self, rho: np.ndarray):
        """Evaluate the three polynomials at ``rho``, and ``rho**(n - 1)``. Powers are factored into low and high parts."""
        low = np.vander(rho.ravel(), self.side + 1, increasing=True)
        # Flush tiny powers to 0 to avoid slow arithmetic on subnormal numbers.
        high = np.vander(
            np.where(low[:, -1] > 1e-18, low[:, -1], 0), self.side, increasing=True
        )
        high[high < 1e-18] = 0
        low, high = (
            np.reshape(p[:, : self.side], (*rho.shape, -1)).swapaxes(1, 2).copy()
            for p in (low, high)
        )
        blocks = (self.coefficients @ low).reshape(len(self.n), 3, self.side, -1)
        row, (block, offset) = np.arange(len(rho)), np.divmod(
            self.n[:, 0] - 1, self.side
        )
        return (
            *np.einsum("spbk,sbk->psk", blocks, high, order="C"),
            high[row, block] * low[row, offset],
        )

    def _regression(self, theta: np.ndarray):
        """Regress a and its lag on h and b. Return the ``_profile_likelihood`` arguments and the last a, h and b."""
        rho = -theta
        forward_poly, a, lag_poly, h = self._polynomials(rho)

        # The inner products reduce to geometric sums, since h(t) = rho^(t - 1) and b is the cumulative sum of h.
        geom_rho = 1 / (1 - rho)
        geom_rho2 = 1 / (1 - rho * rho)
        b = (1 - rho * h) * geom_rho
        hh = (1 - (rho * h) ** 2) * geom_rho2
        hb = (b * b + hh) / 2
        bb = (self.n - rho * (2 * b - rho * hh)) * geom_rho**2
        aa = (self.squares + rho * (2 * lag_poly - rho * a * a)) * geom_rho2
        ah = (forward_poly - rho * rho * h * a) * geom_rho2
        ab = ((self.total - rho * a) * geom_rho - rho * ah) * geom_rho
        lag_lag, lag_h = aa - a * a, rho * (ah - a * h)
        lag_a = lag_poly + rho * lag_lag
        lag_b = ab - a * b + lag_h

        # Inverse Gram matrix of h and b, regression coefficients, and residual sums of squares and cross-products.
        inv_det = 1 / (hh * bb - hb * hb)
        var_h = bb * inv_det
        var_b = hh * inv_det
        cov = -hb * inv_det
        a_on_h = var_h * ah + cov * ab
        a_on_b = cov * ah + var_b * ab
        lag_on_h = var_h * lag_h + cov * lag_b
        lag_on_b = cov * lag_h + var_b * lag_b
        rss_a = aa - a_on_h * ah - a_on_b * ab
        resid_cross = lag_a - a_on_h * lag_h - a_on_b * lag_b
        rss_lag = np.maximum(
            lag_lag - lag_on_h * lag_h - lag_on_b * lag_b, MIN_SQUARED_ERROR
        )
        terms = (
            hh,
            var_h,
            var_b,
            cov,
            a_on_h,
            a_on_b,
            lag_on_h,
            lag_on_b,
            rss_a,
            resid_cross,
            rss_lag,
        )
        return np.broadcast_arrays(self.n.astype(float), theta, *terms), (a, h, b)


def _fraction_to_theta(fraction: np.ndarray) -> np.ndarray:
    """Map a uniform grid on [0, 1] to a theta grid that is denser near -1 and 1, where likelihood peaks are narrowest."""
    angle = fraction * np.pi
    return -np.cos(angle - 0.3 * np.sin(2 * angle))


def _profile_likelihood(
    phi,
    n,
    theta,
    hh,
    var_h,
    var_b,
    cov,
    a_on_h,
    a_on_b,
    lag_on_h,
    lag_on_b,
    rss_a,
    resid_cross,
    rss_lag,
):
    """Return the log-likelihood maximised over mu and sigma2, the optimal mu, the expected u and the sum of squares."""
    one_minus_phi = 1 - phi
    var_u = (phi + theta) ** 2 / (one_minus_phi * (1 + phi))
    coef_h = a_on_h - phi * lag_on_h
    coef_b = a_on_b - phi * lag_on_b
    # Both coefficients estimate mu. Their squared discrepancy, divided by its variance, adds to the sum of squares.
    discrepancy = one_minus_phi * coef_h - phi * coef_b
    cov_h = one_minus_phi * (var_h + var_u) - phi * cov
    cov_b = one_minus_phi * cov - phi * var_b
    multiplier = discrepancy / (one_minus_phi * cov_h - phi * cov_b)
    sum_squares = (
        rss_a + phi * (phi * rss_lag - 2 * resid_cross) + discrepancy * multiplier
    )
    loglik = gaussian_loglik(n, sum_squares, np.log(1 + var_u * hh))
    return (
        loglik,
        coef_h + coef_b - multiplier * (cov_h + cov_b),
        multiplier * one_minus_phi * var_u,
        sum_squares,
    )


def _least_squares_phi(terms) -> np.ndarray:
    """Estimate an initial phi. A small ridge term gives 0 instead of noise when only the last difference deviates."""
    n, *_, rss_a, resid_cross, rss_lag = terms
    return np.clip(resid_cross / (rss_lag + 1e-7 * np.abs(rss_a)), 1 / n - 1, 1 - 1 / n)


def _optimise_phi(terms: np.ndarray) -> np.ndarray:
    """Run Newton's method on atanh(phi) until the predicted gain is negligible, halving steps that do not improve."""
    best_x = np.arctanh(_least_squares_phi(terms))
    active_idx = np.arange(terms.shape[1])
    limit = np.arctanh(PHI_LIMIT)
    x = best_x.copy()
    best_loglik = np.full(len(best_x), -np.inf)
    while len(active_idx):
        left, mid, right = _profile_likelihood(
            np.tanh(x + [[-1e-3], [0], [1e-3]]), *terms[:, active_idx]
        )[0]
        offset, height = _parabola_vertex(left, mid, right, reach=800)
        improved = mid > best_loglik[active_idx]
        best_x[active_idx[improved]], best_loglik[active_idx[improved]] = (
            x[improved],
            mid[improved],
        )
        unconverged = np.where(
            improved, height > mid + 1e-5, np.abs(x - best_x[active_idx]) > 1e-3
        )
        x = np.where(
            improved,
            np.clip(x + 1e-3 * offset, -limit, limit),
            (x + best_x[active_idx]) / 2,
        )
        x = x[unconverged]
        active_idx = active_idx[unconverged]
    return np.tanh(best_x)


def _search_theta(likelihood: _Likelihood) -> np.ndarray:
    """Run a grid search over theta, refine the top two candidates and return the position of the better one."""
    loglik = likelihood.profile(np.arange(likelihood.steps + 1)[None])
    padded = np.pad(loglik, ((0, 0), (1, 1)), mode="reflect")
    offset, height = _parabola_vertex(padded[:, :-2], loglik, padded[:, 2:], reach=1)
    # Always keep the best grid point. As the runner-up, prefer a nearly equal local maximum to an adjacent point.
    height[(loglik < padded[:, :-2]) | (loglik < padded[:, 2:])] -= 0.1
    height[np.arange(len(height)), loglik.argmax(axis=1)] = np.inf
    candidate_idx = np.argpartition(height, -2, axis=1)[:, -2:]
    peaks = candidate_idx + np.take_along_axis(offset, candidate_idx, axis=1)
    refined_loglik = likelihood.profile(np.hstack([peaks - 0.2, peaks, peaks + 0.2]))
    offset, height = _parabola_vertex(*np.hsplit(refined_loglik, 3), reach=2)
    return np.take_along_axis(
        peaks + 0.2 * offset, height.argmax(axis=1)[:, None], axis=1
    )


def _parabola_vertex(left, mid, right, reach):
    """Return the offset, in steps, and height of the maximum of the parabola through three evenly spaced values."""
    slope = (right - left) / 2
    curvature = np.maximum(2 * mid - left - right, 1e-14)
    offset = np.clip(slope / curvature, -reach, reach)
    return offset, mid + offset * (slope - offset * curvature / 2)
