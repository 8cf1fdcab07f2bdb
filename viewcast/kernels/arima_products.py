"""Inner products needed to evaluate the likelihood of a model with two moving-average terms.

Applying the filter 1/(1 + ma_1*B + ma_2*B^2) to the differenced series, a unit impulse and a unit step gives a, h and b.
The six columns are h, its lag, b, a and its two lags. Their inner products are derived from a few h-weighted sums of
the data, computed with one matrix product, which avoids running the filter recursively over every day.
"""

import numpy as np

from viewcast.kernels.arima_fit import Prefixes

MATMUL_BLOCK_ROWS = 64
# The closed forms divide by the distances of the filter's roots from the unit circle. If that would amplify
# rounding errors by more than this factor, fall back to running the filter directly.
MAX_AMPLIFICATION = 1e5


def inner_products(
    prefixes: Prefixes, series_idx: np.ndarray, ma_1: np.ndarray, ma_2: np.ndarray
) -> np.ndarray:
    """Return the inner products with axes (column, column, candidate, series).

    A seventh entry on the second axis holds each column's next value, assuming the next difference is 0.
    Candidates with identical moving-average coefficients are computed only once.
    """
    first_seen = {}
    first_idx = [
        first_seen.setdefault(a.tobytes() + b.tobytes(), i)
        for i, (a, b) in enumerate(zip(ma_1, ma_2))
    ]
    unique_idx, inverse_idx = np.unique(first_idx, return_inverse=True)
    ma_1, ma_2, n = ma_1[unique_idx], ma_2[unique_idx], prefixes.n[series_idx, 0]
    products = _closed_form_products(prefixes, series_idx, ma_1, ma_2)
    circle_gap, pos_gap, neg_gap = (
        np.minimum(n * gap, 1) for gap in (1 - ma_2, 1 + ma_2 + ma_1, 1 + ma_2 - ma_1)
    )
    ill_conditioned = circle_gap * pos_gap**3 * neg_gap * MAX_AMPLIFICATION < 1
    if ill_conditioned.any():
        rows = series_idx[ill_conditioned.nonzero()[1]]
        products[:, :, ill_conditioned] = _filtered_products(
            prefixes, rows, ma_1[ill_conditioned], ma_2[ill_conditioned]
        )
    return products.take(inverse_idx, axis=2)


def _closed_form_products(prefixes, series_idx, ma_1, ma_2):
    n, total, sum_sq = (
        column[series_idx, 0]
        for column in (prefixes.n, prefixes.total, prefixes.squares)
    )
    x_h, a, lag_a_x, h = _weighted_sums(prefixes, series_idx, ma_1, ma_2)
    circle_gap = 1 - ma_2
    pos_gap = 1 + ma_2 + ma_1
    neg_gap = 1 + ma_2 - ma_1

    def lagged_products(u, v, x_v, x_lag_v, lag_u_y, second_lag_u_y):
        """Return the inner products of u and its two lags with v and with the lag of v.

        Uses only the last two values of u and v and their inner products with the filter inputs x and y.
        """
        end_term = u[0] * v[0]
        lag_u_term = u[1] * v[0]
        both_lags_term = u[1] * v[1]
        lag_v_rhs = x_lag_v + ma_1 * end_term + ma_2 * lag_u_term
        second_lag_rhs = (
            second_lag_u_y + ma_1 * lag_u_term + ma_2 * (end_term + both_lags_term)
        )
        even = (x_v - ma_2 * second_lag_rhs) / circle_gap
        odd = (
            lag_u_y + ma_1 * end_term + ma_2 * (u[0] * v[1] - lag_v_rhs)
        ) / circle_gap
        plus = (even + odd) / pos_gap
        minus = (even - odd) / neg_gap
        u_v = (plus + minus) / 2
        lag_u_v = (plus - minus) / 2
        v_products = u_v, lag_u_v, second_lag_rhs - ma_1 * lag_u_v - ma_2 * u_v
        return v_products, (
            lag_v_rhs - ma_1 * u_v - ma_2 * lag_u_v,
            u_v - end_term,
            lag_u_v - lag_u_term,
        )

    def dot_b(dot_ones, dot_h, dot_lag_h):
        return (dot_ones + (ma_1 + ma_2) * dot_h + ma_2 * dot_lag_h) / pos_gap

    products = np.empty((6, 7, *ma_1.shape))
    products[:2, :2] = [row[:2] for row in lagged_products(h, h, 1, 0, 0, 0)]
    products[:2, 3:6] = lagged_products(a, h, *x_h, 0, 0)
    products[3:5, 3:6] = lagged_products(
        a, a, sum_sq - ma_1 * lag_a_x[0] - ma_2 * lag_a_x[1], lag_a_x[0], *lag_a_x
    )
    products[5, 3:6] = *products[3:5, 5], products[4, 4] - a[1] ** 2
    products[3:, :2] = products[:2, 3:6].swapaxes(0, 1)
    # b is a linear combination of the unit step, h and its lag. The same weights map the sum of the filter's input
    # to the sum of its output.
    sum_h, sum_a = dot_b(1, *h), dot_b(total, *a)
    sums = {
        0: sum_h,
        1: sum_h - h[0],
        3: sum_a,
        4: sum_a - a[0],
        5: sum_a - a[0] - a[1],
    }
    for column, column_sum in (sums | {2: dot_b(n, sums[0], sums[1])}).items():
        products[column, 2] = products[2, column] = dot_b(
            column_sum, *products[column, :2]
        )
    next_h, next_a = (-ma_1 * last - ma_2 * previous for last, previous in (h, a))
    products[:, 6] = next_h, h[0], sum_h + next_h, next_a, *a
    return products


def _weighted_sums(prefixes, series_idx, ma_1, ma_2):
    """Return a pair of sums per coefficient row, weighted by h and by its lag, followed by the last two values of h.

    Days are split into blocks of length ``side``. The value of h on any day is derived from the first block and the
    state at the start of that day's block.
    """
    side, n_candidates = prefixes.side, len(ma_1)

    def combine_terms(no_lag, low_lag, high_lag, both_lags):
        return no_lag - ma_2 * both_lags, low_lag + high_lag + ma_1 * both_lags

    low = np.zeros((side + 2, *ma_1.shape))
    high = np.zeros((side, 2, *ma_1.shape))
    low[1], high[0, 0], neg_ma_1 = 1, 1, -ma_1
    for day in range(side):
        np.subtract(neg_ma_1 * low[day + 1], ma_2 * low[day], out=low[day + 2])
    transition = np.array(
        [[low[-1], low[-2]], [-ma_2 * low[-2], low[-1] + ma_1 * low[-2]]]
    )
    # Flush tiny factors to 0 to avoid slow subnormal arithmetic.
    transition[np.abs(transition) < 1e-18] = 0
    for block in range(side - 1):
        np.add(
            transition[0] * high[block, 0],
            transition[1] * high[block, 1],
            out=high[block + 1],
        )
    high[np.abs(high) < 1e-18] = 0

    sums = np.empty((len(series_idx), n_candidates, 6, 2))
    for start in range(0, len(series_idx), MATMUL_BLOCK_ROWS):
        batch = slice(start, start + MATMUL_BLOCK_ROWS)
        weights = np.empty((len(series_idx[batch]), n_candidates, 2, side))
        weights[:, :, 0], weights[:, :, 1] = low[1:-1, :, batch].T, low[:-2, :, batch].T
        block_sums = (
            weights.reshape(len(weights), -1, side)
            @ prefixes.coefficients[series_idx[batch]].mT
        )
        np.matmul(
            block_sums.reshape(-1, n_candidates, 6, side),
            high[..., batch].T.copy().mT,
            out=sums[batch],
        )
    weighted = combine_terms(
        *sums.reshape(-1, n_candidates, 2, 3, 2)
        .transpose(4, 2, 3, 1, 0)
        .reshape(4, 3, *ma_1.shape)
    )

    row, (block, day) = np.arange(len(series_idx)), np.divmod(
        prefixes.n[series_idx, 0] - 1, side
    )
    end_terms = (
        (high[block, i, :, row] * low[day + 1 - j, :, row]).T
        for i in range(2)
        for j in range(2)
    )
    return *zip(*weighted), combine_terms(*end_terms)


def _filtered_products(prefixes, rows, ma_1, ma_2):
    """Compute the inner products by running the filter, with one moving average per row and series right-aligned."""
    n = prefixes.n[rows, 0]
    days = np.arange(-n.max() - 2, 1)[:, None] + n
    differences = prefixes.coefficients[
        rows, *np.divmod(days.clip(0, n - 1), prefixes.side)
    ]
    filtered = np.stack(
        [differences * ((days >= 0) & (days < n)), days == 0, days >= 0], axis=1
    )
    for lag_2, lag_1, current in zip(filtered, filtered[1:], filtered[2:]):
        current -= ma_1 * lag_1 + ma_2 * lag_2
    a, h, b = filtered.transpose(1, 2, 0).copy()
    columns = np.stack(
        [h[:, 2:], h[:, 1:-1], b[:, 2:], a[:, 2:], a[:, 1:-1], a[:, :-2]], axis=1
    )
    return np.dstack(
        [columns[..., :-1] @ columns[..., :-1].mT, columns[..., -1]]
    ).transpose(1, 2, 0)
