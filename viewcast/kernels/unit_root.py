"""The augmented Dickey-Fuller test with a constant."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The p-value is the normal CDF of a polynomial in the statistic (MacKinnon 1994). Coefficients are in ascending
# degree. The small-p set applies from LOWEST to SWITCH, and the large-p set above SWITCH up to HIGHEST.
SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
LOWEST, SWITCH, HIGHEST = -18.83, -1.61, 2.74
# A column is linearly dependent on earlier columns if its residual norm is below this fraction of its norm.
RANK_TOLERANCE = 1e-11
UNDEFINED_RESULT = (math.nan,) * 4


def dickey_fuller(
    x: np.ndarray, max_lag: int | None = None
) -> tuple[float, float, float, float]:
    """Return the lag order that minimises AIC, the number of observations used, the statistic and its p-value.

    All are NaN if a value is missing or a regression is singular or fits perfectly.
    """
    if max_lag is None:
        max_lag = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)
    if max_lag < 0 or not np.isfinite(x).all():
        return UNDEFINED_RESULT
    # A single QR factorisation gives the residual sums of squares of all the nested regressions.
    factor = _qr_factor(x, max_lag, level_at=1)
    if factor is None:
        return UNDEFINED_RESULT
    rss = np.cumsum(factor[:1:-1, -1] ** 2)[::-1]
    lag = int(
        np.argmin((len(x) - 1 - max_lag) * np.log(rss) + 2 * np.arange(max_lag + 1))
    )
    factor = _qr_factor(x, lag, level_at=lag + 1)
    n_obs = len(x) - 1 - lag
    if factor is None:
        return UNDEFINED_RESULT
    statistic = (
        np.sign(factor[-2, -2])
        * factor[-2, -1]
        / abs(factor[-1, -1])
        * math.sqrt(n_obs - lag - 2)
    )
    return lag, n_obs, statistic, p_value(statistic)


def p_value(statistic: float) -> float:
    if not LOWEST <= statistic <= HIGHEST:
        return float(statistic > HIGHEST)
    coefficients = SMALL_P_COEFFICIENTS if statistic <= SWITCH else LARGE_P_COEFFICIENTS
    return (
        math.erfc(
            -sum(c * statistic**degree for degree, c in enumerate(coefficients))
            / math.sqrt(2)
        )
        / 2
    )


def _qr_factor(x: np.ndarray, n_lags: int, level_at: int) -> np.ndarray | None:
    """Return R from the QR decomposition of [1, lagged differences, difference], or None if rank-deficient.

    The lagged level is inserted as column ``level_at``.
    """
    diffs = sliding_window_view(np.diff(x), n_lags + 1).T[::-1]
    columns = np.vstack(
        [
            np.ones(diffs.shape[1]),
            diffs[1:level_at],
            x[n_lags:-1],
            diffs[level_at:],
            diffs[0],
        ]
    )
    if columns.shape[1] < len(columns):
        return None
    factor = np.linalg.qr(columns.T, mode="r")
    return (
        factor
        if (
            np.abs(factor.diagonal()) > RANK_TOLERANCE * np.linalg.norm(factor, axis=0)
        ).all()
        else None
    )
