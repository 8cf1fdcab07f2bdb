"""SQL expressions for forecast error metrics, information criteria and test statistic distributions."""

# The 97.5% quantile of the standard normal distribution.
Z_95 = 1.959964
# Response surfaces for the Dickey-Fuller test with a constant (MacKinnon 2010). Maps each significance
# level, in percent, to the coefficients of 1, 1/n, 1/n^2 and 1/n^3.
DICKEY_FULLER_SURFACES = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.040),
    10: (-2.56677, -1.5384, -2.809, 0.0),
}


def percentage_error(forecast: str, actual: str = "actual") -> str:
    """Return the absolute percentage error, or null if the actual value is 0."""
    return f"try_divide(100D * abs({forecast} - {actual}), {actual})"


def accuracy(mape: str) -> str:
    """Return 100 minus the MAPE. The result is negative when the MAPE exceeds 100%."""
    return f"100 - {mape}"


def from_log(x: str) -> str:
    return f"exp({x})"


def from_log1p(x: str) -> str:
    """Invert the ln(1 + views) transform, clipping negative results to 0."""
    return f"IF({x} < 0, 0D, expm1({x}))"


def information_criteria(
    loglik: str, n_parameters: str | int, n_obs: str
) -> dict[str, str]:
    """Return expressions for ``aic``, ``bic`` and ``hqic``, which differ in their per-parameter penalty."""
    penalties = {"aic": "2", "bic": f"ln({n_obs})", "hqic": f"2 * ln(ln({n_obs}))"}
    return {
        name: f"-2 * {loglik} + ({n_parameters}) * {penalty}"
        for name, penalty in penalties.items()
    }


def dickey_fuller_critical_value(level_pct: int, n_obs: str) -> str:
    return " + ".join(
        f"{coef}D / pow({n_obs}, {power})"
        for power, coef in enumerate(DICKEY_FULLER_SURFACES[level_pct])
    )


def chi_square_tail(statistic: str, dof: int) -> str:
    """Compute the upper tail probability as a finite Poisson sum. Requires even, positive degrees of freedom."""
    if dof <= 0 or dof % 2:
        raise ValueError(f"degrees of freedom must be even and positive, not {dof}")
    poisson_sum = f"aggregate(sequence({dof // 2}, 1), 0D, (sum, k) -> 1 + sum * {statistic} / 2 / k)"
    return f"exp(-{statistic} / 2) * {poisson_sum}"
