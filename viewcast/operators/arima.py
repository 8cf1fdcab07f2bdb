"""Fit, inspect, forecast and backtest an ARIMA(1,1,1) model with drift for each series in a table.

The input comes from ``series.validate_series``. Its array column ``x`` is on the log scale and is null for
series that cannot be modelled. Those series pass through with null results instead of failing the job.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from viewcast.functions import scores, vectors
from viewcast.functions.batched import apply_batched_kernel
from viewcast.kernels import arima_filter, arima_fit, arima_orders, correlation
from viewcast.kernels.padding import split_into_batches
from viewcast.operators.series import HOLDOUT_DAYS

TERMS = ("mu", "phi", "theta")
# The three terms and the innovation variance.
N_PARAMETERS = 4
# Besides the last value, the only state a model needs to resume forecasting is the predicted next
# difference and its variance in units of sigma2.
MODEL_FIELDS = (*TERMS, "sigma2", "loglik", "rss", "next_step", "next_variance")
STATE_FIELDS = ("last_log", *TERMS, "next_step", "next_variance")


def fit(
    validated: DataFrame, keep_fitted: bool = False, residual_lags: int = 0
) -> DataFrame:
    """Fit by exact maximum likelihood and add ``MODEL_FIELDS``, ``n_obs``, ``last_log``, ``aic``, ``bic`` and ``hqic``.

    ``keep_fitted`` adds ``fitted``, the one-step-ahead prediction of each difference.
    ``residual_lags`` adds ``residual_acf``, the residual autocorrelations from lag 0 to that lag.
    """

    def fit_arima(x):
        differences = [np.diff(values) for values in x]
        estimates = arima_fit.estimate(differences)
        model = dict(zip(TERMS, estimates)) | arima_filter.evaluate(
            differences, *estimates
        )
        if residual_lags:
            residuals = [
                observed - fitted
                for observed, fitted in zip(differences, model["fitted"])
            ]
            model["residual_acf"] = correlation.autocorrelations(
                residuals, residual_lags
            )
        return model

    array_fields = [
        name
        for name, enabled in (("fitted", keep_fitted), ("residual_acf", residual_lags))
        if enabled
    ]
    fields = [f"{name} double" for name in MODEL_FIELDS] + [
        f"{name} array<double>" for name in array_fields
    ]
    criteria = scores.information_criteria("model.loglik", N_PARAMETERS, "n_obs")
    return validated.withColumn(
        "model", apply_batched_kernel(fit_arima, ", ".join(fields), "x")
    ).selectExpr(
        *validated.columns,
        "model.*",
        "array_size(x) - 1 AS n_obs",
        "element_at(x, -1) AS last_log",
        *(f"{criterion} AS {name}" for name, criterion in criteria.items()),
    )


def predict_in_sample(validated: DataFrame) -> DataFrame:
    """Return the ``observed`` and ``fitted`` differences and the ``residual`` per model and position ``t`` >= 1."""
    models = fit(validated, keep_fitted=True)
    steps = models.selectExpr(
        "* EXCEPT (fitted)", f"{vectors.elements('fitted')} AS (i, fitted)"
    )
    return steps.selectExpr(
        "*", "i + 1 AS t", "x[t] - x[i] AS observed", "observed - fitted AS residual"
    )


def summarise_coefficients(validated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the estimate, standard error, z-test, 95% interval and characteristic root per model and term."""

    def summarise(x):
        differences = [np.diff(values) for values in x]
        estimates = arima_fit.estimate(differences).T
        std_errors = np.array(
            [
                arima_filter.standard_errors(d, *terms)
                for d, terms in zip(differences, estimates)
            ]
        )
        p_values = np.vectorize(math.erfc)(
            np.abs(estimates / std_errors) / math.sqrt(2)
        )
        return {"coef": estimates, "std_err": std_errors, "p_value": p_values}

    summary = apply_batched_kernel(
        summarise,
        "coef array<double>, std_err array<double>, p_value array<double>",
        "x",
    )
    terms = validated.withColumn("found", summary).selectExpr(
        *keys, "found", "posexplode(found.coef) AS (i, coef)"
    )
    return terms.selectExpr(
        *keys,
        f"array{TERMS}[i] AS term",
        "coef",
        "found.std_err[i] AS std_err",
        "try_divide(coef, std_err) AS z_score",
        "found.p_value[i] AS p_value",
        f"coef - {scores.Z_95} * std_err AS ci_low",
        f"coef + {scores.Z_95} * std_err AS ci_high",
        "try_divide(CASE term WHEN 'phi' THEN 1 WHEN 'theta' THEN -1 END, coef) AS root",
    )


def expected_log(horizon: str | int) -> str:
    """Return SQL for a fitted model's expected value of ``x``, ``horizon`` days after the last observation."""
    return f"last_log + ({horizon}) * mu + (next_step - mu) * (1 - pow(phi, {horizon})) / (1 - phi)"


def forecast_variance(horizon: str | int) -> str:
    """Return SQL for the forecast error variance of ``expected_log``."""
    weight = "1 + (phi + theta) * (1 - pow(phi, j)) / (1 - phi)"
    return f"sigma2 * aggregate(sequence(0, {horizon} - 1), 0D, (sum, j) -> sum + pow({weight}, 2))"


def forecast(models: DataFrame, days_ahead: int) -> DataFrame:
    """Return one row per model of ln(y) and ``horizon``, with ``forecast``, ``lower_95`` and ``upper_95`` in views.

    The forecast is the median of the predictive distribution, as no back-transformation bias correction is applied.
    """
    horizons = models.selectExpr(
        "*", f"explode(IF(mu IS NULL, NULL, sequence(1, {days_ahead}))) AS horizon"
    )
    return horizons.selectExpr(
        "*",
        f"{expected_log('horizon')} AS centre",
        f"{scores.Z_95} * sqrt({forecast_variance('horizon')}) AS margin",
        "exp(centre) AS forecast",
        "exp(centre - margin) AS lower_95",
        "exp(centre + margin) AS upper_95",
    ).drop("centre", "margin")


def advance_state(new_values: Column) -> Column:
    """Update the stored ``STATE_FIELDS`` with new values of ``x``. For each value, return its one-step-ahead
    prediction ``expected`` and the updated ``next_step`` and ``next_variance``."""

    def update_arima(x, last_log, *model):
        levels = [np.append(last, values) for last, values in zip(last_log, x)]
        steps, variances = arima_filter.predict_one_step(
            [np.diff(values) for values in levels], *model
        )
        return {
            "expected": [
                values[:-1] + step[: len(values) - 1]
                for values, step in zip(levels, steps.T)
            ],
            "next_step": [
                step[1 : len(values)] for values, step in zip(levels, steps.T)
            ],
            "next_variance": [
                variance[1 : len(values)]
                for values, variance in zip(levels, variances.T)
            ],
        }

    schema = (
        "expected array<double>, next_step array<double>, next_variance array<double>"
    )
    return apply_batched_kernel(update_arima, schema, new_values, *STATE_FIELDS)


def walk_forward(
    validated: DataFrame, holdout: int = HOLDOUT_DAYS, allow_zero: bool = False
) -> DataFrame:
    """Backtest one-day-ahead forecasts over each series' last ``holdout`` days, refitting on an expanding window.

    Adds ``t``, the ``mu``, ``phi`` and ``theta`` refitted for that day, ``actual``, ``forecast``, its error ``ape``,
    and ``naive`` (the previous day's value). A series with null ``x`` gets a single row in which these are null.
    ``holdout`` and ``allow_zero`` must match the values used to validate the series.
    """

    def backtest_arima(x):
        return dict(
            zip(
                (*TERMS, "step"),
                arima_fit.estimate_prefixes(
                    [np.diff(values[:-1]) for values in x], holdout
                ),
            )
        )

    schema = ", ".join(f"{name} array<double>" for name in (*TERMS, "step"))
    refits = validated.withColumn(
        "refits",
        apply_batched_kernel(
            backtest_arima, schema, "x", cells_per_call=250_000 // holdout
        ),
    )
    to_views = scores.from_log1p if allow_zero else scores.from_log
    return refits.selectExpr(
        "*", "posexplode_outer(refits.step) AS (i, step)"
    ).selectExpr(
        *(name for name in validated.columns if name not in ("x", "y")),
        f"size(y) - {holdout} + i AS t",
        *(f"get(refits.{term}, i) AS {term}" for term in TERMS),
        "get(y, t) AS actual",
        "get(y, t - 1) AS naive",
        f"{to_views('get(x, t - 1) + step')} AS forecast",
        f"{scores.percentage_error('forecast')} AS ape",
    )


def horizon_backtest(
    validated: DataFrame, keys: Sequence[str], days_ahead: int, holdout: int
) -> DataFrame:
    """Refit before each of the last ``holdout`` days and forecast up to ``days_ahead`` days or the end of the series.

    Returns one row per forecast: its ``horizon``, ``error`` on the scale of ``x`` and predicted error ``variance``.
    """

    def backtest_horizons(x):
        refits = arima_fit.estimate_prefixes(
            [np.diff(values[:-1]) for values in x], holdout
        )
        mu, phi, theta, step, sigma2 = refits[..., None]
        decay = phi ** np.arange(days_ahead)
        recent = np.array(
            [
                np.append(values[-holdout - 1 :], np.full(days_ahead - 1, np.nan))
                for values in x
            ]
        )
        windows = sliding_window_view(recent, days_ahead + 1, axis=1)
        error = (
            windows[..., :1]
            + np.cumsum(mu + (step - mu) * decay, axis=2)
            - windows[..., 1:]
        )
        variance = sigma2 * np.cumsum(
            (1 + (phi + theta) * (decay.cumsum(axis=2) - decay)) ** 2, axis=2
        )
        return {
            "error": error.reshape(len(x), -1),
            "variance": variance.reshape(len(x), -1),
        }

    schema = "error array<double>, variance array<double>"
    results = validated.withColumn(
        "found",
        apply_batched_kernel(
            backtest_horizons, schema, "x", cells_per_call=250_000 // holdout
        ),
    )
    forecasts = results.selectExpr(
        *keys, "found", "posexplode_outer(found.error) AS (i, error)"
    ).dropna(subset="error")
    return forecasts.selectExpr(
        *keys,
        f"i % {days_ahead} + 1 AS horizon",
        "error",
        "found.variance[i] AS variance",
    )


def search_orders(validated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Grid-search ARIMA(p,1,q) with drift for p and q from 0 to 2. ``is_best`` flags each series' lowest-AIC order."""

    def fit_orders(x):
        return arima_orders.fit_all([np.diff(values) for values in x])

    field_names = ("p", "q", "mu", "ar_1", "ar_2", "ma_1", "ma_2", "loglik")
    schema = ", ".join(
        f"{name} array<{'int' if name in ('p', 'q') else 'double'}>"
        for name in field_names
    )
    aic = scores.information_criteria("loglik", "fits.p[i] + fits.q[i] + 2", "n_obs")[
        "aic"
    ]
    fits = validated.withColumn(
        "fits", apply_batched_kernel(fit_orders, schema, "x", cells_per_call=75_000)
    ).selectExpr(
        *keys,
        "array_size(x) - 1 AS n_obs",
        "fits",
        f"transform(fits.loglik, (loglik, i) -> {aic}) AS aics",
    )
    # Orders are sorted by p and then q, so AIC ties resolve to the smallest order.
    return fits.selectExpr("*", "posexplode(fits.p) AS (i, p)").selectExpr(
        *keys,
        "p",
        "fits.q[i] AS q",
        "n_obs",
        "fits.mu[i] AS mu",
        "slice(array(fits.ar_1[i], fits.ar_2[i]), 1, p) AS ar",
        "slice(array(fits.ma_1[i], fits.ma_2[i]), 1, q) AS ma",
        "fits.loglik[i] AS loglik",
        "aics[i] AS aic",
        "i + 1 = array_position(aics, array_min(aics)) AS is_best",
    )


def walk_forward_with_order_selection(
    validated: DataFrame, keys: Sequence[str], holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Select each series' order by AIC on pre-holdout data, then refit for each ``holdout`` day and one future day.

    Returns one row per series and day ``t``, with the ``aics`` of all orders, the selected ``p`` and ``q``, the ``mu``,
    ``ar`` and ``ma`` refitted for that day, ``actual``, ``forecast``, its error ``ape`` and the ARIMA(1,1,1) baseline
    error ``plain_ape``. The future day has no actual value or errors. A series with null ``x`` produces no rows.
    """
    terms = ("mu", *arima_orders.COEFFICIENTS, "step")

    def backtest_orders(x):
        differences = [np.diff(values) for values in x]
        fits = arima_orders.fit_all([d[: len(d) - holdout] for d in differences])
        aics = 2 * (fits["p"] + fits["q"] + 2 - fits["loglik"])
        best_order_indices = aics.argmin(axis=1)
        batches = split_into_batches(differences, 250_000 // (holdout + 1))
        baseline_fits = np.hstack(
            [
                arima_fit.estimate_prefixes(differences[batch], holdout + 1)
                for batch in batches
            ]
        )
        refits = np.empty((len(terms), len(x), holdout + 1))
        for order_index in np.unique(best_order_indices):
            series_indices = np.flatnonzero(best_order_indices == order_index)
            group_differences = [differences[i] for i in series_indices]
            order = arima_orders.ORDERS[order_index]
            refits[:, series_indices] = arima_orders.fit_prefixes(
                group_differences, order, baseline_fits[:, series_indices]
            )
        p, q = np.transpose(arima_orders.ORDERS)[:, best_order_indices]
        return {
            "aics": aics,
            "p": p,
            "q": q,
            "plain_step": baseline_fits[3],
            **dict(zip(terms, refits)),
        }

    schema = ", ".join(
        [
            "p int",
            "q int",
            *(f"{name} array<double>" for name in ("aics", "plain_step", *terms)),
        ]
    )
    max_cells = arima_orders.CELLS_PER_REFIT // (
        holdout // arima_orders.DAYS_PER_SEARCH + 1
    )
    fits = validated.withColumn(
        "fits",
        apply_batched_kernel(backtest_orders, schema, "x", cells_per_call=max_cells),
    )
    return fits.selectExpr("*", "posexplode(fits.step) AS (i, step)").selectExpr(
        *keys,
        f"size(y) - {holdout} + i AS t",
        *("fits.aics", "fits.p", "fits.q", "fits.mu[i] AS mu"),
        "slice(array(fits.ar_1[i], fits.ar_2[i]), 1, fits.p) AS ar",
        "slice(array(fits.ma_1[i], fits.ma_2[i]), 1, fits.q) AS ma",
        "get(y, t) AS actual",
        "exp(x[t - 1] + step) AS forecast",
        f"{scores.percentage_error('forecast')} AS ape",
        f"{scores.percentage_error('exp(x[t - 1] + fits.plain_step[i])')} AS plain_ape",
    )
