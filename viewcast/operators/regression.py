"""Pooled linear models trained across all pages.

Spark aggregates the training examples into sums of cross-products, a few dozen values per model regardless
of the number of examples. Only these sufficient statistics are passed to the solver.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import scores, windows
from viewcast.functions.batched import apply_batched_kernel
from viewcast.kernels import normal_equations
from viewcast.operators.grouping import aggregate_by
from viewcast.operators.series import (
    HOLDOUT_DAYS,
    MIN_DAYS,
    LOG1P_EXPR,
    PAGE_KEYS,
    explode_days,
)

DAILY_CHANGE_EXPR = "x[t] - x[t - 1]"
# Recent levels are expressed relative to the previous day, so one model fits pages of any traffic volume.
SHARED_FEATURES = {
    "intercept": "1D",
    "two_days_ago": "x[t - 2] - x[t - 1]",
    "week_median": f"{windows.median('x', 't - 1', 7)} - x[t - 1]",
    "fortnight_mean": f"{windows.mean('x', 't - 1', 14)} - x[t - 1]",
    "same_weekday_mean": "(x[t - 7] + x[t - 14] + x[t - 21] + x[t - 28]) / 4 - x[t - 1]",
    "weekend_begins_or_ends": "CASE weekday(ds) WHEN 5 THEN 1D WHEN 0 THEN -1D ELSE 0D END",
    # A zero often indicates missing data, after which the page returns to its previous level.
    "zero_yesterday": "IF(x[t - 1] = 0, x[t - 7], 0)",
    "zero_two_days_ago": "IF(x[t - 2] = 0, x[t - 1], 0)",
}


def fit_least_squares(
    examples: DataFrame, keys: Sequence[str], features: dict[str, str], target: str
) -> DataFrame:
    """Fit OLS per group, returning one row per ``term`` with ``coef``, ``n_examples``, ``rmse`` and ``is_unique``.

    ``features`` and ``target`` are SQL expressions. If the solution is not unique, ``coef`` is the minimum-norm one.
    """
    n_columns = len(features) + 1
    columns = examples.selectExpr(
        *keys,
        *(f"{expr} AS v{i}" for i, expr in enumerate([*features.values(), target])),
    )
    products = ", ".join(
        f"sum(v{i} * v{j})" for i in range(n_columns) for j in range(i, n_columns)
    )
    moments = aggregate_by(
        columns, keys, "count(*) AS n_examples", f"array({products}) AS products"
    )

    def solve(groups):
        solutions = [normal_equations.solve(sums, n_columns) for sums in groups]
        return dict(zip(("coefs", "squares", "is_unique"), zip(*solutions)))

    fit = apply_batched_kernel(
        solve, "coefs array<double>, squares double, is_unique boolean", "products"
    )
    fitted = moments.filter("n_examples > 0").withColumn("fit", fit)
    return fitted.select(
        *keys,
        F.explode(F.map_from_arrays(F.lit(list(features)), "fit.coefs")).alias(
            "term", "coef"
        ),
        "n_examples",
        F.expr("sqrt(fit.squares / n_examples) AS rmse"),
        "fit.is_unique",
    )


def fit_pooled_autoregression(
    series: DataFrame, keys: Sequence[str], lags: int = 7, holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Regress the daily change in ln(1 + y) on its previous ``lags`` values for each group of series.

    The last ``holdout`` days of each series are excluded. Results are null if the solution is not unique.
    """
    examples = explode_days(
        series.selectExpr("*", f"{LOG1P_EXPR} AS x"), start=lags + 1, skip_last=holdout
    )
    features = {"intercept": "1D"} | {
        f"lag_{lag}": f"x[t - {lag}] - x[t - {lag + 1}]" for lag in range(1, lags + 1)
    }
    return fit_least_squares(examples, keys, features, DAILY_CHANGE_EXPR).selectExpr(
        *keys,
        "term",
        "IF(is_unique, coef, NULL) AS coef",
        "n_examples",
        "IF(is_unique, rmse, NULL) AS rmse",
    )


def train_shared_model(series: DataFrame, cutoff_date: date) -> DataFrame:
    """Train one model of the daily change in ln(1 + y) across all series, using days before ``cutoff_date``."""
    examples = _forecastable_days(series).filter(F.col("ds") < cutoff_date)
    return fit_least_squares(examples, [], SHARED_FEATURES, DAILY_CHANGE_EXPR)


def apply_shared_model(
    series: DataFrame, model: DataFrame, start: date, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Return one-day-ahead forecasts from ``start`` onward, with the ``actual`` views and the ``naive`` forecast.

    An empty model (no training data) falls back to the naive forecast, which is the previous day's views.
    """
    coefs = dict(model.select("term", "coef").collect())
    terms = (
        f"{coefs[term]!r}D * ({feature})"
        for term, feature in SHARED_FEATURES.items()
        if term in coefs
    )
    days = _forecastable_days(series, f"datediff(DATE '{start}', first_ds)")
    predictions = days.selectExpr(
        "*", f"{' + '.join(['x[t - 1]', *terms])} AS expected"
    )
    forecast_expr = f"{scores.from_log1p('expected')} AS forecast"
    return predictions.selectExpr(
        *keys, "ds", "y[t] AS actual", "y[t - 1] AS naive", forecast_expr
    )


def holdout_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and naive forecasts on the ln(1 + views) scale."""
    errors = (
        F.avg((F.log1p(name) - F.log1p("actual")) ** 2).alias(f"{name}_error")
        for name in ("forecast", "naive")
    )
    return forecasts.agg(F.count("*").alias("n_days"), *errors)


def _forecastable_days(series: DataFrame, start: str | int = 0) -> DataFrame:
    return explode_days(
        series.selectExpr("*", f"{LOG1P_EXPR} AS x"), f"greatest({MIN_DAYS}, {start})"
    )
