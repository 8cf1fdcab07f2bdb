"""Week-ahead forecasting with weekly seasonal models, and model selection by backtesting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcast.functions import scores
from viewcast.functions.batched import apply_batched_kernel
from viewcast.kernels import weekly
from viewcast.kernels.weekly import DAYS_PER_WEEK
from viewcast.operators import arima
from viewcast.operators.evaluation import unpivot_forecasts, baseline_forecasts
from viewcast.operators.series import MIN_DAYS, LOG1P_EXPR, PAGE_KEYS, validate_series

MIN_SEASONAL_DAYS = 62


def seasonal_arima_model(x: Column) -> Column:
    """Fit ARIMA(1,1,1)(0,1,1) with period 7 by conditional least squares; ``path`` is the seven-day forecast of ``x``."""

    def fit_seasonal_arima(values):
        return weekly.seasonal_arima(values, DAYS_PER_WEEK)

    return apply_batched_kernel(
        fit_seasonal_arima,
        "phi double, theta double, theta_7 double, sse double, path array<double>",
        x,
    )


def holt_winters_model(x: Column) -> Column:
    """Fit additive Holt-Winters smoothing by least squares; ``path`` is the seven-day forecast of ``x``."""

    def fit_holt_winters(values):
        return weekly.holt_winters(values, DAYS_PER_WEEK)

    return apply_batched_kernel(
        fit_holt_winters,
        "alpha double, beta double, gamma double, sse double, path array<double>",
        x,
    )


def forecast_seasonal_arima_week(
    validated_series: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Fit a seasonal ARIMA model to each ``x`` = ln(y) and return its parameters and seven-day forecast."""
    return _forecast_next_week(
        validated_series, keys, seasonal_arima_model(F.col("x")), scores.from_log
    )


def forecast_holt_winters_week(
    series: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Fit a Holt-Winters model to each ln(1 + y) and return its parameters and seven-day forecast."""
    x = F.expr(f"IF(size(y) >= {MIN_DAYS}, {LOG1P_EXPR}, NULL)")
    return _forecast_next_week(series, keys, holt_winters_model(x), scores.from_log1p)


def _forecast_next_week(
    series: DataFrame,
    keys: Sequence[str],
    model: Column,
    inverse_transform: Callable[[str], str],
) -> DataFrame:
    days = series.withColumn("model", model).selectExpr(
        "*", "posexplode(model.path) AS (ahead, value)"
    )
    forecast_expr = f"{inverse_transform('value')} AS forecast"
    return days.selectExpr(
        *keys,
        "first_ds + size(y) + ahead AS ds",
        "model.* EXCEPT (path)",
        forecast_expr,
    )


def candidate_forecasts(
    series: DataFrame, keys: Sequence[str] = PAGE_KEYS, backtest_weeks: int = 4
) -> DataFrame:
    """Return every model's forecasts for each of the last ``backtest_weeks`` weeks and for the coming week.

    ``weeks_back`` is 0 for the coming week, where ``actual`` is null. Each week's models are fitted only on
    earlier days (rolling origin). ``forecast`` is null if that history is too short or constant to fit the model.
    """
    n_folds_expr = (
        f"least({backtest_weeks}, greatest(int(size(y) / {DAYS_PER_WEEK}) - 1, 0))"
    )
    origins = series.selectExpr(
        *keys,
        "first_ds",
        "y AS truth",
        f"explode(sequence(0, {n_folds_expr})) AS weeks_back",
    )
    training = validate_series(
        origins.selectExpr(
            "*", f"slice(truth, 1, size(truth) - {DAYS_PER_WEEK} * weeks_back) AS y"
        ),
        allow_zero=True,
    )
    seasonal = seasonal_arima_model(
        F.expr(f"IF(size(x) >= {MIN_SEASONAL_DAYS}, x, NULL)")
    )
    fitted = arima.fit(training).withColumns(
        {"seasonal": seasonal, "smoothed": holt_winters_model(F.col("x"))}
    )
    forecast_exprs = baseline_forecasts("size(y) - 1", "ahead + 1") | {
        "arima": scores.from_log1p(arima.expected_log("ahead + 1")),
        "seasonal_arima": scores.from_log1p("seasonal.path[ahead]"),
        "holt_winters": scores.from_log1p("smoothed.path[ahead]"),
    }
    days = fitted.selectExpr(
        "*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS ahead"
    ).selectExpr(
        "*", "first_ds + size(y) + ahead AS ds", "get(truth, size(y) + ahead) AS actual"
    )
    return unpivot_forecasts(
        days, [*keys, "weeks_back", "ds", "actual"], forecast_exprs, "model"
    )


def rank_models(candidates: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Rank the models for each series, returning ``rank``, ``backtest_error`` and the ``coming_week`` forecast.

    The metric is the mean absolute error between ln(1 + forecast) and ln(1 + actual), which is robust to zero-view
    days and isolated spikes. Only models with forecasts for every week are ranked, so all are scored on the
    same days. A series that is too short to backtest falls back to the naive forecast (its last value).
    """
    coming_forecast = F.when(F.col("weeks_back") == 0, F.struct("ds", "forecast"))
    results = candidates.groupBy(*keys, "model").agg(
        F.count("actual").alias("n_backtest_days"),
        F.avg(F.abs(F.log1p("forecast") - F.log1p("actual"))).alias("backtest_error"),
        F.sort_array(F.collect_list(coming_forecast)).alias("coming_week"),
        (F.count_if(F.col("forecast") < float("inf")) == F.count("*")).alias(
            "complete"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("backtest_error", "model")
    )
    return results.filter("complete").drop("complete").withColumn("rank", rank)


def best_model_forecasts(
    ranked_models: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    best_forecasts = ranked_models.filter("rank = 1").select(
        "*", F.inline("coming_week")
    )
    return best_forecasts.select(
        *keys, "ds", "model", "n_backtest_days", "backtest_error", "forecast"
    )
