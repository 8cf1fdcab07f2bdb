"""Evaluation metrics for model forecasts and baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.functions import scores, windows
from viewcast.operators.grouping import aggregate_by
from viewcast.operators.series import (
    HOLDOUT_DAYS,
    MIN_DAYS,
    MEAN_WINDOW,
    PAGE_KEYS,
    explode_days,
)


def score(backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_scored``, ``mape``, ``accuracy``, ``naive_mape`` and ``skill`` per series, over days with views."""
    naive_mape = f"avg({scores.percentage_error('naive')}) AS naive_mape"
    means = aggregate_by(
        backtest, keys, "count(ape) AS n_scored", "avg(ape) AS mape", naive_mape
    )
    return means.selectExpr(
        "*",
        f"{scores.accuracy('mape')} AS accuracy",
        "1 - try_divide(mape, naive_mape) AS skill",
    )


def calibration_metrics(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each forecast's log-scale ``error`` and predicted ``variance`` into ``n_forecasts``, ``mape``, the
    ``coverage`` of the 95% prediction intervals, and the ``width_factor`` that would scale them to 95% coverage.
    """
    return aggregate_by(
        forecasts.selectExpr(
            "*", f"try_divide(abs(error), {scores.Z_95} * sqrt(variance)) AS reach"
        ),
        keys,
        "count(*) AS n_forecasts",
        "avg(100 * abs(expm1(error))) AS mape",
        "avg(int(reach <= 1)) AS coverage",
        "approx_percentile(reach, 0.95) AS width_factor",
    )


def with_mean_error(backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' ``mean_ape`` to its daily error rows."""
    return backtest.withColumn("mean_ape", F.avg("ape").over(Window.partitionBy(*keys)))


def overlay(history: DataFrame, backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the backtest ``forecast`` onto each day of ``history``."""
    return history.join(backtest.select(*keys, "t", "forecast"), [*keys, "t"], "left")


def baseline_forecasts(origin: str, horizon: str | int = 1) -> dict[str, str]:
    """Return SQL for four baseline forecasts of ``y``, up to a week after position ``origin``."""
    return {
        "previous_day": f"double(get(y, {origin}))",
        "previous_week": f"double(get(y, {origin} + {horizon} - 7))",
        f"mean_{MEAN_WINDOW}": windows.mean("y", origin, MEAN_WINDOW),
        f"median_{MEAN_WINDOW}": windows.median("y", origin, MEAN_WINDOW),
    }


def unpivot_forecasts(
    df: DataFrame, id_cols: Sequence[str], forecasts: dict[str, str], label_col: str
) -> DataFrame:
    """Stack the named forecasts into one row each. Unlike ``unpivot``, this preserves partitioning and avoids a shuffle."""
    pairs = ", ".join(f"'{name}', {forecast}" for name, forecast in forecasts.items())
    return df.selectExpr(
        *id_cols, f"stack({len(forecasts)}, {pairs}) AS ({label_col}, forecast)"
    )


def baseline_scores(
    series: DataFrame, keys: Sequence[str] = PAGE_KEYS, holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score one-day-ahead ``baseline_forecasts`` over the last ``holdout`` days, skipping series that are too short."""
    eligible_series = series.filter(f"size(y) >= {MIN_DAYS + holdout}")
    baselines = baseline_forecasts("t - 1")
    days = explode_days(eligible_series, f"size(y) - {holdout}")
    forecasts = unpivot_forecasts(
        days.selectExpr("*", "y[t] AS actual"), [*keys, "actual"], baselines, "method"
    )
    errors = forecasts.selectExpr(
        "*",
        "forecast - actual AS error",
        f"{scores.percentage_error('forecast')} AS ape",
    )
    means = aggregate_by(
        errors,
        [*keys, "method"],
        "count(ape) AS n_scored",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
        "avg(ape) AS mape",
    )
    return means.selectExpr("*", f"{scores.accuracy('mape')} AS accuracy")
