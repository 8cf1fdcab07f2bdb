"""Forecast daily views for individual pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import scores
from viewcast.operators import arima, series, traffic, weekly_forecasts
from viewcast.operators.grouping import repartition_if_few_files
from viewcast.plans.pages.inputs import read_filled_series, read_screened_series
from viewcast.sources.tables import read_wide
from viewcast.sources.workspace import new_temp_path, save


def page_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day views for every page in the wide table. The model uses ln(1 + views) to handle zeros."""
    pages, days = traffic.merge_duplicate_pages(read_wide(spark, data_dir))
    models = arima.fit(
        series.validate_series(
            repartition_if_few_files(pages, "page").withColumnRenamed("views", "y"),
            allow_zero=True,
        )
    )
    forecast_expr = f"{scores.from_log1p(arima.expected_log(1))} AS forecast"
    return models.selectExpr(
        "page", f"DATE '{days[-1]}' + 1 AS ds", "status", *arima.TERMS, forecast_expr
    )


def page_horizon_forecast(
    spark: SparkSession, data_dir: str, days_ahead: int = 30
) -> DataFrame:
    """Forecast the next ``days_ahead`` days for every valid page, with 95% prediction intervals."""
    forecasts = arima.forecast(
        arima.fit(read_screened_series(spark, data_dir)), days_ahead
    )
    ds = F.date_add("first_ds", F.col("n_obs") + F.col("horizon")).alias("ds")
    return forecasts.select(
        "page",
        "horizon",
        ds,
        *arima.TERMS,
        "sigma2",
        "forecast",
        "lower_95",
        "upper_95",
    )


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week for each valid page using ARIMA with weekly seasonality."""
    return weekly_forecasts.forecast_seasonal_arima_week(
        read_screened_series(spark, data_dir, weekly_forecasts.MIN_SEASONAL_DAYS)
    )


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week for each page using Holt-Winters exponential smoothing. Handles zeros and gaps."""
    return weekly_forecasts.forecast_holt_winters_week(
        read_filled_series(spark, data_dir)
    )


def best_model_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the next week for each page using the best of seven models, backtested on its last four weeks.

    Writes the ``leaderboard`` of all models and the ``forecasts`` of the selected models.
    """
    out_dir = out_dir or new_temp_path(spark, "best-models")
    candidates = weekly_forecasts.candidate_forecasts(
        read_filled_series(spark, data_dir)
    )
    leaderboard = save(
        weekly_forecasts.rank_models(candidates), f"{out_dir}/leaderboard"
    )
    return save(
        weekly_forecasts.best_model_forecasts(leaderboard), f"{out_dir}/forecasts"
    )
