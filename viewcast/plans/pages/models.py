"""Fit models to the tracked pages and evaluate their goodness of fit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import arima, diagnostics, regression, traffic
from viewcast.plans.pages.inputs import read_filled_series, read_screened_series
from viewcast.sources.workspace import new_temp_path, save

SIGNIFICANCE_LEVEL = 0.05


def page_arima_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ARIMA(1,1,1) with drift to each page, or give the reason for skipping it in ``status``. Writes ``models``."""
    models = arima.fit(
        read_screened_series(spark, data_dir, steady_growth="constant_growth")
    ).drop("x", "y")
    saved_models = save(
        models, f"{out_dir or new_temp_path(spark, 'page-models')}/models"
    )
    return saved_models.select(
        "page", "status", "n_obs", "last_log", *arima.TERMS, "sigma2", "loglik", "aic"
    )


def page_arima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-sample one-step predictions, residuals and residual sum of squares of each page's model."""
    predictions = arima.predict_in_sample(
        read_screened_series(spark, data_dir)
    ).withColumn("ds", F.date_add("first_ds", "t"))
    return predictions.select(
        "page", "ds", "observed", *arima.TERMS, "fitted", "residual", "rss"
    )


def page_residual_whiteness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ljung-Box test on each model's residuals. A large ``acf_7`` suggests unmodelled weekly seasonality."""
    valid_pages = read_screened_series(
        spark, data_dir, diagnostics.MIN_CORRELOGRAM_DAYS
    ).filter("status = 'ok'")
    models = arima.fit(
        valid_pages, residual_lags=diagnostics.MAX_LAG
    ).withColumnRenamed("residual_acf", "acf")
    return diagnostics.ljung_box(models, "acf", fitted_terms=2).selectExpr(
        "page",
        "n_obs",
        *arima.TERMS,
        "acf[7] AS acf_7",
        "q_stat",
        "p_value",
        f"p_value >= {SIGNIFICANCE_LEVEL} AS is_white",
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine ARIMA orders per page and flag the one with the lowest AIC."""
    return arima.search_orders(read_screened_series(spark, data_dir), ["page"])


def pooled_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one autoregression per language, pooled across all its pages, for use on pages with little history."""
    return regression.fit_pooled_autoregression(
        traffic.with_language(read_filled_series(spark, data_dir)), ["language"]
    )
