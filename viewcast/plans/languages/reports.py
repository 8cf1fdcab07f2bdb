"""Language study reports computed from the wide table.

A language's series is its total views divided by its row count, with nulls treated as 0. The model is
ARIMA(1,1,1) with drift, fitted to the log of that series. Callers can override ``languages`` and
``holdout``, and select the site through the session config (``viewcast.session.SITE_CONFIG_KEY``).
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.functions.page_keys import (
    REPORTED_LANGUAGES,
    STUDIED_LANGUAGES,
    extract_channel,
)
from viewcast.operators import arima, diagnostics, evaluation, traffic
from viewcast.operators.grouping import repartition_by_keys
from viewcast.operators.series import HOLDOUT_DAYS, MEAN_WINDOW
from viewcast.plans.languages.study import LanguageStudy
from viewcast.sources.tables import read_table, read_wide
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import materialize, new_temp_path, publish_reports


def language_daily_means(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = REPORTED_LANGUAGES
) -> DataFrame:
    """Return the mean daily views per page for each language, with chart labels."""
    daily = _build_study(spark, data_dir, languages).daily_means()
    return traffic.with_label(daily, read_table(spark, data_dir, "language_labels"))


def language_holdout_series(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = STUDIED_LANGUAGES,
    holdout: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return each language's model input: day index, log, log difference and holdout flag."""
    return _build_study(spark, data_dir, languages, holdout).model_input()


def language_rolling_stats(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = STUDIED_LANGUAGES
) -> DataFrame:
    """Compute the rolling 22-day mean and 12-day standard deviation, which are flat for a stationary series."""
    return _build_study(spark, data_dir, languages).rolling_stats()


def language_stationarity_report(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = STUDIED_LANGUAGES
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series and its log difference at the 1% significance level."""
    return _build_study(spark, data_dir, languages).stationarity()


def language_correlogram(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = STUDIED_LANGUAGES
) -> DataFrame:
    """Compute the ACF and PACF of the log differences up to lag 30, for model order selection."""
    return _build_study(spark, data_dir, languages).correlogram()


def language_cross_correlation(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = REPORTED_LANGUAGES
) -> DataFrame:
    """Compute the cross-correlation between languages at leads and lags of up to 7 days."""
    validated = _build_study(spark, data_dir, languages).screened()
    return diagnostics.cross_correlation(validated, "language", languages)


def language_arima_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    languages: Sequence[str] = STUDIED_LANGUAGES,
) -> DataFrame:
    """Return each language's model coefficients and goodness of fit. Writes ``models`` and ``fitted_values``."""
    study = _build_study(spark, data_dir, languages)
    study = LanguageStudy(materialize(study.means, "means"), study.days)
    out_dir = out_dir or new_temp_path(spark, "language-models")
    models = publish_reports(
        out_dir, models=study.models(), fitted_values=study.fitted_values()
    )["models"]
    return models.select(
        "language",
        "status",
        "n_obs",
        *arima.TERMS,
        "sigma2",
        "loglik",
        "aic",
        "bic",
        "hqic",
        "rss",
    )


def language_arima_fitted(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = STUDIED_LANGUAGES
) -> DataFrame:
    """Return the observed log differences and the model's in-sample one-step predictions."""
    return _build_study(spark, data_dir, languages).fitted_values()


def language_arima_summary(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = STUDIED_LANGUAGES
) -> DataFrame:
    """Return each model's coefficient table: standard errors, significance, confidence intervals and roots."""
    return _build_study(spark, data_dir, languages).model_summary()


def language_next_day_forecast(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = REPORTED_LANGUAGES
) -> DataFrame:
    """Forecast next-day mean views per page for each language that can be modelled, with a 95% prediction interval."""
    study = _build_study(spark, data_dir, languages)
    forecast_date = F.lit(study.days[-1] + timedelta(days=1)).alias("ds")
    forecasts = arima.forecast(arima.fit(study.screened()), days_ahead=1)
    return forecasts.select(
        "language", forecast_date, "forecast", "lower_95", "upper_95"
    )


def language_walk_forward(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = STUDIED_LANGUAGES,
    holdout: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return the walk-forward forecast and error for each holdout day, refitting the model on the preceding days."""
    backtest = (
        _build_study(spark, data_dir, languages, holdout)
        .backtest()
        .filter("status = 'ok'")
    )
    return evaluation.with_mean_error(
        backtest.select("language", "ds", "t", "actual", "forecast", "ape"),
        ["language"],
    )


def language_forecast_overlay(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = STUDIED_LANGUAGES,
    holdout: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return the full history with the holdout forecasts aligned to their target dates."""
    study = _build_study(spark, data_dir, languages, holdout)
    return study.overlay(study.backtest())


def language_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = STUDIED_LANGUAGES,
    holdout: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return each language's MAPE and accuracy over the holdout period, with chart labels."""
    study = _build_study(spark, data_dir, languages, holdout)
    labelled = traffic.with_label(
        study.scores(study.backtest()), read_table(spark, data_dir, "language_labels")
    )
    return labelled.select(
        "language", "label", "status", "n_scored", "mape", "accuracy"
    )


def segment_forecast_skill(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Backtest each language and access channel. ``skill`` is the improvement over the naive previous-day forecast."""
    rows, days = traffic.filter_languages(read_wide(spark, data_dir))
    keys = ("language", "channel")
    means = traffic.mean_series(
        WideTable(rows.withColumn("channel", extract_channel(F.col("page"))), days),
        *keys,
    )
    study = LanguageStudy(repartition_by_keys(means, *keys), days, keys, holdout)
    return study.scores(study.backtest()).select(
        *keys, "status", "mape", "naive_mape", "skill"
    )


def top_down_page_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each language's next-day forecast to its pages by their share of views over the last 22 days."""
    rows, days = traffic.filter_languages(
        read_wide(spark, data_dir), REPORTED_LANGUAGES
    )
    non_null_pages = rows.filter(F.isnotnull("page"))
    window_days = min(MEAN_WINDOW, len(days))
    recent_views = F.expr(vectors.total(f"slice(views, -{window_days}, {window_days})"))
    totals = traffic.daily_sums(WideTable(non_null_pages, days), "language").withColumn(
        "language_recent", recent_views
    )
    models = (
        LanguageStudy(totals.withColumnRenamed("views", "y"), days)
        .models()
        .filter("status = 'ok'")
    )
    pages = non_null_pages.groupBy("page", "language").agg(
        F.sum(recent_views).alias("recent")
    )
    share = F.col("recent") / F.col("language_recent")
    # The models are safe to broadcast: there is at most one row per reported language.
    return pages.join(F.broadcast(models), "language").select(
        "page",
        "language",
        F.lit(days[-1] + timedelta(days=1)).alias("ds"),
        share.alias("share"),
        F.col("forecast").alias("language_forecast"),
        (share * F.col("forecast")).alias("forecast"),
    )


def _build_study(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str],
    holdout: int = HOLDOUT_DAYS,
) -> LanguageStudy:
    wide = traffic.filter_languages(read_wide(spark, data_dir), languages)
    return LanguageStudy(
        traffic.mean_series(wide, "language"), wide.days, holdout=holdout
    )
