"""Diagnostics, model fitting and backtesting for any table of mean series that share a calendar."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.operators import arima, diagnostics, evaluation, series, traffic
from viewcast.sources.workspace import publish_reports

# Shorter series have too few differenced observations to estimate the model's four parameters.
MIN_TRAINING_DAYS = 6


@dataclass(frozen=True)
class LanguageStudy:
    """Diagnostics, ARIMA models and backtests for a set of daily series.

    ``means`` has one row per series: the ``keys`` columns, ``n_pages`` and an array ``y`` aligned with ``days``.
    ``test_percent`` is the significance level of the stationarity test, in percent: 1, 5 or 10.
    """

    means: DataFrame
    days: tuple[date, ...]
    keys: tuple[str, ...] = ("language",)
    holdout: int = series.HOLDOUT_DAYS
    steady_growth: str | None = None
    mean_window: int = series.MEAN_WINDOW
    std_window: int = series.STD_WINDOW
    max_lag: int = diagnostics.MAX_LAG
    test_percent: int = 1

    def daily_means(self) -> DataFrame:
        daily = traffic.by_day(self.means, self.days, "y")
        return daily.selectExpr(*self.keys, "ds", "t", "n_pages", "y AS mean_views")

    def model_input(self) -> DataFrame:
        """Return each day's value, log, log difference and holdout flag."""
        daily = traffic.by_day(self.means, self.days)
        return daily.select(
            *self.keys,
            "ds",
            "t",
            F.expr("y[t] AS y"),
            *series.modelling_columns(self.holdout),
        )

    def rolling_stats(self) -> DataFrame:
        """Compute the rolling mean and standard deviation of the level and the log difference.

        The log difference starts one day later than the level.
        """
        daily = traffic.by_day(series.with_transforms(self.means), self.days)
        valid_days = daily.selectExpr(
            "*", f"t + size(y) - {len(self.days)} AS at"
        ).filter("at >= 0")
        rolling_cols = series.rolling_columns("at", self.mean_window, self.std_window)
        return valid_days.select(
            *self.keys, "transform", "ds", "t", F.expr("y[at] AS value"), *rolling_cols
        )

    def stationarity(self) -> DataFrame:
        transformed = series.with_transforms(self.means)
        return diagnostics.stationarity(
            transformed, [*self.keys, "transform"], self.test_percent
        )

    def correlogram(self) -> DataFrame:
        validated = series.validate_series(self.means, least_days=self.max_lag + 2)
        return diagnostics.correlogram(validated, self.keys, self.max_lag).filter(
            F.isnotnull("acf")
        )

    def models(self) -> DataFrame:
        """Fit a model to each series and add its next-day ``forecast``."""
        return (
            arima.fit(self.screened())
            .withColumn("forecast", F.expr(f"exp({arima.expected_log(1)})"))
            .drop("x", "y")
        )

    def fitted_values(self) -> DataFrame:
        """Return each day's observed log difference, in-sample one-step prediction and residual."""
        predictions = self._dated(arima.predict_in_sample(self.screened()))
        return predictions.select(
            *self.keys, "ds", "t", "observed", "fitted", "residual"
        )

    def model_summary(self) -> DataFrame:
        return arima.summarise_coefficients(self.screened(), self.keys)

    def backtest(self) -> DataFrame:
        """Run ``arima.walk_forward`` and add dates. A series that cannot be modelled gets a single ``status`` row."""
        return self._dated(
            arima.walk_forward(self.screened(self.holdout), self.holdout)
        )

    def overlay(self, backtest: DataFrame) -> DataFrame:
        history = self.model_input().withColumnRenamed("y", "actual")
        combined = evaluation.overlay(history, backtest, self.keys)
        return combined.select(*self.keys, "ds", "t", "actual", "is_test", "forecast")

    def scores(self, backtest: DataFrame) -> DataFrame:
        return evaluation.score(backtest, [*self.keys, "status", "n_pages"])

    def deliver(self, out_dir: str, **extra_reports: DataFrame) -> DataFrame:
        """Write the study's reports and any ``extra_reports``, then return the ``accuracy`` report.

        The study's reports are ``rolling_stats``, ``stationarity``, ``correlogram``, ``models``, ``model_summary``,
        ``fitted_values``, ``backtest`` (all holdout forecasts), ``overlay`` (those forecasts combined with the
        history) and ``accuracy``.
        """
        backtest = publish_reports(
            out_dir,
            backtest=evaluation.with_mean_error(self.backtest(), self.keys),
            **extra_reports,
            rolling_stats=self.rolling_stats(),
            stationarity=self.stationarity(),
            correlogram=self.correlogram(),
            models=self.models(),
            model_summary=self.model_summary(),
            fitted_values=self.fitted_values(),
        )["backtest"]
        accuracy = self.scores(backtest).select(
            *self.keys, "status", "n_pages", "n_scored", "mape", "accuracy"
        )
        return publish_reports(
            out_dir, accuracy=accuracy, overlay=self.overlay(backtest)
        )["accuracy"]

    def screened(self, holdout: int = 0) -> DataFrame:
        return series.validate_series(
            self.means, MIN_TRAINING_DAYS, holdout, steady_growth=self.steady_growth
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("ds", F.expr(vectors.date_at(self.days, "t")))
