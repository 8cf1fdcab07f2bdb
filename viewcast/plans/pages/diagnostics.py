"""Descriptive statistics and diagnostic tests for each tracked page's series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import diagnostics, gaps, series, structure
from viewcast.plans.pages.inputs import read_filled_series, read_screened_series
from viewcast.sources.tables import read_table


def page_series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages can be modelled without cleaning, and the data quality issues in the rest."""
    return series.check_series_quality(read_table(spark, data_dir, "page_daily"))


def page_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 22-day rolling mean and 12-day rolling standard deviation for every page."""
    page_days = series.explode_days(read_filled_series(spark, data_dir))
    return page_days.select(
        "page", "ds", "t", F.expr("y[t] AS y"), *series.rolling_columns()
    )


def page_holdout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's model input: day index, log, log difference and a holdout flag for its last 100 days."""
    page_days = series.explode_days(read_filled_series(spark, data_dir))
    return page_days.select(
        "page", "ds", "t", F.expr("y[t] AS y"), *series.modelling_columns()
    )


def page_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each valid page's views and their log difference."""
    validated = read_screened_series(spark, data_dir).selectExpr(
        "page", "status", "IF(status = 'ok', y, NULL) AS y"
    )
    return diagnostics.stationarity(
        series.with_transforms(validated), ["page", "transform", "status"]
    )


def page_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF and PACF of each valid page's log difference up to lag 30."""
    return diagnostics.correlogram(
        read_screened_series(spark, data_dir, diagnostics.MIN_CORRELOGRAM_DAYS),
        ["page"],
    )


def page_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a page's views are more than three standard deviations above its recent mean."""
    return structure.detect_spikes(read_filled_series(spark, data_dir))


def page_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts where a page's traffic at least doubled or halved for three weeks or more."""
    return structure.detect_level_shifts(read_filled_series(spark, data_dir))


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each page's ln(1 + views) into additive trend, weekly seasonal and remainder components."""
    return structure.weekly_decomposition(read_filled_series(spark, data_dir))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's series with missing days interpolated instead of zero-filled."""
    return gaps.interpolate(
        series.build_nullable_series(read_table(spark, data_dir, "page_daily"))
    )
