"""Read the tracked pages' daily rows as either zero-filled or validated series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewcast.operators import series
from viewcast.sources.tables import read_table

# Exclusive training cutoff for models that are trained once and then monitored.
MONITORING_START = date(2016, 9, 23)


def read_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each page's series from its first to its last day, filling days that lack a valid count with 0."""
    return series.build_zero_filled_series(read_table(spark, data_dir, "page_daily"))


def read_screened_series(
    spark: SparkSession, data_dir: str, min_days: int = series.MIN_DAYS, **options
) -> DataFrame:
    """Read each page's raw series and validate it with ``series.validate_series``.

    The ``status`` column indicates whether the series can be modelled without cleaning.
    """
    return series.validate_series(
        series.build_raw_series(read_table(spark, data_dir, "page_daily")),
        min_days,
        **options
    )
