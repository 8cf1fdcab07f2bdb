"""Batch reports on the hourly feed. Records are deduplicated, and incomplete records are excluded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewcast.functions.page_keys import REPORTED_LANGUAGES, STUDIED_LANGUAGES
from viewcast.operators import feed, feed_forecasts, key_repair, traffic
from viewcast.operators.grouping import aggregate_by
from viewcast.operators.series import HOLDOUT_DAYS
from viewcast.sources import export
from viewcast.sources.tables import read_calendar, read_table
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import materialize, new_temp_path, publish_reports, save


def sparse_language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's mean daily views per catalog page and their 22-day trend."""
    catalog_pages = traffic.with_language(
        read_table(spark, data_dir, "page_catalog"), REPORTED_LANGUAGES
    )
    return feed.language_trend(
        read_table(spark, data_dir, "view_log"),
        catalog_pages,
        read_calendar(spark, data_dir),
    )


def densify_page_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series for every catalog page, filling days that have no records with 0."""
    page_days = traffic.by_day(*_load_listed_pages(spark, data_dir), "views")
    return page_days.selectExpr(
        "page", "ds", "t", "zeroifnull(views) AS views", "views IS NULL AS is_filled"
    )


def log_to_wide_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog pages as wide CSV and return the lines. Writes the files, each with a header, to ``csv``."""
    pages, days = _load_listed_pages(spark, data_dir)
    lines = materialize(feed.to_csv_lines(pages), "lines")
    export.write_csv_lines(
        lines,
        export.format_header(days),
        f"{out_dir or new_temp_path(spark, 'export')}/csv",
    )
    return lines


def log_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving records change each language's daily total after the next day's 06:00 report."""
    return feed.restatement(read_table(spark, data_dir, "view_log"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the catalog: pages without records, unmatched keys and views predating page creation."""
    return feed.reconcile_with_catalog(
        read_table(spark, data_dir, "view_log"),
        read_table(spark, data_dir, "page_catalog"),
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each language's views by weekday (Monday is 1) and hour of day."""
    return feed.hour_of_week_profile(read_table(spark, data_dir, "view_log"))


def approx_active_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active pages per language over a trailing 22-day window."""
    return feed.estimate_active_pages(
        read_table(spark, data_dir, "view_log"),
        read_table(spark, data_dir, "calendar_days"),
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: pages that each account for at least 0.1% of their language's views."""
    return feed.find_heavy_hitters(read_table(spark, data_dir, "view_log"))


def feed_key_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every feed key missing from the catalog, with its matching page if the match is unambiguous.

    Writes the catalog pages' ``daily_views``, including recovered views, and quarantines unmatched records in
    ``set_aside``.
    """
    out_dir = out_dir or new_temp_path(spark, "key-repair")
    catalog = read_table(spark, data_dir, "page_catalog")
    deduplicated = (
        read_table(spark, data_dir, "view_log").filter(feed.IS_COMPLETE).distinct()
    )
    records = materialize(deduplicated.withColumnRenamed("page", "raw_page"), "records")
    key_totals = aggregate_by(
        records, ["raw_page"], "count(*) AS n_records", "sum(views) AS total_views"
    )
    catalog_keys = catalog.selectExpr("page AS raw_page", "page")
    matches = save(
        key_repair.match_keys(
            key_totals.join(catalog_keys, "raw_page", "anti"), catalog
        ),
        f"{out_dir}/matches",
    )
    daily = aggregate_by(
        records.selectExpr("*", "date(viewed_at) AS ds"),
        ["raw_page", "ds"],
        "sum(views) AS views",
    )
    resolved = daily.join(
        catalog_keys.union(matches.select(catalog_keys.columns).dropna()), "raw_page"
    )
    publish_reports(
        out_dir,
        daily_views=aggregate_by(resolved, ["page", "ds"], "sum(views) AS views"),
        set_aside=records.join(matches.filter("page IS NULL"), "raw_page", "semi"),
    )
    return matches


def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    languages: Sequence[str] = STUDIED_LANGUAGES,
    holdout: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Backtest the last ``holdout`` days on both the records received by 06:00 each day and the final data.

    Writes ``forecasts`` and ``errors``. The latter holds each language's MAPE on both bases, which shows the accuracy
    lost to late-arriving records.
    """
    out_dir = out_dir or new_temp_path(spark, "mornings")
    days = read_calendar(spark, data_dir)
    view_log = read_table(spark, data_dir, "view_log")
    first_day = min(days, default=date.today())
    backtest = feed_forecasts.backtest_as_of_report_hour(
        view_log, languages, first_day, days[-holdout:]
    )
    forecasts = save(backtest, f"{out_dir}/forecasts")
    mape_exprs = (
        f"avg(IF(basis = '{basis}', ape, NULL)) AS {basis}_mape"
        for basis in ("known", "final")
    )
    save(aggregate_by(forecasts, ["language"], *mape_exprs), f"{out_dir}/errors")
    return forecasts


def same_day_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each language's daily total at every hour of every day, using the records received so far."""
    return feed_forecasts.nowcast(
        read_table(spark, data_dir, "view_log"), read_calendar(spark, data_dir)
    )


def intermittent_page_forecast(
    spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the next-day view probability, expected views and error for all catalog pages, including sparse ones."""
    return feed_forecasts.forecast_intermittent(
        _load_listed_pages(spark, data_dir).rows, holdout=holdout
    )


def _load_listed_pages(spark: SparkSession, data_dir: str) -> WideTable:
    days = read_calendar(spark, data_dir)
    catalog_pages = read_table(spark, data_dir, "page_catalog").select("page")
    records = feed.clean_records(
        read_table(spark, data_dir, "view_log"), "page", "ds", "views"
    )
    return WideTable(feed.align_to_calendar(catalog_pages, records, "page", days), days)
