"""Page view breakdowns by language, page, article and access channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.functions.page_keys import REPORTED_LANGUAGES
from viewcast.operators import distribution, rankings, traffic
from viewcast.sources.tables import read_table, read_wide
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import materialize


def pages_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per language, including language codes excluded from the reports (``is_kept`` is false)."""
    counts_df = traffic.count_pages(
        traffic.with_language(
            read_table(spark, data_dir, "traffic_wide").select("page")
        )
    )
    labelled_df = traffic.with_label(
        counts_df, read_table(spark, data_dir, "language_labels")
    )
    return labelled_df.select(
        "language",
        "label",
        "n_pages",
        F.col("language").isin(*REPORTED_LANGUAGES).alias("is_kept"),
    )


def page_substring_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose page key contains a language code as a substring.

    A substring match does not identify a page's language: ``en`` also matches ``all-agents``.
    """
    totals_df = traffic.with_total_views(read_wide(spark, data_dir).rows)
    return traffic.match_page_substrings(totals_df, REPORTED_LANGUAGES).select(
        "needle", "page", "total_views"
    )


def page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's observed day count, total views and peak day, breaking ties by earliest date."""
    wide_df, days = traffic.filter_languages(read_wide(spark, data_dir))
    observed_df = wide_df.selectExpr(
        "*", f"filter(views, cell -> {vectors.nan_to_null('cell')} IS NOT NULL) AS seen"
    )
    return observed_df.selectExpr(
        "page",
        "language",
        "size(seen) AS n_days",
        f"{vectors.total('seen')} AS total_views",
        "array_max(seen) AS peak_views",
        f"{vectors.date_at(days, 'int(array_position(views, peak_views)) - 1')} AS peak_ds",
    )


def language_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows per language by total views."""
    return rankings.top_pages(_read_reported_traffic(spark, data_dir).rows)


def most_viewed_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed row for each language."""
    return rankings.top_pages(
        _read_reported_traffic(spark, data_dir).rows, count=1
    ).drop("rank")


def most_viewed_page_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series of each language's most viewed page, with its share of the language's views."""
    return rankings.top_page_series(_read_reported_traffic(spark, data_dir))


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed pages per language and day, with their previous day's rank."""
    pages_df, days = traffic.merge_duplicate_pages(
        _read_reported_traffic(spark, data_dir)
    )
    return rankings.daily_top(WideTable(materialize(pages_df, "pages"), days))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-growing pages per language and week, among those with at least 100 prior-week views."""
    return rankings.trending(_read_reported_traffic(spark, data_dir))


def language_jump_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that contribute most to each language's ten largest day-over-day changes."""
    return rankings.top_change_contributors(_read_reported_traffic(spark, data_dir))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each language's views are in a few pages, which skews its daily mean."""
    return distribution.concentration(
        traffic.with_language(read_wide(spark, data_dir).rows)
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of page views per language and day, which are robust to outliers."""
    return distribution.daily_quantiles(_read_reported_traffic(spark, data_dir))


def article_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's desktop, mobile and crawler views as separate columns."""
    return distribution.channel_mix(read_wide(spark, data_dir).rows)


def monthly_access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views by language, access channel and month, with subtotals and a grand total."""
    return distribution.monthly_rollup(
        traffic.filter_languages(read_wide(spark, data_dir))
    )


def _read_reported_traffic(spark: SparkSession, data_dir: str) -> WideTable:
    return traffic.filter_languages(read_wide(spark, data_dir), REPORTED_LANGUAGES)
