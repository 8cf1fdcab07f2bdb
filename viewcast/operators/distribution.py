"""Distribution of each language's views across pages, access channels and months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.functions.page_keys import extract_channel, parse_page_key
from viewcast.operators import traffic
from viewcast.operators.grouping import (
    aggregate_vectors,
    aggregate_by,
    with_running_totals,
)
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size is exact for up to this many values. Beyond that, its rank error is about 0.02%.
SKETCH_SIZE = 6000


def concentration(df: DataFrame) -> DataFrame:
    """Compute exact statistics of page totals per language: median, top 1% share, pages covering half the views, Gini."""
    totals = materialize(
        traffic.with_total_views(df).selectExpr("language", "total_views AS x"),
        "totals",
    )
    running_totals = with_running_totals(totals, "language", "x").selectExpr(
        "*",
        "n_all - n_below - n_equal AS n_above",
        "IF(sum_all > 0, x / sum_all, NULL) AS share",
        # Number of pages with this total needed to reach half the views, after counting all higher totals.
        "ceil(try_divide(sum_below + x * n_equal - sum_all / 2, x)) AS needed",
    )
    return aggregate_by(
        running_totals,
        ["language"],
        "max(n_all) AS n_pages",
        "max(sum_all) AS total_views",
        "(max(IF(2 * n_below < n_all, x, NULL)) + min(IF(2 * n_above < n_all, x, NULL))) / 2 AS median_views",
        "sum(share * least(n_equal, greatest(ceil(n_all / 100) - n_above, 0))) AS top_share",
        "min(IF(share > 0 AND needed BETWEEN 1 AND n_equal, n_above + needed, NULL)) AS pages_for_half",
        "sum(share * n_equal * (n_below - n_above) / n_all) AS gini",
    )


def daily_quantiles(wide: WideTable, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimate page view ``QUANTILES`` per language and day using bounded-size sketches. Missing values count as 0."""
    sketch = (
        f"kll_sketch_agg_double({vectors.zero_if_missing('{cell}')}, {sketch_size})"
    )
    quantiles = f"kll_sketch_get_quantile_double({sketch}, array({', '.join(f'{q}D' for q in QUANTILES.values())}))"
    aggregated = aggregate_vectors(
        wide.rows, ["language"], "views", len(wide.days), {"quantiles": quantiles}
    )
    return traffic.by_day(aggregated, wide.days, "quantiles").selectExpr(
        "language",
        "ds",
        "n_rows AS n_pages",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def channel_mix(df: DataFrame) -> DataFrame:
    """Return one row per host and title, with its views per channel and the mobile share of human traffic."""
    parsed = (
        traffic.with_total_views(df)
        .withColumn("key", parse_page_key(F.col("page")))
        .filter("key IS NOT NULL")
    )
    articles = aggregate_by(
        parsed.select("key.*", "total_views"),
        ["host", "title"],
        "sum(total_views) FILTER (WHERE access = 'all-access' AND agent = 'all-agents') AS all_views",
        "sum(total_views) FILTER (WHERE access = 'desktop' AND agent = 'all-agents') AS desktop_views",
        "sum(total_views) FILTER (WHERE access = 'mobile-web' AND agent = 'all-agents') AS mobile_views",
        "sum(total_views) FILTER (WHERE agent = 'spider') AS spider_views",
    )
    return articles.selectExpr(
        "*", "try_divide(mobile_views, mobile_views + desktop_views) AS mobile_share"
    )


def monthly_rollup(wide: WideTable) -> DataFrame:
    """Aggregate views by language, channel and month, with subtotals. ``depth`` counts the columns not rolled up."""
    months = traffic.day_positions_by_period(wide.days, lambda day: day.replace(day=1))
    segments = WideTable(
        wide.rows.withColumn("channel", extract_channel(F.col("page"))), wide.days
    )
    daily = traffic.by_day(
        traffic.daily_sums(segments, "language", "channel"), wide.days, "views"
    ).withColumns(
        {
            "month": F.trunc("ds", "month"),
            "opens_month": F.col("t").isin([days[0] for days in months.values()]),
        }
    )
    # Every page has an entry for every day, so count pages only on a group's first day to avoid double counting.
    n_pages = "IF(grouping(month) = 0, sum(IF(opens_month, n_pages, 0)), sum(IF(t = 0, n_pages, 0)))"
    totals = daily.rollup("language", "channel", "month").agg(
        F.expr("3 - bit_count(grouping_id()) AS depth"),
        F.expr(f"{n_pages} AS n_pages"),
        F.expr("sum(views) AS total_views"),
        F.expr("sum(views) / sum(n_pages) AS mean_views"),
    )
    return totals.select(
        "depth", "language", "channel", "month", "n_pages", "total_views", "mean_views"
    )
