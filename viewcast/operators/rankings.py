"""Rank pages within each language by total views, daily views, growth and contribution to large changes.

All operators take wide-format rows with a ``language`` column. Ties are broken by ascending page key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.operators import traffic
from viewcast.operators.grouping import aggregate_by, top_per_group
from viewcast.sources.wide import WideTable

TOP_PAGES = 5


def top_pages(df: DataFrame, count: int = TOP_PAGES) -> DataFrame:
    """Return the top ``count`` rows per language by total views."""
    totals = traffic.with_total_views(df).select("language", "page", "total_views")
    ranked = top_per_group(
        totals, ["language"], "total_views DESC, page NULLS LAST", count
    )
    return ranked.select("language", "rank", "page", "total_views")


def top_page_series(wide: WideTable) -> DataFrame:
    """Return the daily series of each language's most viewed row, with its ``share`` of the language's views."""
    # Filter to the top page key per language first, so only those rows are sorted with their full arrays.
    top_keys = F.broadcast(top_pages(wide.rows, 1).selectExpr("page AS winner"))
    candidates = traffic.with_total_views(
        wide.rows.join(top_keys, F.expr("page <=> winner"), "semi")
    )
    filled = candidates.withColumn(
        "views", F.expr(vectors.fill_missing_with_zero("views"))
    )
    top_rows = top_per_group(filled, ["language"], "total_views DESC, views DESC", 1)
    language_totals = traffic.daily_sums(wide, "language").selectExpr(
        "language", "views AS language_views"
    )
    daily = traffic.by_day(
        top_rows.join(language_totals, "language"), wide.days, "views", "language_views"
    )
    return daily.selectExpr(
        "language", "ds", "page", "views", "try_divide(views, language_views) AS share"
    )


def daily_top(pages: WideTable, count: int = TOP_PAGES) -> DataFrame:
    """Return the most viewed pages per language and day, with their previous-day rank among all its pages.

    ``pages`` must have one zero-filled row per page and is scanned three times. To avoid fully sorting each day,
    a few high-traffic pages provide a lower bound on the views needed to rank, and the previous rank is computed
    by counting higher-ranked pages.
    """
    top_overall = top_per_group(
        traffic.with_total_views(pages.rows),
        ["language"],
        "total_views DESC, page",
        4 * count,
    )
    thresholds = aggregate_by(
        top_overall.selectExpr("language", "posexplode(views) AS (t, cell)"),
        ["language", "t"],
        f"nvl(get(sort_array(collect_list(cell), false), {count - 1}), 0) AS day",
    )
    candidates = (
        _explode_with_daily_stats(pages.rows, thresholds)
        .filter("cell > 0 AND cell >= days[t]")
        .drop("days")
    )
    top_rows = top_per_group(candidates, ["t", "language"], "cell DESC, page", count)

    leaderboard_fields = "min(cell) AS bar, min(IF(before > 0, before, NULL)) AS bar_before, collect_list(struct(*)) AS top"
    leaderboards = aggregate_by(
        top_rows, ["t", "language"], f"struct({leaderboard_fields}) AS day"
    )
    was_ranked_higher = "leader.before > 0 AND (before > leader.before OR before = leader.before AND page < leader.page)"
    rank_counts = (
        _explode_with_daily_stats(pages.rows, leaderboards)
        .filter("cell >= days[t].bar OR before >= days[t].bar_before")
        .selectExpr("page", "before", "explode(days[t].top) AS leader")
        .filter(f"page = leader.page OR {was_ranked_higher}")
        .groupBy(*(f"leader.{name}" for name in top_rows.columns))
        .count()
    )
    return rank_counts.selectExpr(
        "language",
        f"{vectors.date_at(pages.days, 't')} AS ds",
        "rank",
        "page",
        "cell AS views",
        "int(IF(before > 0, count, NULL)) AS previous_rank",
    )


def _explode_with_daily_stats(pages: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Explode pages into daily rows with the current (``cell``) and previous (``before``) day's views.

    Each row also has ``days``, an array of its language's ``day`` statistics indexed by position.
    """
    stats_maps = aggregate_by(
        daily_stats, ["language"], "map_from_entries(collect_list((t, day))) AS by_day"
    )
    # The broadcast has one entry per language and day, regardless of the number of pages.
    stats_arrays = stats_maps.selectExpr(
        "language",
        "transform(sequence(0, array_max(map_keys(by_day))), t -> by_day[t]) AS days",
    )
    exploded = pages.join(F.broadcast(stats_arrays), "language").selectExpr(
        "*", "explode(sequence(0, size(days) - 1)) AS t"
    )
    return exploded.selectExpr(
        "language",
        "page",
        "t",
        "views[t] AS cell",
        "get(views, t - 1) AS before",
        "days",
    )


def trending(
    wide: WideTable, count: int = TOP_PAGES, min_previous_views: float = 100
) -> DataFrame:
    """Return the pages with the highest week-over-week growth per language and complete Monday-to-Sunday week."""
    positions_by_week = traffic.day_positions_by_period(
        wide.days, lambda day: day - timedelta(days=day.weekday())
    )
    full_weeks = {
        monday: positions
        for monday, positions in positions_by_week.items()
        if len(positions) == 7
    }
    weekly = WideTable(
        wide.rows.withColumn(
            "views", F.expr(vectors.sum_by_index_groups("views", full_weeks.values()))
        ),
        tuple(full_weeks),
    )
    growing_pages = (
        traffic.by_day(*traffic.merge_duplicate_pages(weekly))
        .filter(f"{vectors.date_at(weekly.days, 't - 1')} = ds - 7")
        .selectExpr(
            "language",
            "ds AS week_start",
            "page",
            "views[t] AS views",
            "get(views, t - 1) AS previous_views",
        )
        .filter(f"previous_views >= {min_previous_views} AND views > previous_views")
        .selectExpr("*", "views / previous_views AS growth")
    )
    ranked = top_per_group(
        growing_pages, ["week_start", "language"], "growth DESC, page", count
    )
    return ranked.select(
        "language", "week_start", "rank", "page", "views", "previous_views", "growth"
    )


def top_change_contributors(
    wide: WideTable, n_changes: int = 10, count: int = TOP_PAGES
) -> DataFrame:
    """For each language's largest day-over-day changes, return the pages that changed most in the same direction."""
    non_null_pages = WideTable(wide.rows.filter("page IS NOT NULL"), wide.days)
    language_changes = traffic.daily_sums(non_null_pages, "language").selectExpr(
        "language",
        f"posexplode({vectors.differences('views')}) AS (t, language_change)",
    )
    top_changes = top_per_group(
        language_changes.filter("language_change != 0"),
        ["language"],
        "abs(language_change) DESC, t",
        n_changes,
    )
    # The broadcast has at most `n_changes` rows per language.
    page_changes = (
        non_null_pages.rows.join(F.broadcast(top_changes), "language")
        .groupBy("language", "t", "language_change", "page")
        .agg(
            F.expr(
                f"sum({vectors.zero_if_missing('views[t + 1]')} - {vectors.zero_if_missing('views[t]')}) AS page_change"
            )
        )
        .filter("sign(page_change) = sign(language_change)")
    )
    return top_per_group(
        page_changes, ["t", "language"], "abs(page_change) DESC, page", count
    ).selectExpr(
        "language",
        f"{vectors.date_at(wide.days, 't + 1')} AS ds",
        "rank",
        "page",
        "page_change",
        "language_change",
        "page_change / language_change AS share",
    )
