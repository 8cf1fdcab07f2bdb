"""Clean and aggregate the hourly feed of view counts, which may contain late, duplicate or incomplete records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.functions import vectors, windows
from viewcast.functions.csv_fields import quote_if_needed
from viewcast.operators import packing, traffic
from viewcast.operators.grouping import aggregate_by
from viewcast.operators.series import MEAN_WINDOW

IS_COMPLETE = "page IS NOT NULL AND viewed_at IS NOT NULL AND views IS NOT NULL"
# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def clean_records(log: DataFrame, *columns: str) -> DataFrame:
    """Drop incomplete and duplicate records and select ``columns``, which may include derived ``language`` and ``ds``.

    Redelivered records are exact duplicates, so it is safe to prune columns before deduplicating.
    """
    enriched = traffic.with_language(log.filter(IS_COMPLETE)).withColumn(
        "ds", F.col("viewed_at").cast("date")
    )
    return enriched.select("log_id", *columns).distinct().drop("log_id")


def aggregate_page_days(log: DataFrame) -> DataFrame:
    """Return total ``views`` and ``n_records`` for each page and day with at least one record."""
    daily = clean_records(log, "page", "ds", "views").groupBy("page", "ds")
    return daily.agg(F.sum("views").alias("views"), F.count("*").alias("n_records"))


def align_to_calendar(
    entities: DataFrame, daily_views: DataFrame, key: str, days: Sequence[date]
) -> DataFrame:
    """Add a ``views`` array with each entity's total in ``daily_views`` for each of ``days``, null for days without rows."""
    one_row = daily_views.sparkSession.range(0, 1, 1, 1)
    calendar = one_row.selectExpr(f"posexplode({vectors.date_array(days)}) AS (t, ds)")
    packed = packing.pack_series(
        daily_views.join(F.broadcast(calendar), "ds"),
        [key],
        "sum(IF({here}, views, NULL))",
        position="t",
    )
    left_pad, right_pad, all_nulls = (
        f"array_repeat(bigint(NULL), {n})"
        for n in ("first", f"{len(days)} - first", len(days))
    )
    views_expr = f"nvl(slice(concat({left_pad}, cells, {right_pad}), 1, {len(days)}), {all_nulls}) AS views"
    return entities.join(packed, key, "left").selectExpr(*entities.columns, views_expr)


def to_csv_lines(pages: DataFrame) -> DataFrame:
    """Format the output of ``align_to_calendar`` as ``page`` and ``line_text``, its CSV line in the wide export."""
    fields = f"array_prepend(CAST(views AS array<string>), {quote_if_needed('page')})"
    return pages.selectExpr("page", f"array_join({fields}, ',', '') AS line_text")


def sum_views_by_language(daily_views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum ``aggregate_page_days`` output by language and day for pages in ``catalog``, which must have a ``language``."""
    return (
        daily_views.join(catalog, "page")
        .groupBy("language", "ds")
        .agg(F.sum("views").alias("views"))
    )


def language_trend(
    log: DataFrame, catalog: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return mean views and their rolling mean per language and day over all ``catalog`` pages, viewed or not.

    The feed is scanned once. Records are aggregated by page and day before the catalog join so that popular pages
    do not skew it, and a 128-bit hash replaces the page as the join key.
    """
    hash_cols = {"print_a": F.xxhash64("page"), "print_b": F.xxhash64(F.lit(1), "page")}
    daily_views = aggregate_by(
        clean_records(log.withColumns(hash_cols), *hash_cols, "ds", "views"),
        [*hash_cols, "ds"],
        "sum(views) AS views",
    )
    catalog_views = daily_views.join(catalog.withColumns(hash_cols), list(hash_cols))
    sums = align_to_calendar(
        traffic.count_pages(catalog), catalog_views, "language", days
    )
    means = traffic.by_day(
        sums.selectExpr("*", "transform(views, sum -> nvl(sum, 0) / n_pages) AS y"),
        days,
    )
    rolling_mean = f"{windows.mean('y', 't', MEAN_WINDOW)} AS rolling_mean"
    return means.selectExpr(
        "language", "ds", "t", "n_pages", "y[t] AS mean_views", rolling_mean
    )


def restatement(log: DataFrame, report_hour: int = 6) -> DataFrame:
    """Return each language's daily total as of ``report_hour`` the next morning, alongside the final total."""
    is_late = F.expr(
        f"received_at >= CAST(ds AS timestamp_ntz) + INTERVAL {24 + report_hour} HOURS"
    )
    return (
        clean_records(log, "language", "ds", "views", "received_at")
        .groupBy("language", "ds")
        .agg(
            F.sum(F.when(is_late, 0).otherwise(F.col("views"))).alias("first_views"),
            F.sum("views").alias("final_views"),
            F.count_if(is_late).alias("n_late"),
            F.max("received_at").alias("settled_at"),
        )
    )


def reconcile_with_catalog(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarise each page's traffic and classify it as ``viewed``, ``silent`` (catalog only) or ``unlisted`` (feed only).

    The feed is aggregated by page and day first so that popular pages do not skew the join.
    """
    sum_exprs = ("sum(n_records) AS n_records", "sum(views) AS total_views")
    page_traffic = aggregate_by(
        aggregate_page_days(log),
        ["page"],
        *sum_exprs,
        "collect_list((ds, views)) AS days",
    )
    views_before_creation = "aggregate(days, 0L, (total, day) -> total + IF(day.ds < created_on, day.views, 0))"
    return page_traffic.join(
        catalog.withColumn("listed", F.lit(True)), "page", "full"
    ).selectExpr(
        "page",
        "CASE WHEN listed IS NULL THEN 'unlisted' WHEN days IS NULL THEN 'silent' ELSE 'viewed' END AS state",
        "zeroifnull(n_records) AS n_records",
        "zeroifnull(total_views) AS total_views",
        "array_min(days.ds) AS first_ds",
        "array_max(days.ds) AS last_ds",
        f"nvl2(created_on, zeroifnull({views_before_creation}), NULL) AS early_views",
    )


def hour_of_week_profile(log: DataFrame) -> DataFrame:
    """Return views, distinct pages and share of views per language for all 168 hours of the week."""
    with_slot = log.withColumn(
        "slot", F.weekday("viewed_at") * 24 + F.hour("viewed_at")
    )
    page_slots = (
        clean_records(with_slot, "page", "slot", "views")
        .groupBy("page", "slot")
        .agg(F.sum("views").alias("views"))
    )
    metrics = F.struct(F.sum("views").alias("views"), F.count("*").alias("n_pages"))
    language_slots = (
        traffic.with_language(page_slots)
        .groupBy("language", "slot")
        .agg(metrics.alias("use"))
    )
    profiles = language_slots.groupBy("language").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "use"))).alias("week"),
        F.sum("use.views").alias("total"),
    )
    return profiles.withColumn(
        "slot", F.expr("explode(sequence(0, 7 * 24 - 1))")
    ).selectExpr(
        "language",
        "int(slot DIV 24 + 1) AS weekday",
        "slot % 24 AS hour",
        "zeroifnull(week[slot].views) AS views",
        "zeroifnull(week[slot].n_pages) AS n_pages",
        "try_divide(zeroifnull(week[slot].views), total) AS share",
    )


def estimate_active_pages(
    log: DataFrame, calendar: DataFrame, window_days: int = MEAN_WINDOW
) -> DataFrame:
    """Estimate the distinct pages viewed over the trailing ``window_days`` days, per language and calendar day.

    Daily HyperLogLog sketches are built once and merged. Duplicates do not affect a sketch, so no raw records are shuffled.
    """
    viewed = traffic.with_language(log.filter(f"{IS_COMPLETE} AND views > 0"))
    daily_sketches = viewed.groupBy(
        F.col("viewed_at").cast("date").alias("day"), "language"
    ).agg(F.hll_sketch_agg(F.xxhash64("page"), SKETCH_BITS).alias("pages"))
    window_sketches = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    ).selectExpr("*", "day + age AS ds")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("pages"))
    return (
        window_sketches.join(calendar, "ds", "semi")
        .groupBy("language", "ds")
        .agg(estimate.alias("active_pages"))
    )


def find_heavy_hitters(log: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the pages with at least ``1 / share_denominator`` of their language's views.

    Deduplication costs more than summing per page, so the sums are exact rather than estimated with a sketch.
    """
    viewed = clean_records(log.filter("views > 0"), "page", "views")
    page_totals = traffic.with_language(
        viewed.groupBy("page").agg(F.sum("views").alias("estimated_views"))
    )
    # Language codes have two letters, so the broadcast has at most 677 rows.
    language_totals = F.broadcast(
        page_totals.groupBy("language").agg(
            F.sum("estimated_views").alias("language_views")
        )
    )
    heavy_hitters = page_totals.join(language_totals, "language").filter(
        f"estimated_views >= language_views / {share_denominator}"
    )
    return heavy_hitters.select("page", "language", "estimated_views", "language_views")


def detect_surges(
    daily_views: DataFrame,
    factor: int = 5,
    min_views: int = 100,
    window_days: int = MEAN_WINDOW,
) -> DataFrame:
    """Find days in ``aggregate_page_days`` output where a page's views exceed ``factor`` times its baseline.

    The baseline is the mean over the previous ``window_days`` days and must be positive. Multiple rows for the
    same page and day are summed.
    """
    page_window = Window.partitionBy("page").orderBy("day")
    frames = {
        "views": page_window.rangeBetween(0, 0),
        "before": page_window.rangeBetween(-window_days, -1),
    }
    with_day_number = daily_views.withColumn("day", F.unix_date("ds"))
    window_sums = with_day_number.withColumns(
        {name: F.sum("views").over(frame) for name, frame in frames.items()}
    )
    surges = window_sums.filter(
        f"views >= {min_views} AND before > 0 AND views * {window_days} > before * {factor}"
    )
    return surges.selectExpr(
        "page", "ds", "views", f"before / {window_days} AS baseline"
    ).distinct()
