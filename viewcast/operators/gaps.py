"""Detect and interpolate missing days in page view series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.operators.series import PAGE_KEYS
from viewcast.sources.wide import WideTable


def find_missing_runs(wide: WideTable) -> DataFrame:
    """Return each page's maximal runs of consecutive days on which none of its rows has a view count.

    Only the first day and the days on which a row switches between observed and missing are shuffled. The
    running sum of these transitions gives the number of the page's rows that cover each day.
    """
    is_observed, was_observed = (
        f"int({vectors.nan_to_null(cell)} IS NOT NULL)"
        for cell in ("cell", "get(views, t - 1)")
    )
    transitions = (
        wide.rows.filter("page IS NOT NULL")
        .selectExpr("*", "posexplode_outer(views) AS (t, cell)")
        .selectExpr("page", "t", f"{is_observed} - {was_observed} AS change")
        .filter("change != 0 OR t = 0")
        .groupBy("page", "t")
        .agg(F.expr("sum(change) AS change"))
        .filter("change != 0 OR t = 0")
    )
    page_window = Window.partitionBy("page").orderBy("t")
    n_days = len(wide.days)
    intervals = transitions.withColumns(
        {
            "cover": F.sum("change").over(page_window),
            "next": F.lead("t", 1, n_days).over(page_window),
        }
    )
    return intervals.filter("cover = 0").selectExpr(
        "page",
        f"{vectors.date_at(wide.days, 't')} AS first_ds",
        f"{vectors.date_at(wide.days, 'next - 1')} AS last_ds",
        "next - t AS n_days",
        f"IF(t = 0, IF(next = {n_days}, 'whole', 'leading'), IF(next = {n_days}, 'trailing', 'inner')) AS kind",
    )


def interpolate(series: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Fill the gaps in each series ``y`` and return one row per day with its ``views`` and their ``source``.

    Interior gaps are linearly interpolated. Leading gaps are backfilled and trailing gaps are forward-filled.
    """
    with_observed_days = series.selectExpr(
        "*", "filter(sequence(0, size(y) - 1), t -> y[t] IS NOT NULL) AS known"
    )
    # Each interval runs from one observed day up to the next; the first covers the days before any observation.
    intervals = with_observed_days.selectExpr(
        "*", "posexplode(array_prepend(known, int(NULL))) AS (i, before)"
    ).selectExpr(
        "*",
        "get(known, i) AS after",
        "nvl(before, 0) AS begins",
        "nvl(after, size(y)) - 1 AS ends",
    )
    delta_expr = (
        "double(get(y, after) - get(y, before)) * (t - before) / (after - before)"
    )
    return intervals.selectExpr(
        "*", "explode(IF(begins <= ends, sequence(begins, ends), NULL)) AS t"
    ).selectExpr(
        *keys,
        "first_ds + t AS ds",
        f"coalesce(get(y, before) + {delta_expr}, get(y, before), get(y, after)) AS views",
        """CASE
            WHEN t = before THEN 'observed'
            WHEN before < after THEN 'interpolated'
            WHEN nvl(before, after) IS NOT NULL THEN 'carried'
            ELSE 'unknown'
        END AS source""",
    )
