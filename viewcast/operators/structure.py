"""Spike detection, level shift detection and weekly seasonal decomposition of individual series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import vectors, windows
from viewcast.functions.batched import apply_batched_kernel
from viewcast.kernels import segmentation
from viewcast.operators.series import (
    LOG1P_EXPR,
    MEAN_WINDOW,
    PAGE_KEYS,
    STD_WINDOW,
    explode_days,
)

# Integer counts can score exactly at the threshold; floating-point error must not push them above it.
ROUNDING_TOLERANCE = 1e-12


def detect_spikes(
    series: DataFrame, keys: Sequence[str] = PAGE_KEYS, threshold: float = 3.0
) -> DataFrame:
    """Return days that exceed the rolling mean of the preceding days by more than ``threshold`` standard deviations."""
    days = explode_days(series, start=MEAN_WINDOW).selectExpr(
        *keys,
        "ds",
        "y[t] AS y",
        f"{windows.mean('y', 't - 1', MEAN_WINDOW)} AS baseline",
        f"{windows.std('y', 't - 1', STD_WINDOW)} AS spread",
    )
    # Filter with a generator: a predicate would be pushed below the projection and recompute both statistics.
    z_score = "try_divide(y - baseline, spread)"
    return days.selectExpr(
        "*",
        f"explode(IF({z_score} > {threshold + ROUNDING_TOLERANCE}D, array({z_score}), NULL)) AS score",
    )


def detect_level_shifts(
    series: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    min_days: int = MEAN_WINDOW,
    min_shift: float = 0.7,
) -> DataFrame:
    """Detect change points by binary segmentation of ln(1 + y); ``ds`` is the first day of the new level."""

    def find_change_points(x):
        return segmentation.detect_change_points(x, min_days, min_shift)

    schema = "t array<int>, depth array<int>, mean_before array<double>, mean_after array<double>"
    segmented = series.withColumn(
        "cuts", apply_batched_kernel(find_change_points, schema, F.expr(LOG1P_EXPR))
    ).selectExpr("*", "cuts.*")
    change_points = segmented.selectExpr(
        *keys, "first_ds", "inline(arrays_zip(t, depth, mean_before, mean_after))"
    )
    return change_points.selectExpr(
        *keys, "first_ds + t AS ds", "depth", "mean_before", "mean_after"
    )


def weekly_decomposition(
    series: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Decompose ln(1 + y) into a centred seven-day ``trend``, a zero-sum ``seasonal`` component and a ``remainder``.

    Series that are constant or shorter than two weeks produce no rows.
    """
    trend = windows.mean("x", "t + 3", 7)
    weekday_effects = series.selectExpr(
        *keys,
        "first_ds",
        f"IF(size(y) >= 14 AND array_min(y) < array_max(y), {LOG1P_EXPR}, NULL) AS x",
        "transform(sequence(3, 9), first -> IF(x IS NULL, NULL, sequence(first, size(x) - 4, 7))) AS weekdays",
        f"transform(weekdays, days -> aggregate(days, 0D, (sum, t) -> sum + x[t] - {trend}) / size(days)) AS excess",
        "aggregate(excess, 0D, (sum, part) -> sum + part) / 7 AS mean_excess",
    )
    components = weekday_effects.selectExpr(
        "*", f"{vectors.elements('x')} AS (t, value)"
    ).selectExpr(
        *keys,
        "first_ds + t AS ds",
        "value AS x",
        f"{trend} AS trend",
        "excess[(t + 4) % 7] - mean_excess AS seasonal",
    )
    return components.selectExpr("*", "x - trend - seasonal AS remainder")
