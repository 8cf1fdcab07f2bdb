"""Turn daily rows into series, and series back into daily rows.

A series is one row: its keys, ``first_ds`` and an array ``y`` with a value for every day. It is no longer
than the calendar, however many rows its key had. Whatever follows works within the row and needs no
further shuffle or sort.

A day that was fetched twice was unfinished once, so its count is the greatest of its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.functions import windows
from viewcast.operators import packing

PAGE_KEYS = ("page",)
MEAN_WINDOW = 22
STD_WINDOW = 12
HOLDOUT_DAYS = 100
# The fewest days on which a model of a page is estimated.
MIN_DAYS = 30

MAX_VIEWS_EXPR = "max(IF({here}, views, NULL))"
FIRST_DS_EXPR = "date_from_unix_date(first) AS first_ds"
LOG_EXPR = "transform(y, v -> ln(v))"
LOG1P_EXPR = "transform(y, v -> log1p(v))"


def daily_counts(rows: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """One row, with its ``views``, for each key and ``ds`` that has any."""
    blocks = packing.blocks(
        rows,
        keys,
        packing.DAY_NUMBER,
        MAX_VIEWS_EXPR,
        "bit_or(shiftleft(1, lane)) AS seen",
    )
    days = blocks.selectExpr("*", "posexplode(cells) AS (lane, views)").filter(
        "getbit(seen, lane) = 1"
    )
    return days.selectExpr(*keys, "date_from_unix_date(start + lane) AS ds", "views")


def build_zero_filled_series(
    rows: DataFrame, keys: Sequence[str] = PAGE_KEYS, count: str = MAX_VIEWS_EXPR
) -> DataFrame:
    """Series from each key's first to its last day, with 0 for absent, null and negative counts."""
    return packing.pack_series(
        rows, keys, f"greatest({count}, 0)", fill="0L"
    ).selectExpr(*keys, FIRST_DS_EXPR, "cells AS y")


def build_nullable_series(
    rows: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Series from each key's first to its last day, with null for absent, null and negative counts."""
    valid_count = "max(IF({here} AND views >= 0, views, NULL))"
    return packing.pack_series(rows, keys, valid_count).selectExpr(
        *keys, FIRST_DS_EXPR, "cells AS y"
    )


def build_raw_series(rows: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Series without any repair: ``y`` is null if a day is missing, repeated or has a null count."""
    regular = "n_rows = size(cells) AND NOT exists(cells, views -> views IS NULL)"
    return packing.pack_series(rows, keys, MAX_VIEWS_EXPR).selectExpr(
        *keys, FIRST_DS_EXPR, f"IF({regular}, cells, NULL) AS y"
    )


def check_series_quality(
    rows: DataFrame, keys: Sequence[str] = PAGE_KEYS, least_days: int = MIN_DAYS
) -> DataFrame:
    """What is wrong with each series as it was recorded, and the ``status`` that follows from it."""
    measures = {
        "first_ds": ("min", "ds"),
        "last_ds": ("max", "ds"),
        "n_rows": ("sum", "1"),
        "n_null": ("sum", "IF(views IS NULL, 1, 0)"),
        "n_non_positive": ("sum", "IF(views <= 0, 1, 0)"),
        "least": ("min", "views"),
        "most": ("max", "views"),
    }
    per_block = (
        f"{combine}({value}) AS {name}" for name, (combine, value) in measures.items()
    )
    blocks = packing.blocks(
        rows, keys, packing.DAY_NUMBER, "count(IF({here}, 1, NULL))", *per_block
    )
    totals = blocks.groupBy(*keys).agg(
        *(
            F.expr(f"{combine}({name}) AS {name}")
            for name, (combine, _) in measures.items()
        ),
        F.expr(
            "datediff(max(last_ds), min(first_ds)) + 1 - sum(size(array_remove(cells, 0))) AS n_missing_days"
        ),
        F.expr("sum(size(array_remove(array_remove(cells, 0), 1))) AS n_repeated_days"),
    )
    status = f"""CASE
        WHEN n_missing_days + n_repeated_days + n_null > 0 THEN 'irregular'
        WHEN n_rows < {least_days} THEN 'too_short'
        WHEN n_non_positive > 0 THEN 'non_positive'
        WHEN least = most THEN 'constant'
        ELSE 'ok'
    END AS status"""
    counts = ("n_rows", "n_missing_days", "n_repeated_days", "n_null", "n_non_positive")
    return totals.selectExpr(*keys, "first_ds", "last_ds", *counts, status)


def validate_series(
    series: DataFrame,
    least_days: int = MIN_DAYS,
    holdout: int = 0,
    allow_zero: bool = False,
    steady_growth: str | None = None,
) -> DataFrame:
    """Add ``status`` and, where that is ``ok``, the series ``x`` that models are fitted to.

    ``x`` is ln(y), or ln(1 + y) with ``allow_zero``. A series must have ``least_days`` days, not all equal,
    before its last ``holdout`` days. If ``steady_growth`` is given, it is the status of a series whose ``x`` changes
    by the same amount on all those days, so that its likelihood has no maximum.
    """
    training = f"slice(y, 1, greatest(size(y) - {holdout}, 0))"
    without_log = (
        "array_min(y) < 0 THEN 'negative'"
        if allow_zero
        else "array_min(y) <= 0 THEN 'non_positive'"
    )
    shift = int(allow_zero)
    same_ratio = (
        f"(y[t] + {shift}) / (y[t - 1] + {shift}) = (y[1] + {shift}) / (y[0] + {shift})"
    )
    is_steady = (
        f"forall(sequence(1, size(y) - {holdout + 1}), t -> {same_ratio})"
        if steady_growth
        else "false"
    )
    status = f"""CASE
        WHEN y IS NULL THEN 'irregular'
        WHEN size(y) < {least_days + holdout} THEN 'too_short'
        WHEN {without_log}
        WHEN array_min({training}) = array_max({training}) THEN 'constant'
        WHEN {is_steady} THEN '{steady_growth}'
        ELSE 'ok'
    END AS status"""
    return series.selectExpr(
        "*",
        status,
        f"IF(status = 'ok', {LOG1P_EXPR if allow_zero else LOG_EXPR}, NULL) AS x",
    )


def with_transforms(series: DataFrame) -> DataFrame:
    """Each series twice: with ``transform`` ``level`` as it is, with ``log_diff`` as its log differences."""
    log_diff = (
        "transform(slice(y, 2, greatest(size(y), 0)), (v, t) -> ln(v) - ln(y[t]))"
    )
    others = [name for name in series.columns if name != "y"]
    return series.selectExpr(
        *others, f"explode(map('level', y, 'log_diff', {log_diff})) AS (transform, y)"
    )


def explode_days(
    series: DataFrame, start: str | int = 0, skip_last: int = 0
) -> DataFrame:
    """One row per series and position ``t`` from ``start``, which may be SQL, with its date ``ds``.

    The arrays stay in reach for lags and windows. Generated code passes them on without copying them.
    """
    first = f"greatest({start}, 0)"
    last = f"size(y) - {1 + skip_last}"
    days = series.selectExpr(
        "*", f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL)) AS t"
    )
    return days.selectExpr("*", "first_ds + t AS ds")


def rolling_columns(
    t: str = "t", mean_window: int = MEAN_WINDOW, std_window: int = STD_WINDOW
) -> list[Column]:
    """``rolling_mean`` and ``rolling_std`` of ``y`` at ``t``, each null until its window is full of values."""
    return [
        F.expr(f"{windows.mean('y', t, mean_window)} AS rolling_mean"),
        F.expr(f"{windows.std('y', t, std_window)} AS rolling_std"),
    ]


def modelling_columns(holdout: int = HOLDOUT_DAYS) -> list[Column]:
    """``log_y``, ``log_diff`` and ``is_test`` at ``t``. The logarithm of 0 is null, and so is its difference."""
    return [
        F.expr("ln(y[t]) AS log_y"),
        F.expr("ln(y[t]) - ln(get(y, t - 1)) AS log_diff"),
        F.expr(f"t >= size(y) - {holdout} AS is_test"),
    ]
