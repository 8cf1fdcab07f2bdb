"""Expected time series computed with DuckDB and plain Python, and helpers to match query results against them."""

from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from tests import brute_force
from tests.comparison import select


class Series(NamedTuple):
    first_ds: date
    y: np.ndarray
    is_regular: bool = True

    def day(self, t: int) -> date:
        return self.first_ds + timedelta(days=int(t))

    def status(
        self, min_days: int = 30, holdout: int = 0, as_recorded: bool = True
    ) -> str:
        if as_recorded and not self.is_regular:
            return "irregular"
        if len(self.y) < min_days + holdout:
            return "too_short"
        if self.y.min() < 0 or as_recorded and self.y.min() == 0:
            return "non_positive" if as_recorded else "negative"
        return "constant" if np.ptp(self.y[: len(self.y) - holdout]) == 0 else "ok"


@cache
def watched_pages(data_dir: str) -> dict[str, Series]:
    rows = select(
        data_dir,
        """SELECT page, min(ds), list(y ORDER BY t),
                  count(views) = count(*) AND count(*) = (SELECT count(*) FROM page_daily WHERE page = days.page)
           FROM filled_days AS days GROUP BY page""",
    )
    return {
        page: Series(first_ds, np.array(y, dtype=float), is_regular)
        for page, first_ds, y, is_regular in rows
    }


def load_valid_pages(data_dir: str, min_days: int = 30) -> dict[str, Series]:
    return {
        page: series
        for page, series in watched_pages(data_dir).items()
        if series.status(min_days) == "ok"
    }


@cache
def grouped(data_dir: str, daily: str) -> dict[str, Series]:
    """Build one series per name from ``daily``, a SELECT that returns name, day and value."""
    rows = select(
        data_dir,
        f"SELECT name, min(ds), list(y ORDER BY ds) FROM ({daily}) AS daily (name, ds, y) GROUP BY name",
    )
    return {name: Series(first_ds, np.array(y)) for name, first_ds, y in rows}


def load_wide_pages(data_dir: str) -> dict[str, Series]:
    return grouped(data_dir, "SELECT page, ds, views FROM merged_cells")


def load_studied_languages(data_dir: str) -> dict[str, Series]:
    return grouped(
        data_dir,
        "SELECT language, ds, y FROM language_means WHERE language IN ('en', 'es', 'zh')",
    )


def group_rows_by(result: DataFrame, key: str, *order_by: str) -> dict[str, list[Row]]:
    groups = defaultdict(list)
    for row in result.collect():
        groups[row[key]].append(row)
    return {
        name: sorted(rows, key=lambda row: [row[column] for column in order_by])
        for name, rows in groups.items()
    }


def pair_series_with_rows(
    result: DataFrame, expected: dict[str, Series], key: str, *order_by: str
) -> list[tuple[Series, list[Row]]]:
    """Pair each expected series with its result rows, asserting that the result has exactly the expected keys."""
    actual = group_rows_by(result, key, *order_by)
    assert expected and actual.keys() == expected.keys()
    return [(series, actual[name]) for name, series in expected.items()]


def get_column_values(rows: list[Row], name: str) -> list:
    return [row[name] for row in rows]


def assert_best_fit(x: np.ndarray, model) -> None:
    assert abs(model.phi) < 1 and abs(model.theta) < 1
    loglik, _ = brute_force.dense_loglik(
        np.diff(x), model.mu, [model.phi], [model.theta]
    )
    assert loglik > brute_force.fit_arima(np.diff(x))[0] - 0.01


def predict_levels(x: np.ndarray, model) -> np.ndarray:
    """Return one-step-ahead predictions, where entry t predicts x[t + 1] given x up to t."""
    return x + brute_force.predict_differences(
        np.diff(x), model.mu, model.phi, model.theta
    )
