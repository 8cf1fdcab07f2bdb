"""SQL expressions for arrays with one value per day. Arguments are also SQL, and indices are zero-based."""

import json
from collections.abc import Iterable, Sequence
from datetime import date


def date_array(dates: Sequence[date]) -> str:
    """Build a date array from a single literal, which is far cheaper to plan than one literal per date."""
    return f"CAST(from_json('{json.dumps([day.isoformat() for day in dates])}', 'array<string>') AS array<date>)"


def date_at(dates: Sequence[date], t: str) -> str:
    return f"get({date_array(dates)}, {t})"


def elements(values: str) -> str:
    """Apply ``posexplode`` to an array that is expensive to compute.

    With a plain column, Spark would infer a filter on the array's size and recompute the array to evaluate it.
    """
    return f"posexplode(IF(size({values}) > 0, {values}, NULL))"


def nan_to_null(value: str) -> str:
    """Convert NaN to null, since both represent a missing observation."""
    return f"nanvl({value}, NULL)"


def zero_if_missing(value: str) -> str:
    return f"nvl(nanvl({value}, 0D), 0D)"


def fill_missing_with_zero(values: str) -> str:
    return f"transform({values}, cell -> {zero_if_missing('cell')})"


def total(values: str) -> str:
    """Sum the non-missing values, returning 0 if there are none."""
    return f"aggregate({values}, 0D, (sum, cell) -> sum + {zero_if_missing('cell')})"


def sum_by_index_groups(values: str, groups: Iterable[Sequence[int]]) -> str:
    """Sum the non-missing values for each group of indices, such as the days of each week."""
    index_groups = (
        f"from_json('{[list(group) for group in groups]}', 'array<array<int>>')"
    )
    sums = f"transform({index_groups}, days -> aggregate(days, 0D, (sum, t) -> sum + {zero_if_missing('cells[t]')}))"
    # Bind the array in an outer lambda so it is evaluated once. Spark would inline a column that is
    # referenced only inside a lambda, and then recompute it for every element.
    return f"transform(array({values}), cells -> {sums})[0]"


def differences(values: str) -> str:
    """Return the first differences, which have one element fewer than ``values``."""
    return f"transform(slice({values}, 2, greatest(size({values}), 0)), (value, t) -> value - {values}[t])"
