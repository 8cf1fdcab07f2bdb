"""The wide table format: one row per page and one column per day."""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame


class WideTable(NamedTuple):
    """Daily page views. ``rows`` has ``page`` and ``views``, an array of doubles with one element per date in ``days``.

    A single array column avoids the slow planning and disabled code generation caused by hundreds of columns.
    """

    rows: DataFrame
    days: tuple[date, ...]


def from_day_columns(df: DataFrame, key_column: str = "page") -> WideTable:
    """Combine the day columns (all except ``key_column``) into an array ordered by date."""
    day_columns = sorted(
        (day_of(name), name)
        for name in df.columns
        if name.lower() != key_column.lower()
    )
    dtypes = dict(df.dtypes)
    value_exprs = (
        (
            quote_identifier(name)
            if dtypes[name] == "double"
            else f"double({quote_identifier(name)})"
        )
        for _, name in day_columns
    )
    wide_df = df.selectExpr(
        f"{quote_identifier(key_column)} AS page",
        f"CAST(array({', '.join(value_exprs)}) AS array<double>) AS views",
    )
    return WideTable(wide_df, tuple(day for day, _ in day_columns))


def day_of(column_name: str) -> date:
    """Parse the date from a column name such as ``d2015_07_01`` or ``2015-07-01``."""
    match = re.fullmatch(r"d?(\d{4})[-_](\d\d)[-_](\d\d)", column_name)
    if not match:
        raise ValueError(f"{column_name!r} does not name a day")
    return date(*map(int, match.groups()))


def quote_identifier(column_name: str) -> str:
    return "`" + column_name.replace("`", "``") + "`"
