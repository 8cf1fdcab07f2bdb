"""Pack long-format rows into arrays with one element per day.

Rows are first aggregated map-side into blocks of ``LANES`` consecutive days. Each key reaches the second
aggregation with only a few dozen blocks regardless of its row count, and both shuffles write the key once
per block instead of once per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewcast.operators.grouping import LANES, aggregate_by, repartition_by_keys

DAY_NUMBER = "unix_date(ds)"


def blocks(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    cell_template: str,
    *extra_aggs: str,
) -> DataFrame:
    """Aggregate by key and block, returning ``start``, ``cells`` and the aliased SQL aggregates in ``extra_aggs``.

    ``position`` is a SQL expression for a row's integer day index. ``cell_template`` is a SQL aggregate in which
    ``{here}`` is replaced by the predicate selecting that day's rows, as in ``"sum(IF({here}, views, NULL))"``.
    """
    indexed = df.selectExpr(
        "*", f"{position} AS at", f"pmod(at, {LANES}) AS lane", "at - lane AS start"
    )
    cell_exprs = ", ".join(
        cell_template.format(here=f"lane = {lane}") for lane in range(LANES)
    )
    return aggregate_by(
        indexed, [*keys, "start"], f"array({cell_exprs}) AS cells", *extra_aggs
    )


def pack_series(
    df: DataFrame,
    keys: Sequence[str],
    cell_template: str,
    fill: str = "bigint(NULL)",
    position: str = DAY_NUMBER,
    **extra_aggs: str,
) -> DataFrame:
    """Return each key's ``n_rows``, ``first`` position and a ``cells`` array spanning its first to last position.

    ``fill`` is a SQL expression for the value of ``cell_template`` on a day without rows. ``extra_aggs`` maps
    additional columns to their aggregate function: ``"min"``, ``"max"`` or ``"sum"``.
    """
    extra_exprs = [
        f"{agg_func}({name}) AS {name}" for name, agg_func in extra_aggs.items()
    ]
    per_block = blocks(
        df,
        keys,
        position,
        cell_template,
        "min(at) AS first",
        "max(at) AS last",
        "count(*) AS n_rows",
        *extra_exprs,
    )
    per_key = aggregate_by(
        repartition_by_keys(per_block, *keys),
        keys,
        "min(first) AS first",
        "max(last) AS last",
        "sum(n_rows) AS n_rows",
        "map_from_entries(collect_list((start, cells))) AS by_start",
        *extra_exprs,
    )
    block_starts = f"sequence(array_min(map_keys(by_start)), last, {LANES})"
    filled_blocks = f"transform({block_starts}, start -> nvl(by_start[start], array_repeat({fill}, {LANES})))"
    cells_expr = f"slice(flatten({filled_blocks}), pmod(first, {LANES}) + 1, last - first + 1) AS cells"
    return per_key.selectExpr(*keys, *extra_aggs, "n_rows", "first", cells_expr)
