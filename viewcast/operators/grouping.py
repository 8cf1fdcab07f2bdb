"""Grouped operations that preserve parallelism on skewed data."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.session import get_partition_count

# Number of array positions per aggregation, kept small enough for Spark code generation.
LANES = 16
# Number of bands per natural log unit that ``with_running_totals`` uses to bucket a group's values.
BANDS_PER_LOG_UNIT = 256


def aggregate_by(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def latest_by(
    keys: Collection[str], *order_cols: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the latest row per key, ordered by ``order_cols`` with nulls treated as earliest."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
        return (
            df.groupBy(*keys)
            .agg(F.max(F.struct(*order_cols, *value_cols)).alias("latest"))
            .select(*keys, "latest.*")
        )

    return deduplicate


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions ahead of compute-intensive work.

    Adaptive query execution coalesces partitions by size and would otherwise run such work in only a few tasks.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Apply ``repartition_by_keys`` to a DataFrame read directly from files if there are fewer files than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_by_keys(df, *keys) if len(df.inputFiles()) < n_cores else df


def aggregate_vectors(
    df: DataFrame,
    keys: Sequence[str],
    array_col: str,
    width: int,
    agg_templates: dict[str, str],
) -> DataFrame:
    """Aggregate arrays of length ``width`` element-wise.

    ``agg_templates`` maps output names to SQL templates such as ``"sum({cell})"``. The result has ``keys``,
    ``n_rows`` and one array per template. Rows are partially aggregated before the shuffle in slices of ``LANES``
    elements, so each map task emits one row per group and slice regardless of group size.
    """

    def expand_template(template: str) -> str:
        return ", ".join(
            template.format(cell=f"get(cells, {lane})")
            for lane in range(min(LANES, max(width, 1)))
        )

    slice_starts = df.selectExpr(
        *keys, array_col, f"explode(sequence(1, {max(width, 1)}, {LANES})) AS start"
    )
    slices = slice_starts.selectExpr(
        *keys, "start", f"slice({array_col}, start, {LANES}) AS cells"
    )
    per_slice = aggregate_by(
        slices,
        [*keys, "start"],
        "count(*) AS n_rows",
        *(
            f"array({expand_template(template)}) AS {name}"
            for name, template in agg_templates.items()
        ),
    )
    if keys and 0 < width <= LANES:
        return per_slice.drop("start")
    concat_template = (
        "slice(flatten(sort_array(collect_list((start, {0}))).{0}), 1, {1}) AS {0}"
    )
    array_exprs = (concat_template.format(name, width) for name in agg_templates)
    return aggregate_by(per_slice, keys, "nvl(max(n_rows), 0) AS n_rows", *array_exprs)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group by the SQL ordering ``order_by``, with a 1-based ``rank``.

    Spark applies the limit within every map task, so only a few candidates per group are shuffled.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("rank", rank).filter(f"rank <= {count}")


def with_running_totals(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute running totals at each distinct value of a group, ascending, without sorting the group in one task.

    Returns ``key``, ``value_col``, ``n_equal``, ``n_below``, ``sum_below``, ``n_all`` and ``sum_all``. Values are
    bucketed into narrow logarithmic bands and sorted within each band. Only the band totals are sorted per group.
    """
    value_counts = aggregate_by(df, [key, value_col], "count(*) AS n").selectExpr(
        "*",
        f"{value_col} * n AS total",
        f"floor(asinh({value_col}) * {BANDS_PER_LOG_UNIT}) AS band",
    )
    across_bands = f"(PARTITION BY {key} ORDER BY band)"
    offsets = aggregate_by(
        value_counts, [key, "band"], "sum(n) AS n", "sum(total) AS total"
    ).selectExpr(
        key,
        "band",
        f"sum(n) OVER {across_bands} - n AS n_offset",
        f"sum(total) OVER {across_bands} - total AS sum_offset",
        f"sum(n) OVER (PARTITION BY {key}) AS n_all",
        f"sum(total) OVER (PARTITION BY {key}) AS sum_all",
    )
    within_band = f"(PARTITION BY {key}, band ORDER BY {value_col})"
    return value_counts.join(offsets, [key, "band"]).selectExpr(
        key,
        value_col,
        "n AS n_equal",
        f"n_offset + sum(n) OVER {within_band} - n AS n_below",
        f"sum_offset + sum(total) OVER {within_band} - total AS sum_below",
        "n_all",
        "sum_all",
    )
