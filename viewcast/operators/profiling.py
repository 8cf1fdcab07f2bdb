"""Data profiling: row counts, column types, missing values, duplicate keys and row previews."""

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from viewcast.functions.csv_fields import (
    FIELD_TYPES,
    infer_field_types,
    fill_missing_fields,
)
from viewcast.functions.vectors import nan_to_null
from viewcast.operators.grouping import aggregate_vectors, aggregate_by
from viewcast.sources.wide import quote_identifier

PREVIEW_ROWS = 5
FLOAT_TYPES = ("float", "double")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile a DataFrame in a single pass, returning one row per column even if the input is empty.

    Columns: ``position``, ``column_name``, ``data_type``, ``n_rows``, ``n_null`` and ``n_nan``.
    """
    names, types = zip(*df.dtypes)
    value_exprs = (
        (
            quote_identifier(name)
            if dtype in FLOAT_TYPES
            else f"nvl2({quote_identifier(name)}, 0D, NULL)"
        )
        for name, dtype in df.dtypes
    )
    rows = df.selectExpr(f"array({', '.join(value_exprs)}) AS row")
    count_templates = {
        "present": "count({cell})",
        "numbers": "count(nanvl({cell}, NULL))",
    }
    counts = aggregate_vectors(rows, [], "row", len(names), count_templates)
    n_non_null, n_valid = (
        F.zeroifnull(F.get(name, "position")) for name in count_templates
    )
    return _explode_column_names(counts, names).select(
        "position",
        "column_name",
        F.get(_text_array(types), "position").alias("data_type"),
        "n_rows",
        (F.col("n_rows") - n_non_null).alias("n_null"),
        (n_non_null - n_valid).alias("n_nan"),
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return each column's type, value count and distinct count, plus min, max, mean and sample standard
    deviation for numeric columns. Nulls and NaNs are excluded. Equal values are aggregated map-side.
    """
    names, types = zip(*df.dtypes)
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }

    def summarise_columns(
        columns: Collection[str], dtype: str, value_expr: str, *agg_exprs: str
    ) -> DataFrame:
        cast_exprs = ", ".join(
            f"{dtype}({quote_identifier(name)})" for name in names if name in columns
        )
        positions = f"from_json('{[i for i, name in enumerate(names) if name in columns]}', 'array<int>')"
        values = df.selectExpr(
            f"posexplode(CAST(array({cast_exprs}) AS array<{dtype}>)) AS (i, cell)"
        )
        values = values.selectExpr(
            f"{positions}[i] AS position", f"{value_expr} AS value"
        )
        return aggregate_by(
            values,
            ["position"],
            "count(value) AS n_values",
            "count(DISTINCT value) AS n_distinct",
            *agg_exprs,
        )

    numeric_aggs = (
        f"{stat}(value) AS {stat}_value" for stat in ("min", "max", "mean", "std")
    )
    stats = summarise_columns(
        numeric_cols, "double", nan_to_null("cell"), *numeric_aggs
    )
    stats = stats.unionByName(
        summarise_columns(set(names) - numeric_cols, "string", "cell"),
        allowMissingColumns=True,
    )
    summary = _explode_column_names(df.sparkSession.range(0, 1, 1, 1), names).join(
        stats, "position", "left"
    )
    data_type = F.get(_text_array(types), "position").alias("data_type")
    return summary.select(
        "column_name", "position", data_type, *stats.columns[1:]
    ).fillna(0, ["n_values", "n_distinct"])


def with_field_types(lines: DataFrame, n_columns: int) -> DataFrame:
    """Add ``field_types``, a one-character type code for each field of ``line_text``; null for an empty line."""
    return lines.selectExpr(
        "*",
        f"IF(line_text = '', NULL, {infer_field_types('line_text', n_columns)}) AS field_types",
    )


def explode_field_types(lines: DataFrame, n_columns: int) -> DataFrame:
    """Explode each line's ``field_types`` into rows of ``position`` and ``kind``, both null for an empty line.

    When counting by these two columns, each map task emits at most five rows per CSV column regardless of line count.
    """
    return lines.selectExpr(
        "*",
        f"posexplode_outer(split(rpad(field_types, {n_columns}), '')) AS (position, kind)",
    )


def infer_types(type_counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits each column from the ``count`` of fields per ``position`` and ``kind``.

    Columns: ``position``, ``column_name``, ``data_type``, ``n_rows`` and ``n_null``.
    """
    stats_expr = "(sum(count) AS n_rows, sum(IF(kind = ' ', count, 0)) AS n_null, max(ascii(kind)) AS kind) AS facts"
    column_stats = (
        type_counts.filter("position IS NOT NULL AND count > 0")
        .groupBy("position")
        .agg(F.expr(stats_expr))
    )
    stats_by_position = column_stats.agg(
        F.expr("map_from_entries(collect_list((position, facts))) AS facts")
    )
    return _explode_column_names(stats_by_position, names).selectExpr(
        "position",
        "column_name",
        f"nvl(get(array{FIELD_TYPES}, facts[position].kind - ascii('0')), 'string') AS data_type",
        "zeroifnull(facts[position].n_rows) AS n_rows",
        "zeroifnull(facts[position].n_null) AS n_null",
    )


def cast_and_fill_zeros(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse CSV lines into typed columns, filling missing values with 0 in all but the first, including string columns."""
    schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in types.items()
    )
    options = {"escape": '"', "mode": "FAILFAST", "maxColumns": str(len(types) + 1)}
    row = F.from_csv(
        F.expr(fill_missing_fields("line_text", len(types))), schema, options
    )
    return lines.select(F.inline_outer(F.array(row)))


def key_counts(df: DataFrame, key: str = "page") -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("n_rows"))


def count_key_versions(df: DataFrame) -> DataFrame:
    """Count the rows (``n_rows``) and distinct ``views`` arrays (``n_versions``) of each page.

    Arrays are compared by a 128-bit hash, so 16 bytes per row are shuffled instead of the full array.
    """
    # Spark's hash skips nulls, so hash the null mask as well.
    null_mask = F.transform("views", F.isnull)
    hashes = df.withColumn("gaps", null_mask).selectExpr(
        "page", "xxhash64(views, gaps) a", "xxhash64(1, gaps, views) b"
    )
    versions = hashes.groupBy("page", "a", "b").count()
    return versions.groupBy("page").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )


def preview(df: DataFrame, key: str = "page", count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows in ascending ``key`` order, nulls last."""
    return df.orderBy(F.asc_nulls_last(key)).limit(count)


def _explode_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(
        "*", F.posexplode(_text_array(names)).alias("position", "column_name")
    )


def _text_array(values: Sequence[str]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
