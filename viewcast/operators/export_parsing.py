"""Strictly parse the CSV export and report a rejection reason for each invalid line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import csv_fields, vectors
from viewcast.sources.export import Export


def parse_export(export: Export) -> DataFrame:
    """Validate each line and parse the valid ones into ``page`` and a ``views`` array.

    ``reason`` is null for a valid line, otherwise the first applicable of ``empty_line``, ``bad_quoting``,
    ``too_few_fields``, ``too_many_fields`` and ``not_a_number``. ``n_fields`` is the field count if the line
    can be split, and ``bad_ds`` is the date of the first non-numeric field. ``line_text`` is kept for
    invalid lines only.
    """
    line, n_days = "line_text", len(export.days)
    # Validate with a single regex. Only the few invalid lines are split into fields to diagnose the failure.
    flagged = export.lines.selectExpr(
        "*",
        f"{line} != '' AND {csv_fields.has_numeric_fields(line, n_days)} AS is_good",
    )
    should_split = (
        f"NOT is_good AND {line} != '' AND {csv_fields.has_valid_quoting(line)}"
    )
    numeric_flags = f"transform(slice(fields, 2, {n_days}), field -> {csv_fields.is_number_or_empty('field')})"
    first_invalid_day = vectors.date_at(
        export.days, f"int(array_position({numeric_flags}, false)) - 1"
    )
    return flagged.selectExpr(
        "*", f"IF({should_split}, {csv_fields.split_fields(line)}, NULL) AS fields"
    ).selectExpr(
        f"* EXCEPT (is_good, fields, {line})",
        f"""CASE
            WHEN is_good THEN NULL
            WHEN {line} = '' THEN 'empty_line'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN size(fields) < {n_days + 1} THEN 'too_few_fields'
            WHEN size(fields) > {n_days + 1} THEN 'too_many_fields'
            ELSE 'not_a_number'
        END AS reason""",
        f"IF(is_good, {n_days + 1}, array_size(fields)) AS n_fields",
        f"IF(size(fields) = {n_days + 1}, {first_invalid_day}, NULL) AS bad_ds",
        f"IF(is_good, nullif({csv_fields.first_field(line)}, ''), NULL) AS page",
        f"IF(is_good, {csv_fields.parse_numeric_fields(line)}, NULL) AS views",
        f"IF(is_good, NULL, {line}) AS {line}",
    )


def find_duplicate_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that appear on more than one valid line, with their count in ``n_rows``."""
    counts = (
        parsed.filter(F.isnotnull("page"))
        .groupBy("page")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter("n_rows > 1")


def validate_page_keys(parsed: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on well-formed lines whose page is missing or listed in ``duplicates``."""
    key_reason = F.when(F.isnull("page"), "missing_page").when(
        F.isnotnull("n_rows"), "repeated_page"
    )
    return (
        parsed.join(duplicates, "page", "left")
        .withColumn("reason", F.coalesce("reason", key_reason))
        .drop("n_rows")
    )


def summarise_files(parsed: DataFrame) -> DataFrame:
    """Count valid and invalid lines per file, plus the nulls and total views in valid lines. Ignores empty lines."""
    views = F.col("views")
    return (
        parsed.filter(~F.col("reason").eqNullSafe("empty_line"))
        .groupBy("file_name")
        .agg(
            F.count(views).alias("n_good"),
            F.count("reason").alias("n_bad"),
            F.zeroifnull(F.sum(F.array_size(F.filter(views, F.isnull)))).alias(
                "n_null"
            ),
            F.zeroifnull(F.sum(F.expr(vectors.total("views")))).alias("total_views"),
        )
    )
