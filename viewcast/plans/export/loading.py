"""Profile, validate and load the CSV export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import export_parsing, profiling, traffic
from viewcast.operators.grouping import aggregate_by
from viewcast.sources import export
from viewcast.sources.stored import BY_MONTH, StoredTable
from viewcast.sources.tables import read_table
from viewcast.sources.workspace import (
    run_concurrently,
    materialize,
    new_temp_path,
    publish_reports,
    save,
)

LONG_TABLE_SCHEMA = (
    "file_name string, line_no bigint, ds date, page string, views double"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


def export_load_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``load_and_profile`` on the export stored in the ``export_lines`` table.

    Line order and source file do not affect the profile, so each task writes its input lines without a shuffle.
    """
    lines = read_table(spark, data_dir, "export_lines")
    csv_dir = new_temp_path(spark, "export-files")
    # Replace headers with empty lines so that an export with no data rows still produces a file.
    data_lines = lines.selectExpr("IF(line_no > 1, line_text, '') AS line_text")
    export.write_csv_lines(
        data_lines, export.require_common_header(lines.filter("line_no = 1")), csv_dir
    )
    return load_and_profile(
        spark, csv_dir, out_dir or new_temp_path(spark, "export-profile")
    )


def export_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``validate`` on the export stored in the ``export_lines`` table."""
    return validate(
        read_table(spark, data_dir, "export_lines"),
        out_dir or new_temp_path(spark, "export-validation"),
    )


def export_to_long_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``load_long_table`` on the export stored in the ``export_lines`` table."""
    return load_long_table(
        read_table(spark, data_dir, "export_lines"),
        out_dir or new_temp_path(spark, "long-table"),
    )


def export_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files from the ``export_lines`` table to a temporary directory and return its path."""
    lines = read_table(spark, data_dir, "export_lines")
    csv_dir = new_temp_path(spark, "export-files")
    export.restore_files(
        lines, export.require_common_header(lines.filter("line_no = 1")), csv_dir
    )
    return csv_dir


def load_and_profile(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load raw CSV files and return a profile of each column's inferred type and missing values.

    Writes the ``profile``, the typed table with missing views filled with 0 (``loaded``), a five-row ``preview``
    and the row count per page (``key_counts``). Only empty lines are skipped: short lines are padded, long lines are
    truncated and duplicate pages are kept. The files are scanned twice, to infer types and to load values, and lines
    are never shuffled.
    """
    lines, header = export.read_lines_with_header_flag(spark, csv_dir)
    column_names = export.parse_header_columns(header)
    type_counts, n_header_like = _count_field_types(lines, len(column_names))
    profile = save(
        profiling.infer_types(type_counts, column_names), f"{out_dir}/profile"
    )
    column_types = {
        column.column_name: column.data_type for column in sorted(profile.collect())
    }
    data_lines = lines.select("line_text").filter(~F.col("line_text").isin("", header))
    data_lines = data_lines.union(
        spark.range(0, n_header_like, 1, 1).select(F.lit(header))
    )
    loaded = save(
        profiling.cast_and_fill_zeros(data_lines, column_types), f"{out_dir}/loaded"
    )
    publish_reports(
        out_dir,
        preview=loaded.limit(profiling.PREVIEW_ROWS),
        key_counts=profiling.key_counts(loaded, column_names[0]),
    )
    return profile


def _count_field_types(lines: DataFrame, n_columns: int) -> tuple[DataFrame, int]:
    """Return the ``count`` of data fields by ``position`` and ``kind``, and the number of data lines equal to the header.

    Headers are validated in the same pass by grouping each file's first fields separately. Each task therefore
    shuffles only a few rows per column and per file, regardless of the number of lines.
    """
    fields = profiling.explode_field_types(
        profiling.with_field_types(lines, n_columns), n_columns
    )
    fields = fields.selectExpr(
        "*", "IF(split_start = 0 AND nvl(position, 0) = 0, file_path, NULL) AS file"
    )
    keys = ["position", "kind", "is_header"]
    counts = materialize(
        aggregate_by(
            fields, [*keys, "file"], "count(*) AS count", "min(order) AS first"
        ),
        "field-counts",
    )
    header_count_expr = "sum(IF(is_header AND position = 0, count, 0)) AS n"
    file_stats = aggregate_by(
        counts, ["file"], "min_by(is_header, first) AS has_header", header_count_expr
    )
    summary_exprs = (
        "count(file)",
        "count_if(file IS NOT NULL AND NOT has_header)",
        "zeroifnull(sum(n))",
    )
    n_files, n_mismatched, n_header_like = aggregate_by(
        file_stats, [], *summary_exprs
    ).first()
    if n_mismatched:
        raise ValueError(export.HEADER_MISMATCH_MESSAGE)
    without_headers = aggregate_by(
        counts, keys, f"sum(count) - IF(is_header, {n_files}, 0) AS count"
    )
    return without_headers.coalesce(1), n_header_like - n_files


def validate(
    lines: DataFrame, out_dir: str, expected_header: str | None = None
) -> DataFrame:
    """Return the numbered lines that are malformed or have a missing or duplicate page key, with the ``reason``.

    Writes the failed lines and their text to ``quarantine``, and each file's pass/fail counts and header check
    result to ``files``. ``expected_header`` defaults to the most common header.
    """
    headers = lines.filter("line_no = 1")
    expected_header = expected_header or export.get_most_common_header(headers)
    parsed = export_parsing.parse_export(
        export.Export(
            lines.filter("line_no > 1"), export.parse_header_dates(expected_header)
        )
    )
    parse_results = materialize(parsed.drop("views", "line_text"), "verdicts")
    # With both sides materialized, Spark broadcasts the duplicate pages if there are few, or else splits skewed keys.
    duplicates = materialize(
        export_parsing.find_duplicate_pages(parse_results), "repeated"
    )
    validated = export_parsing.validate_page_keys(parse_results, duplicates)
    failed = materialize(validated.filter("reason IS NOT NULL").drop("page"), "failed")
    header_checks = headers.select(
        "file_name", (F.col("line_text") == expected_header).alias("header_ok")
    )
    file_stats = (
        validated.unionByName(header_checks, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            (F.count_if("header_ok") > 0).alias("has_expected_header"),
            (F.count("line_no") - F.count("reason")).alias("n_passed"),
            F.count("reason").alias("n_failed"),
        )
    )
    publish_reports(
        out_dir,
        quarantine=failed.join(lines, ["file_name", "line_no"]),
        files=file_stats,
    )
    return failed


def load_long_table(
    lines: DataFrame, out_dir: str, load_id: str = "export"
) -> DataFrame:
    """Load numbered lines into the ``views`` table, partitioned by month, with one row per valid line and non-null day.

    Invalid lines go to the ``quarantine`` table. Writes to each table are atomic and idempotent per ``load_id``, so the
    job can be rerun or restarted at any point. Use a new ``load_id`` to append another export.
    """
    spark = lines.sparkSession
    source = export.from_numbered_lines(lines)
    table = StoredTable(spark, f"{out_dir}/views", LONG_TABLE_SCHEMA, BY_MONTH)
    quarantine = StoredTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
    if not (table.has(load_id) and quarantine.has(load_id)):
        parsed = materialize(export_parsing.parse_export(source), "parsed")
        daily_views = traffic.by_day(
            parsed.filter(F.isnull("reason")), source.days, "views"
        ).filter(F.isnotnull("views"))
        invalid_lines = parsed.filter(F.isnotnull("reason"))
        run_concurrently(
            spark,
            partial(table.add, load_id, daily_views),
            partial(quarantine.add, load_id, invalid_lines),
        )
    return table.read()
