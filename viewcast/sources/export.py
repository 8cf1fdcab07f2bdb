"""Read and write the wide CSV export: files with the header ``Page,<date>,<date>,...`` and one line per page."""

import csv
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.operators.grouping import repartition_by_keys
from viewcast.sources.wide import day_of
from viewcast.sources.workspace import materialize

KEY_COLUMN = "Page"
LINES_PER_RESTORED_FILE = 50_000
RESTORED_PATH_PATTERN = r"/original=([^/]*)-(\d+)/[^/]*$"
SPLIT_KEYS = ["file_path", "split_start"]
HEADER_MISMATCH_MESSAGE = (
    "the files do not share one header; validate the export to see which of them differ"
)


class Export(NamedTuple):
    """An export's data lines (``file_name``, ``line_text``, optionally ``line_no``) and header dates."""

    lines: DataFrame
    days: tuple[date, ...]


def format_header(days: Sequence[date]) -> str:
    return ",".join([KEY_COLUMN, *(day.isoformat() for day in days)])


def parse_header_columns(header: str) -> list[str]:
    return next(csv.reader([header]))


def parse_header_dates(header: str) -> tuple[date, ...]:
    return tuple(map(day_of, parse_header_columns(header)[1:]))


def require_common_header(headers_df: DataFrame) -> str:
    """Return the header shared by all files. Raise on a mismatch, which would assign views to the wrong dates."""
    distinct_headers = headers_df.select("line_text").distinct().take(2)
    if len(distinct_headers) > 1:
        raise ValueError(HEADER_MISMATCH_MESSAGE)
    return distinct_headers[0].line_text if distinct_headers else KEY_COLUMN


def get_most_common_header(headers_df: DataFrame) -> str:
    """Return the most frequent header across files."""
    most_common = (
        headers_df.groupBy("line_text")
        .count()
        .orderBy(F.desc("count"), "line_text")
        .first()
    )
    return most_common.line_text if most_common else KEY_COLUMN


def from_numbered_lines(lines_df: DataFrame) -> Export:
    """Build an ``Export`` from a DataFrame of ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    return Export(
        lines_df.filter("line_no > 1"),
        parse_header_dates(require_common_header(lines_df.filter("line_no = 1"))),
    )


class ScannedExport(NamedTuple):
    """The materialized per-line results of a single scan of the CSV files.

    ``numbered`` contains all data lines, with ``file_name`` and ``line_no``. ``plain`` avoids the line-numbering join,
    but has no line numbers and excludes any line equal to ``header``.
    """

    header: str
    numbered: DataFrame
    plain: DataFrame


def scan_export(
    spark: SparkSession,
    input_dir: str,
    transform: Callable[[DataFrame, str], DataFrame],
) -> ScannedExport:
    """Scan a CSV directory once and materialize ``transform(lines_df, header)``, which may replace only ``line_text``.

    The header is read from one file. Validation of the other headers and line numbering use the materialized result.
    """
    lines_df, header = read_lines_with_header_flag(spark, input_dir)
    scanned_df = materialize(transform(lines_df, header), "scanned")
    splits_df = materialize(
        _compute_split_offsets(
            scanned_df, F.min_by("is_header", "order").alias("has_header")
        ),
        "splits",
    )
    if not splits_df.filter("split_start = 0 AND NOT has_header").isEmpty():
        raise ValueError(HEADER_MISMATCH_MESSAGE)
    numbered_df = _add_line_numbers(scanned_df, splits_df).filter(
        "split_start > 0 OR order > first"
    )
    return ScannedExport(header, numbered_df, scanned_df.filter("NOT is_header"))


def read_lines_with_header_flag(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, str]:
    """Return all lines with their ``order`` within a split and an ``is_header`` flag, plus the header of one file."""
    lines_df = read_lines(spark, input_dir)
    header_row = lines_df.filter("split_start = 0").select("line_text").first()
    header = header_row.line_text if header_row else KEY_COLUMN
    metadata_columns = {
        "order": F.monotonically_increasing_id(),
        "is_header": F.col("line_text") == header,
    }
    return lines_df.withColumns(metadata_columns), header


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for every line in a directory of text files."""
    lines_df = materialize(
        read_lines(spark, input_dir).withColumn(
            "order", F.monotonically_increasing_id()
        ),
        "lines",
    )
    return _add_line_numbers(lines_df, _compute_split_offsets(lines_df)).select(
        "file_name", "line_no", "line_text"
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return add_file_metadata(spark.read.text(input_dir, recursiveFileLookup=True))


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and input split to each line of a batch or streaming text source.

    For files written by ``restore_files``, ``file_name`` is the original name from the source table.
    """
    lines_df = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
    # Decode three times: the URL-encoded name was escaped for its partition directory, and again for the path's URI.
    original_name = F.url_decode(
        F.url_decode(
            F.url_decode(F.regexp_extract("file_path", RESTORED_PATH_PATTERN, 1))
        )
    )
    physical_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return lines_df.withColumn(
        "file_name",
        F.when(
            F.col("file_path").rlike(RESTORED_PATH_PATTERN), original_name
        ).otherwise(physical_name),
    )


def check_headers(lines_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Drop headers from ``add_file_metadata`` output and add ``header_ok``: whether the file's header matches ``days``.

    Broadcasts one small row per file, so use this only for a bounded number of files, such as one micro-batch.
    """
    ordered_df = lines_df.withColumn("order", F.monotonically_increasing_id())
    header = F.replace(F.min_by("line_text", "order"), F.lit('"'))
    first_split_by_file = ordered_df.filter("split_start = 0").groupBy("file_path")
    headers_df = first_split_by_file.agg(
        F.min("order").alias("first"),
        (header == format_header(days)).alias("header_ok"),
    )
    return (
        ordered_df.join(F.broadcast(headers_df), "file_path")
        .filter("order != first")
        .drop("order", "first")
    )


def write_csv_lines(lines_df: DataFrame, header: str, out_dir: str) -> None:
    """Write ``line_text`` as UTF-8 files, one per partition, each starting with ``header``."""
    # The lower 33 bits of the ID are the row index within the partition.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    output_text = F.concat(
        F.when(is_first_row, header + "\n").otherwise(""), "line_text"
    )
    lines_df.select(output_text).write.option("maxRecordsPerFile", 0).text(out_dir)


def restore_files(
    lines_df: DataFrame,
    header: str,
    out_dir: str,
    lines_per_file: int = LINES_PER_RESTORED_FILE,
) -> None:
    """Write numbered lines as CSV files, partitioned by original file and chunk.

    Large files are split into chunks, each with the header, so no single task writes the whole file. The directory name
    encodes the chunk's line offset, and missing lines are padded with blank ones, so line numbers can be recovered.
    """
    offset_expr = f"greatest(line_no - 2, 0) DIV {lines_per_file} * {lines_per_file}"
    chunked_df = lines_df.selectExpr(
        "*",
        f"{offset_expr} AS skipped",
        "url_encode(file_name) || '-' || skipped AS original",
    )
    prev_line_no_expr = (
        "lag(line_no) OVER (PARTITION BY original ORDER BY line_no) AS previous"
    )
    ordered_df = repartition_by_keys(
        chunked_df.filter("line_no > 0"), "original"
    ).selectExpr("*", prev_line_no_expr)
    padded_line = F.expr(
        r"IF(line_no > 1, repeat('\n', line_no - nvl(previous, skipped + 1) - 1) || line_text, NULL)"
    )
    output_text = F.concat_ws("\n", F.when(F.isnull("previous"), header), padded_line)
    ordered_df.select("original", output_text).write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("original").text(out_dir)


def _compute_split_offsets(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each input split's minimum ``order`` (``first``) and its line offset within the file (``earlier``)."""
    splits_df = lines_df.groupBy(*SPLIT_KEYS).agg(
        F.min("order").alias("first"), F.count("*").alias("n_lines"), *extra_aggs
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    chunk_offset = F.concat(
        F.lit("0"), F.regexp_extract("file_path", RESTORED_PATH_PATTERN, 2)
    ).cast("bigint")
    return splits_df.withColumn(
        "earlier", chunk_offset + cumulative_lines - F.col("n_lines")
    )


def _add_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    return lines_df.join(splits_df, SPLIT_KEYS).withColumn(
        "line_no", F.expr("earlier + order - first + 1")
    )
