"""Parquet input tables, each stored in the data directory as a file or directory named ``<name>.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewcast.sources.wide import WideTable, from_day_columns

SCHEMAS = {
    "export_lines": "file_name string, line_no bigint, line_text string",
    "page_daily": "page string, ds date, views bigint",
    "view_revisions": "revision_id bigint, page string, ds date, views bigint, revised_at timestamp_ntz",
    "view_log": "log_id bigint, page string, viewed_at timestamp_ntz, views bigint, received_at timestamp_ntz",
    "page_catalog": "page string, created_on date",
    "calendar_days": "ds date",
    "language_labels": "lang_code string, lang_name string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Only ``traffic_wide``, with one column per day, uses schema inference."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def read_wide(spark: SparkSession, data_dir: str) -> WideTable:
    return from_day_columns(read_table(spark, data_dir, "traffic_wide"))


def read_calendar(spark: SparkSession, data_dir: str) -> tuple[date, ...]:
    """Return the sorted reporting dates. Safe to collect: there is one row per date, regardless of traffic volume."""
    return tuple(
        sorted(row.ds for row in read_table(spark, data_dir, "calendar_days").collect())
    )
