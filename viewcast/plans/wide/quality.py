"""Profile, reshape and impute the wide table. Both null and NaN count as missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.functions.page_keys import REPORTED_LANGUAGES
from viewcast.operators import factors, gaps, profiling, traffic
from viewcast.sources.tables import read_table, read_wide


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row count, with column and missing value counts per data type."""
    profile_df = profiling.column_profile(read_table(spark, data_dir, "traffic_wide"))
    return profile_df.groupBy("data_type").agg(
        F.count("*").alias("n_columns"),
        F.max("n_rows").alias("n_rows"),
        F.expr("sum(n_null + n_nan) AS n_missing"),
    )


def wide_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per column in a single table scan."""
    profile_df = profiling.column_profile(read_table(spark, data_dir, "traffic_wide"))
    return profile_df.select("column_name", "position", "n_rows", "n_null", "n_nan")


def wide_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, value count, distinct count, range, mean and standard deviation."""
    return profiling.column_summary(read_table(spark, data_dir, "traffic_wide"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows ordered by page key, so the preview is deterministic."""
    preview_df = profiling.preview(read_wide(spark, data_dir).rows)
    sorted_df = preview_df.agg(
        F.sort_array(F.collect_list(F.struct(F.isnull("page"), "page", "views"))).alias(
            "rows"
        )
    )
    return sorted_df.select(F.posexplode("rows")).selectExpr(
        "pos + 1 AS position", "col.page", "col.views"
    )


def page_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per page key. Repeated keys are exact duplicates if they have one version, and conflict otherwise."""
    return profiling.count_key_versions(read_wide(spark, data_dir).rows)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per input row and day, keeping missing values as nulls."""
    wide_df, days = read_wide(spark, data_dir)
    return traffic.by_day(wide_df, days, "views").withColumn(
        "views", F.expr(vectors.nan_to_null("views"))
    )


def wide_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each row's daily vector with 0 and count them in ``n_filled``."""
    n_filled_expr = f"size(filter(views, cell -> {vectors.nan_to_null('cell')} IS NULL)) AS n_filled"
    return read_wide(spark, data_dir).rows.selectExpr(
        "page", f"{vectors.fill_missing_with_zero('views')} AS views", n_filled_expr
    )


def zero_fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filling missing views lowers each language's daily mean."""
    return traffic.zero_fill_impact(
        traffic.filter_languages(read_wide(spark, data_dir), REPORTED_LANGUAGES),
        "language",
    )


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's runs of consecutive missing days and classify them as leading, trailing or interior gaps."""
    return gaps.find_missing_runs(read_wide(spark, data_dir))


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing value from factors shared across pages and the page's own neighbouring days."""
    return factors.impute_missing(read_wide(spark, data_dir))
