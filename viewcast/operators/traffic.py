"""Tagging, reshaping and aggregating rows of the wide table."""

from collections.abc import Callable, Hashable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.functions.page_keys import extract_language
from viewcast.operators.grouping import aggregate_vectors, aggregate_by
from viewcast.session import get_site
from viewcast.sources.wide import WideTable

SUM_OBSERVED = f"sum({vectors.zero_if_missing('{cell}')})"
COUNT_OBSERVED = f"count({vectors.nan_to_null('{cell}')})"
# Maximum number of 64-bit words in the duplicate-page bitmap. One million duplicate pages set 3% of the bits.
BITMAP_WORDS = 1 << 19


def with_language(
    df: DataFrame, languages: Sequence[str] | None = None, site: str | None = None
) -> DataFrame:
    """Add each page's ``language`` for ``site`` (default: the session's site), optionally filtering to ``languages``."""
    tagged = df.withColumn(
        "language", extract_language(F.col("page"), site or get_site(df.sparkSession))
    )
    return (
        tagged
        if languages is None
        else tagged.filter(F.col("language").isin(*languages))
    )


def filter_languages(
    wide: WideTable, languages: Sequence[str] | None = None, site: str | None = None
) -> WideTable:
    return WideTable(with_language(wide.rows, languages, site), wide.days)


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the language's display name as ``label``, or null if it is not in ``labels``."""
    return df.join(
        labels.selectExpr("lang_code AS language", "lang_name AS label"),
        "language",
        "left",
    )


def count_pages(df: DataFrame) -> DataFrame:
    return df.groupBy("language").agg(F.count("*").alias("n_pages"))


def with_total_views(df: DataFrame) -> DataFrame:
    return df.withColumn("total_views", F.expr(vectors.total("views")))


def match_page_substrings(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Return one row for each literal substring (``needle``) found in a page key, using a single scan."""
    matches = F.array_compact(
        F.array(
            *(
                F.when(F.col("page").contains(substring), substring)
                for substring in substrings
            )
        )
    )
    return df.withColumn("needle", F.explode(matches))


def by_day(df: DataFrame, days: Sequence[date], *array_columns: str) -> DataFrame:
    """Explode each row by day, adding ``t`` and ``ds`` and replacing each of ``array_columns`` with that day's element."""
    other_columns = [name for name in df.columns if name not in array_columns]
    daily = df.selectExpr("*", f"posexplode({vectors.date_array(days)}) AS (t, ds)")
    return daily.selectExpr(
        *other_columns, "ds", "t", *(f"{name}[t] AS {name}" for name in array_columns)
    )


def day_positions_by_period(
    days: Sequence[date], period_key: Callable[[date], Hashable]
) -> dict[Hashable, list[int]]:
    """Group the indices of ``days`` by period, with periods in ascending order."""
    positions = {period: [] for period in sorted(set(map(period_key, days)))}
    for t, day in enumerate(days):
        positions[period_key(day)].append(t)
    return positions


def daily_sums(wide: WideTable, *keys: str) -> DataFrame:
    """Return one row per group with ``n_pages`` and the array of daily totals ``views``. Missing values count as 0."""
    sums = aggregate_vectors(
        wide.rows, keys, "views", len(wide.days), {"views": SUM_OBSERVED}
    )
    return sums.withColumnRenamed("n_rows", "n_pages")


def mean_series(wide: WideTable, *keys: str) -> DataFrame:
    """Return one row per group with ``n_pages`` and the series ``y`` of mean views per page.

    The denominator is the same for every day: missing values count as 0.
    """
    means = F.transform("views", lambda views: views / F.col("n_pages"))
    return daily_sums(wide, *keys).select(*keys, "n_pages", means.alias("y"))


def merge_duplicate_pages(wide: WideTable) -> WideTable:
    """Return one zero-filled row per non-null page, summing duplicate rows by day.

    Unique pages skip the aggregation. Duplicates are aggregated map-side, regardless of how many rows they have.
    They are identified with a broadcast bitmap of bounded size, since joining on page would shuffle and sort all wide
    rows. Hash collisions can cause false positives, which are harmless: aggregating a single row leaves it unchanged.
    """
    pages = wide.rows.filter("page IS NOT NULL")
    keys = [name for name in pages.columns if name != "views"]
    word_expr = f"pmod(xxhash64(page) >> 6, {BITMAP_WORDS}) AS word"
    bit_mask = "shiftleft(1L, int(xxhash64(page) & 63))"
    duplicates = (
        pages.groupBy("page").count().filter("count > 1").selectExpr("page", word_expr)
    )
    bitmap = F.broadcast(
        aggregate_by(duplicates, ["word"], f"bit_or({bit_mask}) AS bits")
    )
    joined = pages.selectExpr("*", word_expr).join(bitmap, "word", "left")
    is_unique = F.expr(f"(nvl(bits, 0) & {bit_mask}) = 0")
    unique_pages = joined.filter(is_unique).selectExpr(
        *keys, f"{vectors.fill_missing_with_zero('views')} AS views"
    )
    merged_pages = daily_sums(WideTable(joined.filter(~is_unique), wide.days), *keys)
    return WideTable(unique_pages.union(merged_pages.drop("n_pages")), wide.days)


def zero_fill_impact(wide: WideTable, *keys: str) -> DataFrame:
    """Compare the zero-filled mean over all pages with the mean over observed pages, per group and day."""
    aggregates = {"views": SUM_OBSERVED, "n_observed": COUNT_OBSERVED}
    sums = aggregate_vectors(wide.rows, keys, "views", len(wide.days), aggregates)
    return by_day(sums, wide.days, *aggregates).selectExpr(
        *keys,
        "ds",
        "n_rows AS n_pages",
        "n_observed",
        "views / n_rows AS mean_filled",
        "try_divide(views, n_observed) AS mean_observed",
    )
