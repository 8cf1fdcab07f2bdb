"""Apply late-arriving corrections to daily counts. The latest ``revised_at`` wins, then the highest ``revision_id``.

A correction with null ``views`` is a tombstone that withdraws the day's count. Tombstones are retained like any
other correction, so they still supersede older corrections that arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.operators import series, traffic
from viewcast.operators.grouping import latest_by

KEY_COLUMNS = ["page", "ds"]


def latest(versions: DataFrame) -> DataFrame:
    """Return the latest version for each page and day."""
    return latest_by(KEY_COLUMNS, "revised_at", "revision_id")(versions)


def revised(versions: DataFrame) -> DataFrame:
    """Return the latest version for each page and day from a mix of original rows and corrections.

    Originals have a null ``revision_id`` and must be unique per page and day, as only corrections are deduplicated.
    Tombstones are included in the result.
    """
    corrections = versions.filter("revision_id IS NOT NULL")
    return (
        versions.filter("revision_id IS NULL")
        .join(corrections, KEY_COLUMNS, "anti")
        .unionByName(latest(corrections))
    )


def revised_series(page_daily: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build zero-filled series spanning the days of both tables, overriding each count with its latest revision."""
    overrides = latest(revisions).selectExpr(*KEY_COLUMNS, "nvl(views, 0) AS revised")
    count_expr = f"nvl(max(IF({{here}}, revised, NULL)), {series.MAX_VIEWS_EXPR})"
    return series.build_zero_filled_series(
        page_daily.unionByName(overrides, allowMissingColumns=True), count=count_expr
    )


def as_original_versions(daily: DataFrame) -> DataFrame:
    return daily.selectExpr(
        *KEY_COLUMNS,
        "views",
        "bigint(NULL) AS revision_id",
        "CAST(NULL AS timestamp_ntz) AS revised_at",
    )


def drop_withdrawn(versions: DataFrame) -> DataFrame:
    return versions.filter("revision_id IS NULL OR views IS NOT NULL").select(
        *KEY_COLUMNS, "views", "revision_id"
    )


def revision_impact_by_language(corrections: DataFrame) -> DataFrame:
    """Sum the ``change`` from ``original`` to ``views`` and count the changed pages, per language and day."""
    change = F.zeroifnull("views") - F.zeroifnull("original")
    by_language = traffic.with_language(corrections).groupBy("language", "ds")
    return by_language.agg(
        F.sum(change).alias("change"), F.count_if(change != 0).alias("n_changed")
    )
