"""Apply ``view_revisions`` to the stored tables. A job resumes when rerun with the same ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import arima
from viewcast.plans.revisions.tables import DailyViews, LanguageTotals, PageModels
from viewcast.sources.tables import read_table
from viewcast.sources.workspace import new_temp_path


def revisions_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert all corrections in arrival order, in up to ``n_batches`` batches, and return the updated daily views."""
    table = DailyViews(spark, out_dir or new_temp_path(spark, "revised-views"))
    table.create(read_table(spark, data_dir, "page_daily"))
    for batch_id, batch in split_into_batches(
        read_table(spark, data_dir, "view_revisions"), n_batches
    ).items():
        table.revise(batch_id, batch)
    return table.read()


def language_totals_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections to each language's daily totals. Return the old and new totals and changed page counts."""
    out_dir = out_dir or new_temp_path(spark, "language-totals")
    totals = LanguageTotals(spark, out_dir, read_table(spark, data_dir, "page_daily"))
    totals.create()
    for batch_id, batch in split_into_batches(
        read_table(spark, data_dir, "view_revisions"), 1
    ).items():
        totals.revise(batch_id, batch)
    return totals.read()


def page_model_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit only the pages affected by the latest corrections and return all stored page models.

    The latest corrections are those from the most recent ``revised_at`` month, and ``refitted`` flags their pages.
    A rerun refits every page whose rows have changed since its stored fit, so the result matches a full rebuild.
    """
    page_daily = read_table(spark, data_dir, "page_daily")
    corrections = read_table(spark, data_dir, "view_revisions")
    month = F.trunc("revised_at", "month")
    (latest_month,) = corrections.agg(F.max(month)).first()
    models = PageModels(spark, out_dir or new_temp_path(spark, "refreshed-models"))
    models.create(page_daily, corrections.filter(month < latest_month))
    models.refresh(page_daily, corrections)
    refitted_pages = (
        corrections.filter(month == latest_month)
        .selectExpr("page", "true AS refitted")
        .distinct()
    )
    flagged_models = (
        models.read().join(refitted_pages, "page", "left").fillna({"refitted": False})
    )
    return flagged_models.select("page", "n_days", "status", "refitted", *arima.TERMS)


def split_into_batches(corrections: DataFrame, count: int) -> dict[str, DataFrame]:
    """Split corrections into at most ``count`` consecutive ``revision_id`` ranges, named after their bounds."""
    min_id, max_id = corrections.agg(F.min("revision_id"), F.max("revision_id")).first()
    if min_id is None:
        return {}
    batch_size = (max_id - min_id) // count + 1
    bounds = [
        (start, min(start + batch_size - 1, max_id))
        for start in range(min_id, max_id + 1, batch_size)
    ]
    return {
        f"ids_{low}_to_{high}": corrections.filter(
            F.col("revision_id").between(low, high)
        )
        for low, high in bounds
    }
