"""Stored tables that apply corrections in incremental batches.

Each batch writes only what it changes. Batches are idempotent, even when replayed under a different batch ID, and can
be applied in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import arima, revisions, series, traffic
from viewcast.operators.grouping import latest_by
from viewcast.sources.stored import BY_MONTH, Partitioning, SnapshotTable, StoredTable
from viewcast.sources.workspace import materialize

INITIAL_BATCH = "initial"
VERSIONS_SCHEMA = (
    "page string, ds date, views bigint, revision_id bigint, revised_at timestamp_ntz"
)


class DailyViews:
    """Merge-on-read table with one view count per page and day, along with its source revision. Corrections are
    stored as deltas that override the original counts at read time."""

    def __init__(
        self, spark: SparkSession, folder: str, partitioning: Partitioning | None = None
    ):
        self._table = StoredTable(
            spark,
            f"{folder}/daily_views",
            VERSIONS_SCHEMA,
            partitioning,
            revisions.revised,
        )

    def create(self, page_daily: DataFrame) -> None:
        self._table.add(
            INITIAL_BATCH,
            revisions.as_original_versions(series.daily_counts(page_daily)),
        )

    def revise(self, batch_id: str, corrections: DataFrame) -> None:
        self._table.add(batch_id, revisions.latest(corrections))

    def read(self) -> DataFrame:
        return revisions.drop_withdrawn(self._table.read())


class LanguageTotals:
    """Daily view totals per language, before and after the corrections applied so far.

    Also stores the latest correction per key with the original count it replaces, so refresh cost scales with
    the number of corrections and unrevised pages are never re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str, page_daily: DataFrame):
        totals_schema = "language string, ds date, old_views bigint, new_views bigint, n_changed bigint"
        corrections_schema = f"{VERSIONS_SCHEMA}, original bigint"
        self._page_daily = page_daily
        self._totals = SnapshotTable(spark, f"{folder}/totals", totals_schema)
        self._corrections = StoredTable(
            spark,
            f"{folder}/corrections",
            corrections_schema,
            BY_MONTH,
            revisions.latest,
        )

    def create(self) -> None:
        daily = series.daily_counts(
            traffic.with_language(self._page_daily), ["page", "language"]
        )
        by_language = daily.groupBy("language", "ds")
        totals = by_language.agg(F.zeroifnull(F.sum("views")).alias("old_views"))
        self._totals.add(
            INITIAL_BATCH,
            totals.selectExpr("*", "old_views AS new_views", "0L AS n_changed"),
        )

    def revise(self, batch_id: str, corrections: DataFrame) -> None:
        # Materialize so Spark knows the size: it can use a broadcast join if it fits, or else split skewed keys.
        latest_corrections = materialize(revisions.latest(corrections), "winners")
        rows_in_range = self._page_daily.filter(
            F.col("ds").between(
                *latest_corrections.agg(F.min("ds"), F.max("ds")).first()
            )
        )
        affected_rows = rows_in_range.join(
            latest_corrections, revisions.KEY_COLUMNS, "semi"
        )
        originals = affected_rows.groupBy(*revisions.KEY_COLUMNS).agg(
            F.max("views").alias("original")
        )
        self._corrections.add(
            batch_id, latest_corrections.join(originals, revisions.KEY_COLUMNS, "left")
        )

        impact = revisions.revision_impact_by_language(
            self._corrections.read(BY_MONTH.values_in(latest_corrections))
        )
        joined = self.read().join(
            impact.withColumnRenamed("n_changed", "n_now"), ["language", "ds"], "full"
        )
        updated = joined.withColumn("old_views", F.zeroifnull("old_views")).withColumns(
            {
                "new_views": F.expr("nvl(old_views + change, new_views)"),
                "n_changed": F.nvl("n_now", "n_changed"),
            }
        )
        self._totals.add(batch_id, updated)

    def read(self) -> DataFrame:
        return self._totals.read()


class PageModels:
    """One model of ln(1 + views) per page, with a digest of its training data in ``inputs`` for change detection."""

    def __init__(self, spark: SparkSession, folder: str):
        fields = ", ".join(
            f"{name} double" for name in ("last_log", *arima.MODEL_FIELDS)
        )
        schema = f"page string, batch int, inputs bigint, first_ds date, n_days int, status string, {fields}"
        self._table = StoredTable(
            spark, f"{folder}/models", schema, merge=latest_by(["page"], "batch")
        )

    def create(self, page_daily: DataFrame, corrections: DataFrame) -> None:
        """Fit models for all pages, unless the table already exists."""
        self._fit(
            0, _compute_input_digests(page_daily, corrections), page_daily, corrections
        )

    def refresh(self, page_daily: DataFrame, corrections: DataFrame) -> None:
        """Refit and upsert models only for pages that are new or whose input digest has changed."""
        stale_pages = _compute_input_digests(page_daily, corrections).join(
            self.read(), ["page", "inputs"], "anti"
        )
        stale_pages = materialize(stale_pages, "stale-pages")
        if not stale_pages.isEmpty():
            affected_inputs = (
                df.join(stale_pages, "page", "semi") for df in (page_daily, corrections)
            )
            self._fit(self._table.count(), stale_pages, *affected_inputs)

    def read(self) -> DataFrame:
        return self._table.read()

    def _fit(
        self,
        batch_id: int,
        digests: DataFrame,
        page_daily: DataFrame,
        corrections: DataFrame,
    ) -> None:
        validated = series.validate_series(
            revisions.revised_series(page_daily, corrections), allow_zero=True
        )
        models = arima.fit(validated).withColumns(
            {"batch": F.lit(batch_id), "n_days": F.size("y")}
        )
        self._table.add(batch_id, models.join(digests, "page"))


def _compute_input_digests(page_daily: DataFrame, corrections: DataFrame) -> DataFrame:
    rows = page_daily.unionByName(corrections, allowMissingColumns=True)
    return rows.groupBy("page").agg(
        F.sum(F.hash("ds", "views", "revision_id", "revised_at")).alias("inputs")
    )
