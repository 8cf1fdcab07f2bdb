"""Score stored per-page models against daily actuals that arrive after fitting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import scores, vectors
from viewcast.operators import arima, packing, series
from viewcast.operators.grouping import aggregate_by, latest_by
from viewcast.sources.stored import BY_MONTH, SnapshotTable, StoredTable
from viewcast.streaming.job import StreamJob

STATE_SCHEMA = ", ".join(f"{name} double" for name in arima.STATE_FIELDS)
SCORE_COLUMNS = ("page", "ds", "actual", *arima.TERMS, "forecast", "ape")


class ForecastMonitor(StreamJob):
    """Compare each modelled page's actuals from ``start`` onward with one-day-ahead forecasts, without refitting.

    A late or duplicate row changes all subsequent forecasts. Each score is stored with that day's resulting model
    state, so each page in a batch resumes from its last unchanged day without reading or rewriting earlier history.
    """

    def __init__(self, spark: SparkSession, folder: str, start: date):
        super().__init__(spark, folder)
        self.first_day = start
        self.models = SnapshotTable(
            spark, f"{folder}/models", f"page string, ds date, {STATE_SCHEMA}"
        )
        scores_schema = f"page string, ds date, batch bigint, actual bigint, forecast double, ape double, {STATE_SCHEMA}"
        self.scores = StoredTable(
            spark,
            f"{folder}/scores",
            scores_schema,
            BY_MONTH,
            latest_by(["page", "ds"], "batch"),
        )
        self.ends = StoredTable(
            spark,
            f"{folder}/ends",
            "page string, ds date",
            merge=latest_by(["page"], "ds"),
        )

    def fit(self, page_daily_df: DataFrame) -> None:
        """Fit and store one model per page on its history before ``start``, unless the models are already stored."""
        history_df = series.build_zero_filled_series(
            page_daily_df.filter(F.col("ds") < self.first_day)
        )
        models_df = arima.fit(
            series.validate_series(history_df, allow_zero=True).filter("status = 'ok'")
        )
        self.models.add(
            "initial", models_df.withColumn("ds", F.date_add("first_ds", "n_obs"))
        )
        self.ends.add("initial", self.models.read())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("ds") >= self.first_day)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Treat null or negative counts as 0 so that the row still extends its page's series.
        updates_df = batch_df.selectExpr("page", "ds", "greatest(views, 0) AS views")
        date_ranges_df = aggregate_by(
            updates_df, ["page"], "min(ds) AS first", "max(ds) AS last"
        ).join(self.ends.read(), "page")
        date_ranges_df = date_ranges_df.selectExpr(
            "page", "least(first - 1, ds) AS unchanged", "greatest(last, ds) AS last"
        ).persist()
        try:
            self.scores.add(
                batch_id,
                self._changed_scores(updates_df, date_ranges_df).withColumn(
                    "batch", F.lit(batch_id)
                ),
            )
            self.ends.add(batch_id, date_ranges_df.withColumnRenamed("last", "ds"))
        finally:
            date_ranges_df.unpersist()

    def read(self) -> DataFrame:
        return self.scores.read().select(*SCORE_COLUMNS)

    def _changed_scores(
        self, updates_df: DataFrame, date_ranges_df: DataFrame
    ) -> DataFrame:
        months_df = date_ranges_df.selectExpr(
            "explode(sequence(trunc(unchanged, 'month'), last, INTERVAL 1 MONTH)) AS ds"
        )
        existing_scores_df = (
            self.scores.read(BY_MONTH.values_in(months_df))
            .join(date_ranges_df, "page", "semi")
            .join(date_ranges_df, "page")
        )
        initial_states_df = self.models.read().join(
            date_ranges_df.filter(F.col("unchanged") < self.first_day), "page", "semi"
        )
        states_df = initial_states_df.union(
            existing_scores_df.filter("ds = unchanged").select(
                initial_states_df.columns
            )
        )
        actuals_df = updates_df.union(
            existing_scores_df.filter("ds > unchanged").select("page", "ds", "actual")
        )
        return (
            packing.pack_series(
                actuals_df, ["page"], f"nvl({series.MAX_VIEWS_EXPR}, 0)", "0L"
            )
            .join(states_df, "page")
            .withColumn(
                "y",
                F.expr("concat(array_repeat(0L, first - unix_date(ds) - 1), cells)"),
            )
            .withColumn("path", arima.advance_state(F.expr(series.LOG1P_EXPR)))
            .selectExpr("*", f"{vectors.elements('y')} AS (t, actual)")
            .selectExpr(
                "page",
                "ds + t + 1 AS ds",
                "actual",
                *arima.TERMS,
                f"{scores.from_log1p('path.expected[t]')} AS forecast",
                f"{scores.percentage_error('forecast')} AS ape",
                "log1p(actual) AS last_log",
                "path.next_step[t] AS next_step",
                "path.next_variance[t] AS next_variance",
            )
            .filter(F.col("ds") >= self.first_day)
        )
