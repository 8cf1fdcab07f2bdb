"""Out-of-sample backtests of forecasts for the tracked pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import arima, evaluation, regression, series, traffic
from viewcast.operators.grouping import aggregate_by, repartition_by_keys
from viewcast.plans.pages.inputs import (
    MONITORING_START,
    read_filled_series,
    read_screened_series,
)
from viewcast.sources.stored import StoredTable
from viewcast.sources.workspace import materialize, new_temp_path, save

SCORES_SCHEMA = "page string, status string, n_scored bigint, mape double, accuracy double, naive_mape double"


def page_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid page's last 100 days, refitting for each day. Invalid pages get a single status row."""
    backtest = arima.walk_forward(
        read_screened_series(spark, data_dir, holdout=series.HOLDOUT_DAYS)
    )
    ds = F.date_add("first_ds", "t").alias("ds")
    return backtest.select(
        "page", ds, "status", "t", "actual", *arima.TERMS, "forecast", "ape"
    )


def selected_order_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout: int = series.HOLDOUT_DAYS,
) -> DataFrame:
    """Return walk-forward forecasts for each valid page's holdout period and the following day.

    The ARIMA order is selected on the data before the holdout. Writes ``forecasts`` and ``errors``, which compares
    each page's MAPE with that of order (1,1,1).
    """
    out_dir = out_dir or new_temp_path(spark, "selected-orders")
    pages = read_screened_series(
        spark, data_dir, holdout=holdout, steady_growth="constant_growth"
    )
    backtest = arima.walk_forward_with_order_selection(
        pages, ["page", "first_ds"], holdout
    )
    backtest = save(
        backtest.selectExpr(
            "page", "first_ds + t AS ds", "* EXCEPT (page, first_ds, t)"
        ),
        f"{out_dir}/forecasts",
    )
    save(
        aggregate_by(
            backtest,
            ["page", "p", "q"],
            "avg(ape) AS mape",
            "avg(plain_ape) AS plain_mape",
        ),
        f"{out_dir}/errors",
    )
    return backtest.drop("plain_ape")


def page_forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Return every page's backtest scores and the MAPE of the naive previous-day forecast. Writes ``scores``.

    Pages are scored in ``n_shards`` shards, each committed separately. A rerun with the same ``out_dir`` processes
    only unscored pages, including new ones. An interrupted run loses at most one shard of work.
    """
    table = StoredTable(
        spark,
        f"{out_dir or new_temp_path(spark, 'page-accuracy')}/scores",
        SCORES_SCHEMA,
    )
    pages = read_filled_series(spark, data_dir).join(table.read(), "page", "anti")
    pending = materialize(
        pages.withColumn("shard", F.pmod(F.xxhash64("page"), n_shards)),
        "unscored",
        by="shard",
    )
    for (shard,) in sorted(pending.select("shard").distinct().collect()):
        table.add(
            table.count(),
            score_pages(
                repartition_by_keys(pending.filter(F.col("shard") == shard), "page")
            ),
        )
    return table.read()


def score_pages(filled_series: DataFrame) -> DataFrame:
    """Backtest each zero-filled series on ln(1 + y) and return one ``SCORES_SCHEMA`` row per series."""
    validated = series.validate_series(
        filled_series, holdout=series.HOLDOUT_DAYS, allow_zero=True
    )
    scores = evaluation.score(
        arima.walk_forward(validated, allow_zero=True), ["page", "status"]
    )
    n_scored_expr = "IF(status = 'ok', n_scored, NULL) AS n_scored"
    return scores.selectExpr(
        "page", "status", n_scored_expr, "mape", "accuracy", "naive_mape"
    )


def interval_calibration(
    spark: SparkSession,
    data_dir: str,
    days_ahead: int = 30,
    holdout: int = series.HOLDOUT_DAYS,
) -> DataFrame:
    """Compute page forecast error, 95% interval coverage and the calibration needed, by language and horizon."""
    pages = traffic.with_language(
        read_screened_series(
            spark, data_dir, holdout=holdout, steady_growth="constant_growth"
        )
    )
    forecasts = arima.horizon_backtest(pages, ["language"], days_ahead, holdout)
    return evaluation.calibration_metrics(forecasts, ["language", "horizon"])


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of four baseline forecasts over each page's last 100 days, as a benchmark for the models."""
    return evaluation.baseline_scores(read_filled_series(spark, data_dir))


def global_forecast_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = MONITORING_START,
) -> DataFrame:
    """Forecast one day ahead from ``holdout_start`` onwards, using a global model trained on all pages' earlier data.

    Writes the ``model``, the ``forecasts`` made with the saved model, and ``holdout_error``, which compares their
    error with that of the naive previous-day forecast.
    """
    out_dir = out_dir or new_temp_path(spark, "shared-model")
    pages = materialize(read_filled_series(spark, data_dir), "series")
    model = save(
        regression.train_shared_model(pages, holdout_start), f"{out_dir}/model"
    )
    forecasts = save(
        regression.apply_shared_model(pages, model, holdout_start),
        f"{out_dir}/forecasts",
    )
    save(regression.holdout_error(forecasts), f"{out_dir}/holdout_error")
    return forecasts
