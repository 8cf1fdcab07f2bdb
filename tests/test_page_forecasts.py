import numpy as np
from pytest import approx

from tests import brute_force
from tests.awkward import DAYS, write_tables
from tests.expected_series import (
    assert_best_fit,
    get_column_values,
    predict_levels,
    pair_series_with_rows,
    group_rows_by,
    load_valid_pages,
    watched_pages,
    load_wide_pages,
)
from viewcast.plans.pages import forecasts


def get_next_week_dates(series):
    return [series.day(len(series.y) + offset) for offset in range(7)]


def test_next_day_forecast(spark, data_dir):
    for series, (row,) in pair_series_with_rows(
        forecasts.page_next_day_forecast(spark, data_dir),
        load_wide_pages(data_dir),
        "page",
    ):
        assert (row.ds, row.status) == (
            series.day(len(series.y)),
            series.status(as_recorded=False),
        )
        if row.status == "ok":
            x = np.log1p(series.y)
            assert_best_fit(x, row)
            assert row.forecast == approx(max(0, np.expm1(predict_levels(x, row)[-1])))
        else:
            assert set(row[3:]) == {None}


def test_horizon_forecast_matches_conditional_expectation(spark, data_dir):
    for series, rows in pair_series_with_rows(
        forecasts.page_horizon_forecast(spark, data_dir),
        load_valid_pages(data_dir),
        "page",
        "horizon",
    ):
        _, _, _, mu, phi, theta, sigma2, *_ = rows[0]
        log_forecast = brute_force.forecast_levels(np.log(series.y), mu, phi, theta, 30)
        weights = np.cumsum([1, *((phi + theta) * phi ** np.arange(29))])
        margin = 1.959964 * np.sqrt(sigma2 * np.cumsum(weights**2))
        assert get_column_values(rows, "ds") == [
            series.day(len(series.y) + offset) for offset in range(30)
        ]
        assert get_column_values(rows, "forecast") == approx(np.exp(log_forecast))
        assert get_column_values(rows, "lower_95") == approx(
            np.exp(log_forecast - margin)
        )
        assert get_column_values(rows, "upper_95") == approx(
            np.exp(log_forecast + margin)
        )


def test_seasonal_arima(spark, data_dir):
    for series, rows in pair_series_with_rows(
        forecasts.seasonal_arima_forecast(spark, data_dir),
        load_valid_pages(data_dir, 62),
        "page",
        "ds",
    ):
        x, coefs = np.log(series.y), (rows[0].phi, rows[0].theta, rows[0].theta_7)
        sse, log_forecast = brute_force.seasonal_arima(x, *coefs)

        def loss(*unit_params, x=x):
            return brute_force.seasonal_arima(
                x, *map(brute_force.coefficient, unit_params)
            )[0]

        assert max(map(abs, coefs)) < 1
        assert (
            rows[0].sse == approx(sse)
            and sse < 1.01 * brute_force.grid_search(loss, 3, 13)[0]
        )
        assert get_column_values(rows, "ds") == get_next_week_dates(series)
        assert get_column_values(rows, "forecast") == approx(np.exp(log_forecast))


def test_holt_winters(spark, data_dir):
    eligible_pages = {
        page: series
        for page, series in watched_pages(data_dir).items()
        if len(series.y) >= 30
    }
    for series, rows in pair_series_with_rows(
        forecasts.holt_winters_forecast(spark, data_dir), eligible_pages, "page", "ds"
    ):
        x, (alpha, beta, gamma) = np.log1p(series.y), rows[0][2:5]
        sse, log_forecast = brute_force.holt_winters(x, alpha, beta, gamma)

        def loss(a, b, c, x=x):
            return brute_force.holt_winters(x, a**2, a**2 * b**2, (1 - a**2) * c**2)[0]

        assert 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha
        assert (
            rows[0].sse == approx(sse)
            and sse <= 1.01 * brute_force.grid_search(loss, 3, 11)[0] + 1e-12
        )
        assert get_column_values(rows, "ds") == get_next_week_dates(series)
        assert get_column_values(rows, "forecast") == approx(
            np.expm1(log_forecast).clip(min=0), abs=1e-9, rel=1e-6
        )


def test_best_model_forecasts_one_week_for_every_page(spark, awkward_dir, tmp_path):
    result = forecasts.best_model_forecast(spark, awkward_dir, str(tmp_path))
    leaderboard = group_rows_by(
        spark.read.parquet(f"{tmp_path}/leaderboard"), "page", "rank"
    )
    for series, rows in pair_series_with_rows(
        result, watched_pages(awkward_dir), "page", "ds"
    ):
        ranked_models = leaderboard[rows[0].page]
        assert get_column_values(rows, "ds") == get_next_week_dates(series)
        assert all(
            0 <= row.forecast < np.inf and row.model == ranked_models[0].model
            for row in rows
        )
        if len(series.y) >= 35:
            x = np.log1p(series.y)
            errors = {row.model: row.backtest_error for row in ranked_models}
            assert errors["previous_week"] == approx(np.abs(x[-28:] - x[-35:-7]).mean())
            assert rows[0].backtest_error == min(errors.values())
    assert max(map(len, leaderboard.values())) == 7


def test_best_model_outperforms_baselines_on_holdout_week(spark, tmp_path):
    rng = np.random.default_rng(3)
    t = np.arange(len(DAYS))
    actuals = {
        f"page {i}": rng.poisson(
            200 * np.exp(0.01 * t * (i % 3 - 1) + 0.8 * (t % 7 == i % 7))
        )
        for i in range(20)
    }
    rows = [
        (page, day, views)
        for page, y in actuals.items()
        for day, views in zip(DAYS[:-7], y)
    ]
    forecasts_by_page = group_rows_by(
        forecasts.best_model_forecast(spark, write_tables(tmp_path, page_daily=rows)),
        "page",
        "ds",
    )

    def mean_abs_log_error(forecast_fn):
        return np.mean(
            [np.abs(np.log(forecast_fn(page) / y[-7:])) for page, y in actuals.items()]
        )

    best_model_error = mean_abs_log_error(
        lambda page: np.array(get_column_values(forecasts_by_page[page], "forecast"))
    )
    assert best_model_error < 0.9 * min(
        mean_abs_log_error(lambda page: actuals[page][-8]),
        mean_abs_log_error(lambda page: actuals[page][-14:-7]),
    )
