import math
from itertools import product

import numpy as np
from pyspark.sql import Row
from pytest import approx

from tests import awkward, brute_force
from tests.comparison import select
from tests.expected_series import (
    assert_best_fit,
    get_column_values,
    predict_levels,
    grouped,
    pair_series_with_rows,
    group_rows_by,
    load_studied_languages,
    load_wide_pages,
)
from viewcast.plans.languages import reports
from viewcast.plans.languages.configured import StudyConfig, configured_studies


def filter_valid_series(all_series):
    return {
        name: series for name, series in all_series.items() if series.status() == "ok"
    }


def reference_forecast(y):
    return y[-1] * np.exp(brute_force.fit_arima(np.diff(np.log(y)))[1])


def test_stationarity_report(spark, data_dir):
    result = reports.language_stationarity_report(spark, data_dir)
    for series, (level, log_diff) in pair_series_with_rows(
        result, load_studied_languages(data_dir), "language", "transform"
    ):
        assert level[2:5] == approx(brute_force.dickey_fuller(series.y))
        assert level.p_value == approx(
            brute_force.dickey_fuller_p_value(level.adf_stat)
        )
        if series.y.min() > 0:
            assert log_diff[2:5] == approx(
                brute_force.dickey_fuller(np.diff(np.log(series.y)))
            )
            assert log_diff.p_value == approx(
                brute_force.dickey_fuller_p_value(log_diff.adf_stat)
            )
        else:
            assert set(log_diff[2:]) == {None}


def test_correlogram(spark, data_dir):
    result = reports.language_correlogram(spark, data_dir)
    for series, rows in pair_series_with_rows(
        result, filter_valid_series(load_studied_languages(data_dir)), "language", "lag"
    ):
        acf, pacf = brute_force.correlogram(np.diff(np.log(series.y)))
        assert get_column_values(rows, "acf") == approx(acf) and get_column_values(
            rows, "pacf"
        ) == approx(pacf)


def test_fit_and_fitted_values(spark, data_dir, tmp_path):
    result = reports.language_arima_fit(spark, data_dir, str(tmp_path))
    fitted = group_rows_by(
        reports.language_arima_fitted(spark, data_dir), "language", "t"
    )
    assert (
        group_rows_by(spark.read.parquet(f"{tmp_path}/fitted_values"), "language", "t")
        == fitted
    )
    for series, (row,) in pair_series_with_rows(
        result, load_studied_languages(data_dir), "language"
    ):
        assert row.status == series.status()
        if row.status != "ok":
            assert set(row[2:]) == {None} and row.language not in fitted
            continue
        x, n = np.log(series.y), len(series.y) - 1
        residuals = x[1:] - predict_levels(x, row)[:-1]
        assert_best_fit(x, row)
        assert get_column_values(fitted[row.language], "residual") == approx(
            residuals, abs=1e-8
        )
        assert row.rss == approx(residuals @ residuals)
        assert [row.aic, row.bic, row.hqic] == approx(
            np.array([8, 4 * np.log(n), 8 * np.log(np.log(n))]) - 2 * row.loglik
        )


def test_summary_matches_dense_likelihood_hessian(spark, data_dir):
    result = reports.language_arima_summary(spark, data_dir)
    for series, rows in pair_series_with_rows(
        result,
        filter_valid_series(load_studied_languages(data_dir)),
        "language",
        "term",
    ):
        log_diffs = np.diff(np.log(series.y))
        coefs = np.array(get_column_values(rows, "coef"))
        assert_best_fit(np.log(series.y), Row(**{row.term: row.coef for row in rows}))
        hessian = np.zeros((3, 3))
        steps = np.diag([1e-6, 2e-5, 2e-5])
        for i, j, sign_i, sign_j in product(range(3), range(3), (1, -1), (1, -1)):
            mu, phi, theta = coefs + sign_i * steps[i] + sign_j * steps[j]
            loglik, _ = brute_force.dense_loglik(log_diffs, mu, [phi], [theta])
            hessian[i, j] -= sign_i * sign_j * loglik / (4 * steps[i, i] * steps[j, j])
        assert get_column_values(rows, "std_err") == approx(
            np.sqrt(np.linalg.inv(hessian).diagonal()), rel=0.005
        )
        assert get_column_values(rows, "root") == [
            None,
            approx(1 / coefs[1]),
            approx(-1 / coefs[2]),
        ]
        for row in rows:
            assert row.z_score == approx(row.coef / row.std_err)
            assert row.p_value == approx(1 - math.erf(abs(row.z_score) / math.sqrt(2)))
            assert (row.ci_low, row.ci_high) == approx(
                row.coef + 1.959964 * row.std_err * np.array([-1, 1])
            )


def test_backtest_overlay_and_accuracy_are_consistent(spark, data_dir):
    languages = load_studied_languages(data_dir)
    forecasts, mapes = {}, dict.fromkeys(languages)
    for series, rows in pair_series_with_rows(
        reports.language_walk_forward(spark, data_dir),
        filter_valid_series(languages),
        "language",
        "t",
    ):
        y, n = series.y, len(series.y)
        errors = 100 * np.abs(get_column_values(rows, "forecast") - y[-100:]) / y[-100:]
        assert [(row.t, row.ds) for row in rows] == [
            (t, series.day(t)) for t in range(n - 100, n)
        ]
        assert get_column_values(rows[::11], "forecast") == approx(
            [reference_forecast(y[: row.t]) for row in rows[::11]], rel=0.005
        )
        assert get_column_values(rows, "ape") == approx(errors) and get_column_values(
            rows, "mean_ape"
        ) == approx([errors.mean()] * 100)
        forecasts[rows[0].language], mapes[rows[0].language] = get_column_values(
            rows, "forecast"
        ), approx(errors.mean())

    for series, rows in pair_series_with_rows(
        reports.language_forecast_overlay(spark, data_dir), languages, "language", "t"
    ):
        n_train = len(series.y) - 100
        assert get_column_values(rows, "actual") == approx(series.y)
        assert get_column_values(rows, "is_test") == [False] * n_train + [True] * 100
        assert get_column_values(rows, "forecast") == [None] * n_train + forecasts.get(
            rows[0].language, [None] * 100
        )

    scores = reports.language_forecast_accuracy(spark, data_dir).collect()
    assert {row.language: row.mape for row in scores} == mapes
    assert {
        row.language: row.accuracy and 100 - row.accuracy for row in scores
    } == mapes


def test_next_day_forecast(spark, awkward_dir):
    means = grouped(
        awkward_dir,
        "SELECT language, ds, y FROM language_means JOIN reported USING (language)",
    )
    models = group_rows_by(
        reports.language_arima_fit(spark, awkward_dir, languages=list(means)),
        "language",
    )
    for series, (row,) in pair_series_with_rows(
        reports.language_next_day_forecast(spark, awkward_dir),
        filter_valid_series(means),
        "language",
    ):
        assert row.ds == series.day(len(series.y))
        assert row.forecast == approx(reference_forecast(series.y), rel=0.005)
        (model,) = models[row.language]
        _, sigma2 = brute_force.dense_loglik(
            np.diff(np.log(series.y)), model.mu, [model.phi], [model.theta]
        )
        assert (row.lower_95, row.upper_95) == approx(
            row.forecast * np.exp([-1.959964, 1.959964]) ** np.sqrt(sigma2)
        )


def test_each_configured_study_has_its_own_site_languages_and_holdout(spark, tmp_path):
    y = np.array(awkward.generate_traffic(np.random.default_rng(0), 100))
    doubling_views = 2.0 ** np.arange(len(y))
    pages = {
        "A_it.books.example": y,
        "B_it.films.example": 0 * y,
        "C_nl.films.example": doubling_views,
        None: y,
    }
    input_dir = awkward.write_tables(
        tmp_path, traffic_wide=[(page, *views) for page, views in pages.items()]
    )
    configs = [
        StudyConfig("books.example", ["it", "nl"], 5),
        StudyConfig("films.example", ["it", "nl"], 20),
    ]
    mape = np.mean(
        [100 * abs(reference_forecast(y[:t]) / y[t] - 1) for t in range(-5, 0)]
    )
    assert sorted(
        configured_studies(spark, input_dir, f"{tmp_path}/out", configs).collect()
    ) == [
        (
            "books.example",
            "it",
            5,
            "ok",
            1,
            approx(mape, rel=0.01),
            approx(100 - mape, rel=0.01),
        ),
        ("books.example", "nl", 5, "no_pages", 0, None, None),
        ("films.example", "it", 20, "non_positive", 1, None, None),
        ("films.example", "nl", 20, "constant", 1, None, None),
    ]
    expected_counts = dict(
        daily_means=150,
        top_pages=1,
        stationarity=2,
        correlogram=31,
        model_summary=3,
        backtest=5,
    )
    assert {
        name: spark.read.parquet(f"{tmp_path}/out/study_0/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_segment_skill(spark, awkward_dir):
    segments = grouped(
        awkward_dir,
        "SELECT language || channel, ds, avg(views) FROM wide_cells GROUP BY ALL",
    )
    result = reports.segment_forecast_skill(spark, awkward_dir).selectExpr(
        "*", "language || channel AS segment"
    )
    for series, (row,) in pair_series_with_rows(result, segments, "segment"):
        y = series.y
        assert row.status == series.status(holdout=100)
        if row.status != "ok":
            assert (row.mape, row.naive_mape, row.skill) == (None, None, None)
            continue
        assert row.naive_mape == approx(
            np.mean(100 * np.abs(np.diff(y[-101:])) / y[-100:])
        )
        assert row.skill == approx(1 - row.mape / row.naive_mape)
        if row.segment == "endesktop_all-agents":
            errors = [
                100 * abs(reference_forecast(y[:t]) / y[t] - 1)
                for t in range(len(y) - 100, len(y))
            ]
            assert row.mape == approx(np.mean(errors), rel=0.005)


def test_top_down_forecasts_sum_to_language_forecast(spark, data_dir):
    language_totals = grouped(
        data_dir,
        "SELECT language, ds, sum(views) FROM merged_cells JOIN reported USING (language) GROUP BY ALL",
    )
    pages_by_language = dict(
        select(
            data_dir,
            "SELECT language, list(DISTINCT page) FROM merged_cells GROUP BY language",
        )
    )
    for series, rows in pair_series_with_rows(
        reports.top_down_page_forecast(spark, data_dir),
        filter_valid_series(language_totals),
        "language",
        "page",
    ):
        shares = [
            load_wide_pages(data_dir)[row.page].y[-22:].sum() / series.y[-22:].sum()
            for row in rows
        ]
        assert get_column_values(rows, "page") == sorted(
            pages_by_language[rows[0].language]
        )
        assert get_column_values(rows, "share") == approx(shares)
        assert rows[0].language_forecast == approx(
            reference_forecast(series.y), rel=0.005
        )
        assert sum(get_column_values(rows, "forecast")) == approx(
            rows[0].language_forecast
        )
