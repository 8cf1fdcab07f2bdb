import numpy as np
from pytest import approx

from tests import brute_force
from tests.awkward import DAYS, write_tables
from tests.expected_series import (
    get_column_values,
    pair_series_with_rows,
    group_rows_by,
    load_valid_pages,
    watched_pages,
)
from viewcast.plans.pages import diagnostics


def test_stationarity_matches_reference_regressions(spark, data_dir):
    result = diagnostics.page_stationarity(spark, data_dir)
    for series, rows in pair_series_with_rows(
        result, watched_pages(data_dir), "page", "transform"
    ):
        assert [(row.transform, row.status) for row in rows] == [
            ("level", series.status()),
            ("log_diff", series.status()),
        ]
        for row in rows:
            expected = None
            if row.status == "ok":
                expected = brute_force.dickey_fuller(
                    series.y if row.transform == "level" else np.diff(np.log(series.y))
                )
            if expected is None:
                assert set(row[3:]) == {None}
            else:
                assert (row.used_lag, row.n_obs, row.adf_stat) == approx(expected)
                assert row.p_value == approx(
                    brute_force.dickey_fuller_p_value(expected[2]), rel=1e-5
                )
                assert row.crit_1pct < row.crit_5pct < row.crit_10pct
                assert row.is_stationary == (row.adf_stat <= row.crit_1pct)


def test_correlogram_matches_brute_force(spark, data_dir):
    for series, rows in pair_series_with_rows(
        diagnostics.page_correlogram(spark, data_dir),
        load_valid_pages(data_dir, 62),
        "page",
        "lag",
    ):
        acf, pacf = brute_force.correlogram(np.diff(np.log(series.y)))
        assert get_column_values(rows, "lag") == list(range(31))
        assert get_column_values(rows, "acf") == approx(acf)
        assert get_column_values(rows, "pacf") == approx(pacf)


def test_level_shifts_match_exhaustive_search(spark, data_dir):
    shifts_by_page = group_rows_by(
        diagnostics.page_level_shifts(spark, data_dir), "page", "ds"
    )
    assert shifts_by_page
    for page, series in watched_pages(data_dir).items():
        expected_shifts, rows = sorted(
            brute_force.detect_level_shifts(np.log1p(series.y))
        ), shifts_by_page.get(page, [])
        assert get_column_values(rows, "ds") == [
            series.day(shift[0]) for shift in expected_shifts
        ]
        assert [row[2:] for row in rows] == [
            approx(shift[1:]) for shift in expected_shifts
        ]


def test_deterministic_series_return_null_statistics(spark, tmp_path):
    views_by_page = {
        "doubling": [2**t for t in range(63)],
        "alternating": [3, 8] * 40 + [3],
        "ramp": range(1, 90),
    }
    rows = [
        (page, day, views)
        for page, counts in views_by_page.items()
        for day, views in zip(DAYS, counts)
    ]
    input_dir = write_tables(tmp_path, page_daily=rows)

    adf_results = group_rows_by(
        diagnostics.page_stationarity(spark, input_dir), "page", "transform"
    )
    for row in (
        *adf_results["doubling"],
        *adf_results["alternating"],
        adf_results["ramp"][0],
    ):
        assert (row.status, row.adf_stat, row.is_stationary) == ("ok", None, None)

    correlograms = group_rows_by(
        diagnostics.page_correlogram(spark, input_dir), "page", "lag"
    )
    assert [(row.acf, row.pacf) for row in correlograms["doubling"]] == [
        (None, None)
    ] * 31
    assert get_column_values(correlograms["alternating"], "pacf") == [
        1,
        approx(-1),
        *[None] * 29,
    ]
