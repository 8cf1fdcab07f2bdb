"""Test the operators on custom inputs rather than the standard tables."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tests import awkward
from tests.expected_series import assert_best_fit
from viewcast.functions import scores, windows
from viewcast.functions.batched import apply_batched_kernel
from viewcast.functions.page_keys import extract_language
from viewcast.operators import arima, evaluation, series


def test_models_support_arbitrary_grouping_keys(spark):
    rng = np.random.default_rng(0)
    keys = ["site", "country"]
    counts = {
        (site, country): awkward.generate_traffic(rng, 80)
        for site in (1, 2)
        for country in ("no", None)
    }
    rows = [
        (*key, day, float(views))
        for key, y in counts.items()
        for day, views in zip(awkward.DAYS, y)
    ]
    series_df = series.build_zero_filled_series(
        spark.createDataFrame(rows, "site int, country string, ds date, views double"),
        keys,
    )
    for model in arima.fit(
        series.validate_series(series_df, allow_zero=True)
    ).collect():
        assert_best_fit(np.log1p(counts[model.site, model.country]), model)
    backtest_df = arima.walk_forward(
        series.validate_series(series_df, holdout=28, allow_zero=True),
        holdout=28,
        allow_zero=True,
    )
    assert {
        row[:2]: row.n_scored for row in evaluation.score(backtest_df, keys).collect()
    } == dict.fromkeys(counts, 28)


def test_outlier_date_does_not_affect_other_pages(spark):
    y = awkward.generate_traffic(np.random.default_rng(0), 80)
    rows = [
        (page, day, views)
        for page in ("plain", "stray")
        for day, views in zip(awkward.DAYS, y)
    ]

    def fit_models(*extra_rows):
        series_df = series.build_zero_filled_series(
            spark.createDataFrame(
                [*rows, *extra_rows], "page string, ds date, views bigint"
            )
        )
        return sorted(
            arima.fit(series.validate_series(series_df.coalesce(1), allow_zero=True))
            .drop("x", "y")
            .collect()
        )

    clean_model, outlier_model = fit_models(("stray", date(1969, 12, 3), 4))
    baseline_model, _ = fit_models()
    assert clean_model[:3] == baseline_model[:3] and clean_model[3:] == approx(
        baseline_model[3:], rel=1e-9
    )
    assert outlier_model.first_ds + timedelta(days=outlier_model.n_obs) == awkward.DAYS[
        -1
    ] and np.isfinite(outlier_model.loglik)


def test_batched_kernel_preserves_row_alignment(spark):
    def kernel(vectors, offsets):
        assert len(vectors) == 1 or len(vectors) * max(map(len, vectors)) <= 6
        return {
            "total": [v.sum() + offset for v, offset in zip(vectors, offsets)],
            "twice": [2 * v for v in vectors],
        }

    values = [[1], None, [1] * 9, [], [2, 3], [4, None], None, [5]]
    df = spark.createDataFrame(enumerate(values), "i int, values array<int>").coalesce(
        1
    )
    result_col = apply_batched_kernel(
        kernel, "total double, twice array<int>", "values", "i", cells_per_call=6
    )
    assert [row[0] for row in df.select(result_col).collect()] == [
        (1, [2]),
        None,
        (11, [2] * 9),
        (3, []),
        (9, [4, 6]),
        (None, [8, None]),
        None,
        (12, [10]),
    ]


def test_window_statistics_preserve_precision_for_large_values(spark):
    level = 10**15
    series_df = spark.createDataFrame(
        [([level + v for v in (10, 12, 11, 15)],)], "y array<bigint>"
    )
    stat_exprs = (
        statistic("y", "t", 3)
        for statistic in (windows.mean, windows.std, windows.median)
    )
    rows = (
        series_df.selectExpr("y", "explode(sequence(0, 3)) AS t")
        .selectExpr(*stat_exprs)
        .collect()
    )
    assert rows[:3] == [
        (None, None, None),
        (None, None, None),
        (level + 11, 1, level + 11),
    ]
    assert rows[3][1:] == (approx(2.081666), level + 12)


def test_critical_values_match_published_table(spark):
    # MacKinnon's values for 100 observations.
    critical_values_df = spark.range(1).selectExpr(
        *(scores.dickey_fuller_critical_value(level, "100") for level in (1, 5, 10))
    )
    assert critical_values_df.first() == approx((-3.4975, -2.8909, -2.5824), abs=1e-4)


def test_extract_language_handles_unusual_keys(spark):
    expected = {
        "A_en.pedia.example_desktop_all-agents": "en",
        "A_simple.pedia.example_desktop_all-agents": "le",
        "About_fr-pedia-example_es.pedia.example": "fr",
        "A_EN.pedia.example_desktop_all-agents": "no_lang",
        None: "no_lang",
    }
    pages_df = spark.createDataFrame([(page,) for page in expected], "page string")
    assert (
        dict(pages_df.select("page", extract_language(F.col("page"))).collect())
        == expected
    )
