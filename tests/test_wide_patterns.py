from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests import awkward
from tests.comparison import select
from tests.expected_series import get_column_values, group_rows_by, load_wide_pages
from viewcast.kernels.curves import packed, standardise_curves, unpack_curves
from viewcast.operators import clustering, distribution, factors, similarity, traffic
from viewcast.plans.wide import audience, patterns, quality
from viewcast.sources.tables import read_wide
from viewcast.sources.wide import WideTable


def load_raw_cells(data_dir):
    return np.array(
        [
            raw
            for (raw,) in select(data_dir, "SELECT raw FROM wide_rows ORDER BY row_id")
        ],
        dtype=float,
    )


def test_preview_returns_first_rows_by_key_unchanged(spark, data_dir):
    source_rows = select(
        data_dir, "SELECT page, raw FROM wide_rows ORDER BY page NULLS LAST"
    )
    rows = sorted(quality.preview_rows(spark, data_dir).collect())
    assert [(row.position, row.page) for row in rows] == [
        (i + 1, source_rows[i][0]) for i in range(5)
    ]
    assert {repr((row.page, row.views)) for row in rows} <= set(map(repr, source_rows))


def test_quantiles_are_within_rank_error_bound(spark, tmp_path):
    views = np.random.default_rng(0).lognormal(5, 2, (6000, awkward.N)).round()
    views[::9], views[:2000, 3] = np.nan, 77
    rows = [
        (awkward.key(str(i), "en" if i > 6 else "fr"), *row)
        for i, row in enumerate(views)
    ]
    actual = group_rows_by(
        audience.approx_view_quantiles(
            spark, awkward.write_tables(tmp_path, traffic_wide=rows)
        ),
        "language",
        "ds",
    )
    for language, language_views in (("fr", views[:7]), ("en", views[7:])):
        sorted_views, n = np.sort(np.nan_to_num(language_views), axis=0), len(
            language_views
        )
        assert [(row.ds, row.n_pages) for row in actual[language]] == [
            (day, n) for day in awkward.DAYS
        ]
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            allowed_values = sorted_views[
                int((q - 0.001) * n) - 1 : int(np.ceil((q + 0.001) * n))
            ]
            assert (
                (allowed_values == get_column_values(actual[language], column))
                .any(axis=0)
                .all()
            )


def test_quantile_rank_error_bound_holds_at_twenty_times_sketch_size(spark):
    n = 20 * distribution.SKETCH_SIZE
    df = spark.range(n).selectExpr(
        "'en' AS language", f"array(double(id), id * 7919 % {n}) AS views"
    )
    result = distribution.daily_quantiles(
        WideTable(df, tuple(awkward.DAYS[:2]))
    ).collect()
    assert [(row.p50, row.p90, row.p99) for row in result] == [
        approx((0.5 * n, 0.9 * n, 0.99 * n), abs=0.001 * n)
    ] * 2


def test_factors_match_numpy_svd(spark, data_dir):
    curves = np.log1p(np.nan_to_num(load_raw_cells(data_dir)).clip(min=0))
    _, singular_values, components = np.linalg.svd(
        curves - curves.mean(axis=1, keepdims=True)
    )
    rows_by_factor = group_rows_by(
        patterns.common_daily_factors(spark, data_dir), "factor", "ds"
    )
    assert sorted(rows_by_factor) == [1, 2, 3]
    for factor, rows in rows_by_factor.items():
        component = components[factor - 1]
        assert get_column_values(rows, "loading") == approx(
            component * np.sign(max(component, key=abs)), abs=1e-8
        )
        assert rows[0].explained_share == approx(
            singular_values[factor - 1] ** 2 / np.sum(singular_values**2)
        )


def test_constant_pages_have_no_factors(spark, tmp_path):
    rows = [("a", *[7] * awkward.N), ("b", *[None] * awkward.N)]
    assert patterns.common_daily_factors(
        spark, awkward.write_tables(tmp_path, traffic_wide=rows)
    ).isEmpty()


def compute_correlation_gaps(result_df, data_dir) -> np.ndarray:
    """Validate the result rows and return the exact correlation minus the reported one for each page and rank."""
    languages = dict(select(data_dir, "SELECT page, language FROM wide_rows"))
    curves = {
        page: np.log1p(series.y.clip(min=0))
        for page, series in load_wide_pages(data_dir).items()
    }
    pages = [page for page, curve in curves.items() if np.ptp(curve) > 0]
    rows_by_page = group_rows_by(result_df, "page", "rank")
    gaps = []
    for page, correlations in zip(pages, np.corrcoef([curves[page] for page in pages])):
        expected = {
            other: r
            for other, r in zip(pages, correlations)
            if other != page and languages[other] == languages[page]
        }
        rows = rows_by_page.pop(page, [])
        assert get_column_values(rows, "rank") == [1, 2, 3][: len(expected)]
        assert len(set(get_column_values(rows, "similar_page"))) == len(rows)
        assert get_column_values(rows, "correlation") == approx(
            [expected[row.similar_page] for row in rows], abs=1e-7
        )
        gaps += [
            exact - row.correlation
            for exact, row in zip(sorted(expected.values(), reverse=True), rows)
        ]
    assert not rows_by_page
    return np.array(gaps)


def test_similarity_search_is_exact_for_languages_with_few_pages(spark, data_dir):
    assert (
        compute_correlation_gaps(
            patterns.similar_traffic_pages(spark, data_dir), data_dir
        ).max()
        < 1e-6
    )


def test_similarity_search_is_within_tolerance_with_many_blocks(spark, larger_dir):
    wide = traffic.filter_languages(read_wide(spark, larger_dir))
    result_df = similarity.find_similar_pages(wide, block_size=16)
    assert np.mean(compute_correlation_gaps(result_df, larger_dir) <= 0.05) >= 0.9


def test_similarity_search_finds_small_moderately_correlated_groups_across_many_blocks(
    spark,
):
    rng, n = np.random.default_rng(0), 2400
    log_views = (
        8
        + 0.6**0.5 * rng.normal(size=(n // 4, 100)).repeat(4, axis=0)
        + 0.4**0.5 * rng.normal(size=(n, 100))
    )
    table = pa.table(
        {
            "page": [str(i) for i in range(n)],
            "language": ["en"] * n,
            "views": np.expm1(log_views).tolist(),
        }
    )
    wide = WideTable(spark.createDataFrame(table), tuple(awkward.DAYS[:100]))
    result = similarity.find_similar_pages(wide, block_size=12).collect()
    exact_correlations = np.sort(np.corrcoef(log_views), axis=1)
    assert len(result) == 3 * n
    assert (
        np.mean(
            [
                row.correlation
                >= exact_correlations[int(row.page), -1 - row.rank] - 0.05
                for row in result
            ]
        )
        >= 0.9
    )


def test_curve_packing_is_lossless():
    samples = np.random.default_rng(0).uniform(-0.1, 1.1, 90).clip(max=1)
    views = np.array(
        [
            *(
                np.round(samples * scale)
                for scale in (1, 255, 256, 65_536, 2**24 - 1, 2**24, 1e15)
            ),
            samples,
        ]
    )
    assert np.array_equal(
        unpack_curves(packed(views)), standardise_curves(views).astype(np.float32)
    )


def test_poor_initial_centroids_converge_to_non_empty_clusters(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        clustering,
        "_k_means",
        lambda profiles, k, seed: [[float(i)] * 7 for i in range(k)],
    )
    test_clusters_have_settled(spark, awkward_dir, tmp_path)


def test_clusters_have_settled(spark, data_dir, tmp_path):
    expected = {}
    for page, series in load_wide_pages(data_dir).items():
        means = np.array(
            [
                series.y[(weekday - series.first_ds.weekday()) % 7 :: 7].mean()
                for weekday in range(7)
            ]
        )
        if means.sum() > 0:
            expected[page] = approx(means / means.sum())
    rows = patterns.page_shape_clusters(spark, data_dir, str(tmp_path)).collect()
    assert {row.page: row.profile for row in rows} == expected

    profiles = np.array(get_column_values(rows, "profile"))
    labels = np.array(get_column_values(rows, "cluster"))
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert get_column_values(rows, "distance") == approx(distances.min(axis=1))
    summary = sorted(spark.read.parquet(f"{tmp_path}/clusters").collect())
    assert get_column_values(summary, "n_pages") == np.bincount(labels).tolist()
    assert get_column_values(summary, "mean_profile") == approx(centroids)


@pytest.mark.parametrize("n_shapes", [2, 5, 6])
def test_no_empty_clusters_with_few_distinct_profiles(spark, tmp_path, n_shapes):
    shapes = [0] * 300 + list(range(n_shapes))
    rows = [
        (f"page {i}", *[1000 + shape**4 * (t % 7 == 0) for t in range(awkward.N)])
        for i, shape in enumerate(shapes)
    ]
    result_df = patterns.page_shape_clusters(
        spark, awkward.write_tables(tmp_path, traffic_wide=rows)
    )
    assignments = result_df.select("profile", "cluster").distinct().collect()
    assert len(assignments) == n_shapes and set(
        get_column_values(assignments, "cluster")
    ) == set(range(min(n_shapes, 5)))


def test_imputes_every_missing_value(spark, awkward_dir):
    rows = quality.learned_gap_fill(spark, awkward_dir).collect()
    missing_keys = select(
        awkward_dir, "SELECT page, ds FROM wide_cells WHERE cell IS NULL"
    )
    assert sorted((row[:2] for row in rows), key=repr) == sorted(missing_keys, key=repr)
    assert all(0 <= row.views < 1e5 for row in rows)
    assert {row.page for row in rows if row.basis == "all_pages"} == {
        awkward.key("Never")
    }


def test_imputation_outperforms_interpolation_and_mean_fill_on_masked_values(
    spark, larger_dir
):
    rng, ground_truth = np.random.default_rng(1), load_raw_cells(larger_dir)
    ground_truth = ground_truth[np.isfinite(ground_truth).sum(axis=1) > 200]
    masked = ground_truth.copy()
    days = [awkward.DAYS[0] + timedelta(days=t) for t in range(ground_truth.shape[1])]
    for row in masked:
        for gap_length in (1, 1, 1, 3, 10, 30):
            start = rng.integers(len(row))
            row[start : start + gap_length] = np.nan
    df = spark.createDataFrame(
        pa.table(
            {"page": [str(i) for i in range(len(masked))], "views": masked.tolist()}
        )
    )
    imputed = masked.copy()
    for row in factors.impute_missing(WideTable(df, tuple(days))).collect():
        imputed[int(row.page), (row.ds - days[0]).days] = row.views

    def rmse(log_estimates):
        return np.sqrt(
            np.nanmean(
                ((log_estimates - np.log1p(ground_truth)) ** 2)[np.isnan(masked)]
            )
        )

    log_views = np.log1p(masked)
    t = np.arange(len(days))
    interpolated = np.array(
        [np.interp(t, t[np.isfinite(row)], row[np.isfinite(row)]) for row in log_views]
    )
    assert rmse(np.log1p(imputed)) < 0.9 * min(
        rmse(interpolated), rmse(np.nanmean(log_views, axis=1, keepdims=True))
    )
