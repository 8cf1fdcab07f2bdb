import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, time

import numpy as np
from pytest import approx

from tests import awkward
from tests.comparison import select
from tests.expected_series import assert_best_fit, predict_levels
from viewcast.plans.feed import reports


def reference_match(raw_page, catalog):
    def normalize(key):
        return unicodedata.normalize("NFC", key.strip(" ")).lower()

    key = normalize(raw_page)
    for rule, predicate in {
        "same": lambda page: key == page,
        "wrapped": lambda page: key.endswith(f"/{page}"),
        "cut": lambda page: key and page.startswith(key),
    }.items():
        if matches := [page for page in catalog if predicate(normalize(page))]:
            return rule, len(matches), matches[0] if len(matches) == 1 else None
    return "none", 0, None


def test_key_repair_matches_malformed_keys_and_preserves_view_totals(spark, tmp_path):
    # All keys, including the malformed ones, are synthetic.
    catalog = [
        "Café_en",
        "AC/DC_en",
        "DC_en",
        "Twin_de",
        "twin_de",
        "100%_es",
        "Long" * 500,
    ]
    malformed_keys = [
        " CAFÉ_EN ",
        "/wiki/café_en",
        "x/AC/DC_en",
        "ac/dc_en",
        "TWIN_de",
        "Tw",
        "Caf",
        "",
        " ",
        "%",
        "1_0",
    ]
    malformed_keys += ["a/" * 3000 + "100%_es", "long" * 499, "100%_es/", "other"]
    hour = datetime(2016, 6, 1)
    log_rows = [
        (i, page, hour, i, hour)
        for i, page in enumerate(malformed_keys * 2 + catalog + [None])
    ]
    input_dir = awkward.write_tables(
        tmp_path,
        view_log=log_rows + log_rows[:5],
        page_catalog=[(page, None) for page in catalog],
    )
    raw_totals, repaired_totals = Counter(), Counter()
    for _, page, _, views, _ in log_rows[:-1]:
        raw_totals[page] += views
        repaired_totals[
            page if page in catalog else reference_match(page, catalog)[2]
        ] += views

    result = reports.feed_key_repair(spark, input_dir, f"{tmp_path}/out").collect()
    assert sorted(result) == [
        (page, *reference_match(page, catalog), 2, raw_totals[page])
        for page in sorted(malformed_keys)
    ]
    assert sum(
        row.views for row in spark.read.parquet(f"{tmp_path}/out/set_aside").collect()
    ) == repaired_totals.pop(None)
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/out/daily_views")
            .select("page", "views")
            .collect()
        )
        == repaired_totals
    )


def test_point_in_time_backtest_excludes_late_arriving_records(
    spark, awkward_dir, tmp_path
):
    records = select(
        awkward_dir,
        "SELECT language, ds, views, received_at FROM records WHERE views >= 0",
    )
    rows = sorted(
        reports.point_in_time_backtest(spark, awkward_dir, str(tmp_path)).collect()
    )
    assert len({row[:3] for row in rows}) == len(rows) == 600
    for i, row in enumerate(rows):
        history = np.zeros((row.ds - awkward.DAYS[0]).days)
        actual_views = 0
        cutoff = (
            datetime.combine(row.ds, time(6)) if row.basis == "known" else datetime.max
        )
        for language, day, views, received_at in records:
            if language == row.language and day == row.ds:
                actual_views += views
            elif (
                language == row.language
                and awkward.DAYS[0] <= day < row.ds
                and received_at < cutoff
            ):
                history[(day - awkward.DAYS[0]).days] += views
        assert (row.history_views, row.actual) == (history.sum(), actual_views)
        assert row.ape == (
            approx(100 * abs(row.forecast / actual_views - 1)) if actual_views else None
        )
        if i % 75 == 0:
            assert_best_fit(np.log1p(history), row)
            assert row.forecast == approx(
                max(np.expm1(predict_levels(np.log1p(history), row)[-1]), 0)
            )
    errors = spark.read.parquet(f"{tmp_path}/errors").filter("language = 'en'").first()
    assert errors.known_mape == approx(
        np.mean([row.ape for row in rows[:200] if row.basis == "known" and row.actual])
    )


def test_intermittent_forecasts_match_reference_implementation(spark, data_dir):
    views_by_page, expected = defaultdict(list), {}
    for page, views in select(
        data_dir, "SELECT page, greatest(views, 0) FROM listed_days ORDER BY t"
    ):
        views_by_page[page].append(views)
    for page, daily_views in views_by_page.items():
        probability, size, errors = 0, None, []
        for y in daily_views:
            errors.append(y - probability * (size or 0))
            if y and size:
                probability = 0.9 * probability + 0.1
                size = 0.9 * size + 0.1 * y
            else:
                probability, size = (1, y) if y else (0.9 * probability, size)
        rmse = np.sqrt(np.mean(np.square(errors[-100:])))
        expected[page] = approx(
            (
                np.count_nonzero(daily_views),
                probability,
                size,
                probability * (size or 0),
                rmse,
            )
        )
    assert {
        row.page: row[1:]
        for row in reports.intermittent_page_forecast(spark, data_dir).collect()
    } == expected
