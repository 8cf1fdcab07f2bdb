"""Tests for jobs that read CSV exports. All input lines, including the malformed ones, are synthetic."""

import csv
import io
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tests import awkward, brute_force
from tests.comparison import select
from tests.expected_series import grouped, pair_series_with_rows
from tests.plan_log import recorded_plans, recorded_writes, collect_shuffle_metrics
from viewcast.functions import csv_fields
from viewcast.plans.export import loading, study
from viewcast.sources import export
from viewcast.sources.tables import SCHEMAS

SAMPLE_CSV = """Page,2015-07-01,2015-07-02,2015-07-03,2015-07-04,2015-07-05
Alpha,10,20.0,,,1
"Beta_""B"",_2\\",,4.0,3000000000,,n/a

Alpha,3
"Unclosed,1,2
,1,1,1,,1,surplus
"""


def test_load_and_profile_returns_profile_and_writes_outputs(spark, tmp_path):
    (tmp_path / "tiny.csv").write_text(SAMPLE_CSV)
    output_dir = tmp_path / "out"
    profile = sorted(
        loading.load_and_profile(
            spark, f"{tmp_path}/tiny.csv", str(output_dir)
        ).collect()
    )
    assert [row.data_type for row in profile] == [
        "string",
        "int",
        "double",
        "bigint",
        "string",
        "string",
    ]
    assert [(row.n_rows, row.n_null) for row in profile] == [
        (5, 1),
        (5, 2),
        (5, 2),
        (5, 3),
        (5, 5),
        (5, 2),
    ]
    loaded_df = spark.read.parquet(f"{output_dir}/loaded")
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        row.data_type for row in profile
    ]
    assert ('Beta_"B",_2\\', 0, 4.0, 3_000_000_000, "0", "n/a") in loaded_df.collect()
    assert dict(spark.read.parquet(f"{output_dir}/key_counts").collect()) == {
        "Alpha": 2,
        'Beta_"B",_2\\': 1,
        "Unclosed,1,2": 1,
        None: 1,
    }
    assert spark.read.parquet(f"{output_dir}/preview").count() == 5


def count_text_scans(plans):
    return sum(
        plan.count("FileScan text") for plan in plans if "CollectLimit 1" not in plan
    )


def test_loads_blank_very_long_and_header_like_lines(spark, tmp_path):
    header = "Page,2016-01-01,2016-01-02"
    (tmp_path / "views.csv").write_text(
        "\n".join([header, "x,1,2", "   ", "", "y" + ",3" * 21_000, header])
    )
    with recorded_plans() as plans:
        profile = loading.load_and_profile(
            spark, f"{tmp_path}/views.csv", f"{tmp_path}/out"
        )
    assert [row[2:] for row in sorted(profile.collect())] == [
        ("string", 4, 0),
        ("string", 4, 1),
        ("string", 4, 1),
    ]
    loaded_lines = sorted(
        ",".join(row) for row in spark.read.parquet(f"{tmp_path}/out/loaded").collect()
    )
    assert (
        loaded_lines == ["   ,0,0", header, "x,1,2", "y,3,3"]
        and count_text_scans(plans) == 2
    )


def test_edge_case_keys_and_numbers_round_trip(spark, tmp_path):
    keys = [
        " a ",
        '"',
        '""',
        'x"y',
        "\\",
        '\\"',
        ",",
        "#",
        "\x00",
        "a\x00\\",
        "\t",
        "é😀",
        "null",
    ]
    numbers = "+1 007 1. .5 -0.25 1e3 2E-2 Inf -Inf +Infinity 99999999999999999999 3 4".split()
    with open(tmp_path / "views.csv", "w", encoding="utf-8") as file:
        rows = [
            ("Page", "2016-01-01", "2016-01-02", "2016-01-03"),
            *zip(keys, numbers, keys[::-1], ["+05"] * 13),
        ]
        csv.writer(file).writerows(rows)
    loading.load_and_profile(spark, f"{tmp_path}/views.csv", f"{tmp_path}/out")
    loaded_rows = spark.read.parquet(f"{tmp_path}/out/loaded").collect()
    assert sorted(loaded_rows) == sorted(
        zip(keys, map(float, numbers), keys[::-1], [5] * 13)
    )


def test_profile_aggregates_before_shuffling(spark, tmp_path):
    header = "Page," + ",".join(f"2016-01-{day:02}" for day in range(1, 13))
    cells = np.random.default_rng(0).choice(["", "1", "2.0"], (5000, 12))
    lines = [header, *("page," + ",".join(row) for row in cells)]
    input_dir = awkward.write_tables(
        tmp_path,
        export_lines=[
            ("a.csv", line_no, text) for line_no, text in enumerate(lines, 1)
        ],
    )
    with recorded_writes() as written_dfs:
        profile = sorted(loading.export_load_profile(spark, input_dir).collect())
    assert [row.n_null for row in profile] == [0, *(cells == "").sum(axis=0)]
    assert (
        0
        < max(n_rows for df in written_dfs for n_rows, _ in collect_shuffle_metrics(df))
        <= 5 * 13
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, cases = np.random.default_rng(0), []
    for _ in range(500):
        fields = [
            "".join(rng.choice(list('a1 ,"\\é\U0001f600'), rng.integers(5)))
            for _ in range(rng.integers(2, 6))
        ]
        buffer = io.StringIO()
        quoting = [csv.QUOTE_ALL, csv.QUOTE_MINIMAL][rng.integers(2)]
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        cases.append((buffer.getvalue(), fields))
    cases.append((",".join(['"a""b"'] * 50_000), ['a"b'] * 50_000))
    lines_df = spark.createDataFrame(cases, "line string, fields array<string>")
    valid_df = lines_df.filter(csv_fields.has_valid_quoting("line"))
    assert valid_df.filter(
        f"{csv_fields.split_fields('line')} = fields"
    ).count() == len(cases)


def test_validation_reports_on_every_file(spark, tmp_path):
    header = "Page,2016-01-01,2016-01-02"
    files = {
        "a": [header, "x,1,2", "y,1", "z,,"],
        "b": [header, "x,3,4"],
        "c": ["Page,2016-01-02,2016-01-03", "w,1,2"],
    }
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    loading.validate(
        spark.createDataFrame(
            [*rows, ("headless", 2, "v,1,2")], SCHEMAS["export_lines"]
        ),
        str(tmp_path),
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/files").collect()) == [
        ("a", True, 1, 2),
        ("b", True, 0, 1),
        ("c", False, 1, 0),
        ("headless", False, 1, 0),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line_text", "reason"
    )
    assert dict(quarantine_df.collect()) == {
        "x,1,2": "repeated_page",
        "x,3,4": "repeated_page",
        "y,1": "too_few_fields",
    }


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Page,2016-01-01\nx,1\n")
    (tmp_path / "b.csv").write_text("Page,2016-01-02\ny,1\n")
    with pytest.raises(ValueError, match="share one header"):
        export.scan_export(spark, str(tmp_path), lambda lines, header: lines)
    with pytest.raises(ValueError, match="share one header"):
        loading.load_and_profile(spark, str(tmp_path), f"{tmp_path}/out")


def test_study_end_to_end(spark, tmp_path):
    def fill_missing_last_day(text):
        return text + "5" if text.endswith(",") else text

    lines = [
        (name, line_no, fill_missing_last_day(text))
        for name, line_no, text in awkward.tables()["export_lines"]
    ]
    input_dir = awkward.write_tables(tmp_path, export_lines=lines)
    output_dir = tmp_path / "out"
    language_expr = "regexp_extract(page, '([a-z]{2}).pedia.example', 1)"
    daily_means = grouped(
        input_dir,
        f"SELECT {language_expr}, ds, avg(ifnull(views, 0)) FROM export_cells GROUP BY ALL",
    )
    series_by_language = {code: daily_means[code] for code in ("en", "es", "zh")}
    with recorded_plans() as plans:
        result = study.export_forecast_accuracy(spark, input_dir, str(output_dir))
    assert count_text_scans(plans) == 1
    for series, (row,) in pair_series_with_rows(result, series_by_language, "language"):
        assert row.status == series.status(holdout=100)
        if row.status == "ok":
            diffs = np.diff(np.log(series.y))
            mape = np.mean(
                [
                    100 * abs(np.expm1(brute_force.fit_arima(diffs[:t])[1] - diffs[t]))
                    for t in range(-100, 0)
                ]
            )
            assert (row.n_scored, row.mape, 100 - row.accuracy) == approx(
                (100, mape, mape), rel=0.005
            )
        else:
            assert (row.n_scored, row.mape, row.accuracy) == (0, None, None)

    expected_row_counts = {
        "profile": 151,
        "daily_means": 8 * 150,
        "stationarity": 6,
        "correlogram": 62,
        "model_summary": 6,
        "backtest": 201,
    }
    assert {
        name: spark.read.parquet(f"{output_dir}/{name}").count()
        for name in expected_row_counts
    } == expected_row_counts
    reason_counts = Counter(
        row.reason for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    )
    assert reason_counts == {
        "bad_quoting": 3,
        "too_few_fields": 1,
        "too_many_fields": 1,
        "not_a_number": 4,
    }
    assert awkward.key("Halves") in dict(
        spark.read.parquet(f"{output_dir}/repeated_pages").collect()
    )
    assert (
        dict(spark.read.parquet(f"{output_dir}/pages_per_language").collect())["le"]
        == 1
    )
    assert (
        spark.read.parquet(f"{output_dir}/top_pages").filter("language = 'en'").count()
        == 5
    )
