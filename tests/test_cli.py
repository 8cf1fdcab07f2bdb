import numpy as np
import pytest

from tests import awkward
from viewcast import cli


def test_list(capsys):
    cli.main(["list"])
    assert "language_walk_forward" in capsys.readouterr().out


def test_query_saves_its_result(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "pages_per_language", awkward_dir, "--save", f"{tmp_path}/result"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").filter("language = 'en'").first().label
        == "English"
    )


def test_study_with_custom_site(spark, tmp_path, capsys):
    counts = awkward.generate_traffic(np.random.default_rng(0), 100)
    (tmp_path / "views.csv").write_text(
        f"{awkward.HEADER}\nHome_fr.books.example_desktop_all-agents,{','.join(map(str, counts))}\n"
    )
    cli.main(
        [
            "study",
            f"{tmp_path}/views.csv",
            f"{tmp_path}/out",
            "--site",
            "books.example",
            "--languages",
            "fr",
        ]
    )
    assert "accuracy" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/accuracy").first()[:4] == (
        "fr",
        "ok",
        1,
        100,
    )


def test_wide_study_with_custom_site_language_and_holdout(spark, tmp_path):
    row = (
        "Home_nl.books.example_desktop_all-agents",
        *awkward.generate_traffic(np.random.default_rng(0), 100),
    )
    input_dir = awkward.write_tables(tmp_path, traffic_wide=[row])
    scope_args = "--site books.example --languages nl --holdout 7"
    stats_args = "--mean-window 3 --std-window 5 --max-lag 9 --test-percent 10"
    cli.main(
        [
            "wide-study",
            input_dir,
            f"{tmp_path}/out",
            *scope_args.split(),
            *stats_args.split(),
        ]
    )
    fifth_day = (
        spark.read.parquet(f"{tmp_path}/out/rolling_stats")
        .filter("transform = 'level' AND t = 4")
        .first()
    )
    assert fifth_day[-2:] == pytest.approx(
        (np.mean(row[3:6]), np.std(row[1:6], ddof=1))
    )
    assert spark.read.parquet(f"{tmp_path}/out/correlogram").count() == 10
    stationarity_df = spark.read.parquet(f"{tmp_path}/out/stationarity")
    assert (
        stationarity_df.filter("is_stationary = (adf_stat <= crit_10pct)").count() == 2
    )
    assert spark.read.parquet(f"{tmp_path}/out/accuracy").first()[:4] == (
        "nl",
        "ok",
        1,
        7,
    )
    cli.main(
        [
            "query",
            "language_walk_forward",
            input_dir,
            "--save",
            f"{tmp_path}/days",
            *scope_args.split(),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/days").filter("language = 'nl'").count() == 7
    with pytest.raises(SystemExit, match="takes no holdout"):
        cli.main(["query", "page_totals", input_dir, "--holdout", "7"])
