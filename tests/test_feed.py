import csv

from pytest import approx

from tests.comparison import select
from viewcast.plans.feed import reports
from viewcast.sources import wide


def test_approx_active_pages_are_close_to_exact_counts(spark, data_dir):
    exact_counts = select(
        data_dir,
        """SELECT language, calendar.ds, count(DISTINCT page)
           FROM records JOIN calendar ON records.ds BETWEEN calendar.ds - 21 AND calendar.ds
           WHERE views > 0 GROUP BY ALL""",
    )
    actual = {
        (language, ds): n_pages
        for language, ds, n_pages in reports.approx_active_pages(
            spark, data_dir
        ).collect()
    }
    assert actual == approx(
        {(language, ds): n_pages for language, ds, n_pages in exact_counts}, rel=0.03
    )


def test_wide_csv_export_round_trips(spark, data_dir, tmp_path):
    reports.log_to_wide_export(spark, data_dir, str(tmp_path))
    expected = dict(
        select(
            data_dir,
            "SELECT page, list(views ORDER BY t) FROM listed_days GROUP BY page",
        )
    )
    days = tuple(ds for (ds,) in select(data_dir, "SELECT ds FROM calendar ORDER BY t"))
    actual = {}
    for path in (tmp_path / "csv").glob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == ["Page", *map(str, days)]
        actual |= {
            page: [int(cell) if cell else None for cell in cells]
            for page, *cells in rows
        }
    assert actual == expected

    loaded = wide.from_day_columns(
        spark.read.csv(f"{tmp_path}/csv", header=True, escape='"', multiLine=True)
    )
    assert (dict(loaded.rows.collect()), loaded.days) == (expected, days)
