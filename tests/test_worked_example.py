"""Worked example with seven synthetic pages and hand-calculated expected results."""

from pytest import approx
from viewcast import session
from viewcast.operators import profiling, traffic
from viewcast.sources.wide import from_day_columns

EXPORT = """Page,2015-07-01,2015-07-02,2015-07-03,2015-07-04
Alpha_en.books.example_desktop_all-agents,10,20.0,,
"Beta_""B"",_2_en.books.example_all-access_spider",,4.0,26,
Gamma_es.books.example_mobile-web_all-agents,3,5.0,7,
北京_zh.books.example_all-access_spider,8,,2,
File:Map_commons.media.example_all-access_spider,1,1.0,1,
Delta_simple.books.example_all-access_spider,9,9.0,9,
Empty_en.books.example_all-access_spider,,,,
"""


def test_column_summary(spark):
    nan = float("nan")
    rows = [
        ("a", 0.0, 7.0, nan),
        ("", 3.0, None, None),
        ("a", 3.0, nan, None),
        (None, nan, None, None),
    ]
    df = spark.createDataFrame(
        rows, "page string, usual double, single double, unknown double"
    )
    assert sorted(
        profiling.column_summary(df).collect(), key=lambda row: row.position
    ) == [
        ("page", 0, "string", 3, 2, None, None, None, None),
        ("usual", 1, "double", 3, 2, 0, 3, 2, approx(3**0.5)),
        ("single", 2, "double", 1, 1, 7, 7, 7, None),
        ("unknown", 3, "double", 0, 0, None, None, None, None),
    ]
