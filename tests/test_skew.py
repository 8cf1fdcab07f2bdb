"""Check result completeness and correctness under data skew (a third of the rows on one key) and other Spark configs."""

import pytest

from tests import awkward
from viewcast.catalog import discover_queries
from viewcast.operators import traffic
from viewcast.operators.key_repair import match_keys
from viewcast.sources.wide import WideTable

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    tables = awkward.tables()
    hot_key = awkward.key("Hot")
    wide_rows, export_lines = tables["traffic_wide"], tables["export_lines"]
    wide_rows += [(hot_key, *wide_rows[i % 40][1:]) for i in range(201)]
    export_lines += [("hot.csv", 1, awkward.HEADER)] + [
        ("hot.csv", line_no, hot_key + f",{line_no}" * awkward.N)
        for line_no in range(2, 200)
    ]
    tables["page_daily"] += [(hot_key, awkward.DAYS[i % 140], i) for i in range(3000)]
    tables["view_revisions"] += [
        (1000 + i, hot_key, *row[2:]) for i, row in enumerate(tables["view_revisions"])
    ]
    tables["view_log"] += [
        row for row in tables["view_log"] if row[1] == hot_key and row[2] and row[3]
    ][:1] * 2000
    return awkward.write_tables(tmp_path_factory.mktemp("skewed"), **tables)


def create_pages_with_duplicates(spark):
    """Create a wide table of 2,000 pages with the first five keys duplicated and one null day per row."""
    views_expr = "transform(sequence(0, 99), t -> IF(t = 7, NULL, double(pmod(hash(id, t), 10000)))) AS views"
    df = spark.range(0, 2005, 1, 4).selectExpr("string(id % 2000) AS page", views_expr)
    return WideTable(df, tuple(awkward.DAYS[:100]))


def test_merge_duplicate_pages_is_exact_with_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(traffic, "BITMAP_WORDS", 1)
    wide = create_pages_with_duplicates(spark)
    expected = {}
    for page, views in wide.rows.collect():
        expected[page] = [
            total + (value or 0)
            for total, value in zip(expected.get(page, [0] * 100), views)
        ]
    assert sorted(traffic.merge_duplicate_pages(wide).rows.collect()) == sorted(
        expected.items()
    )
