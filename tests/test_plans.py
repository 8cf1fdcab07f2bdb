"""Check scale-independent query invariants on empty tables, which every query must handle without failing."""

import inspect
import re

import pytest

from tests import awkward
from tests.plan_log import FORBIDDEN_OPERATORS, get_executed_plan, recorded_plans
from tests.together import run_selected
from viewcast.catalog import discover_queries
from viewcast.operators import traffic
from viewcast.plans.statements import load_statements
from viewcast.sources.tables import read_wide

NON_EMPTY_QUERIES = "export_load_profile wide_null_counts wide_table_profile wide_column_summary configured_studies".split()


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, request):
    empty_dir = awkward.write_tables(
        tmp_path_factory.mktemp("empty"), export_lines=[("a.csv", 1, awkward.HEADER)]
    )

    def run_query(name):
        result = discover_queries()[name](spark, empty_dir)
        return get_executed_plan(result), result.collect()

    with recorded_plans() as plans:
        return (
            run_selected(spark, request, test_empty_tables_and_plan_shape, run_query),
            plans,
        )


@pytest.mark.parametrize("name", discover_queries())
def test_empty_tables_and_plan_shape(on_empty_tables, name):
    plan, rows = on_empty_tables[0][name].result()
    assert inspect.getdoc(discover_queries()[name])
    assert not any(node in plan for node in FORBIDDEN_OPERATORS)
    assert "EvalPython" not in plan or name not in load_statements()
    kernels = re.findall(r"ArrowEvalPython \[(\w+)\(", plan)
    assert len(kernels) == len(set(kernels)), "a kernel runs twice"
    assert not rows or name in NON_EMPTY_QUERIES


def test_intermediate_plans_have_no_forbidden_operators(on_empty_tables):
    assert not [
        plan
        for plan in on_empty_tables[1]
        if any(node in plan for node in FORBIDDEN_OPERATORS)
    ]


def test_merge_duplicate_pages_is_lazy(spark, awkward_dir):
    with recorded_plans() as plans:
        traffic.merge_duplicate_pages(read_wide(spark, awkward_dir))
    assert not plans


@pytest.mark.parametrize(
    "name", ["language_top_pages", "trending_pages", "language_jump_drivers"]
)
def test_rankings_apply_group_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_executed_plan(discover_queries()[name](spark, awkward_dir)),
    )


def test_page_count_prunes_day_columns(spark, awkward_dir):
    assert "ReadSchema: struct<page:string>" in get_executed_plan(
        discover_queries()["pages_per_language"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "page_rolling_stats",
        "page_walk_forward",
        "baseline_backtest",
        "gap_interpolation",
    ],
)
def test_queries_shuffle_only_to_build_series(spark, awkward_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, awkward_dir))
    assert plan.count("Exchange") == 2 and "Sort " not in plan
