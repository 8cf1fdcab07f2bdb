"""Check that each query with a SQL equivalent returns the same rows as its SQL statement."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.together import run_selected
from viewcast.catalog import discover_queries
from viewcast.plans.statements import load_statements


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    def run_query(name):
        return discover_queries()[name](spark, data_dir).toArrow()

    return run_selected(spark, request, test_query_matches_its_statement, run_query)


@pytest.mark.parametrize("name", load_statements())
def test_query_matches_its_statement(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(data_dir, load_statements()[name]))
