"""Compare query results with DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tests.awkward import COLUMNS
from viewcast.plans.statements import SHARED_DEFINITIONS_PATH, load_statements


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a SELECT that may reference the shared definitions and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(
            data_dir, SHARED_DEFINITIONS_PATH.read_text() + query
        ).to_pylist()
    ]


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(data_dir, load_statements()[name]))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=name,
            )
        else:
            assert actual_col == expected_col, name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols, float_cols = [], []
    for column in table.columns:
        if pa.types.is_list(column.type):
            exact_cols.append(pa.array(map(str, column.to_pylist()), pa.string()))
        else:
            (float_cols if pa.types.is_floating(column.type) else exact_cols).append(
                column
            )
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
