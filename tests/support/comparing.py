"""Test helpers for comparing query results and inspecting query plans."""

from importlib import import_module
from pathlib import Path

import duckdb
import pytest

from tillhouse.model.schemas import INPUT_TABLES


def collect_rows(table, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    arrow_table = (table.select(*columns) if columns else table).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows):
    def non_float_sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in data_dir and return its column names and rows."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def expected_sql(job):
    """Return the reference SQL for a built-in job, or None if it has none."""
    module = import_module(job.__module__.replace(".queries", ".expected_sql"))
    return getattr(module, job.__name__.upper(), None)


def final_plan(table):
    """Execute a DataFrame and return its final physical plan as a string."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
