"""Compare a DataFrame with expected rows, or with the result of a DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trovemart.sources.operational import SCHEMAS, table_path


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{table_path(source_dir, table_name)}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(collect_rows(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _approx_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(source_dir, query)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_rows(actual, collect_rows(expected))


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
        for value in row
    )


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
