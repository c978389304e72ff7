"""Order-insensitive row comparison, with a tolerance only for floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from signalyard.schemas import TABLE_SCHEMAS
from signalyard.statements import with_shared_ctes


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None else (1, 0) if value != value else (2, value)
        for value in row
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    result: DataFrame | pa.Table | Iterable[tuple], expected: Iterable[tuple]
) -> int:
    """Assert that both inputs contain the same rows in any order, and return the row count."""
    actual = sorted(
        collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            is_close = len(actual_row) == len(expected_row) and all(
                map(_values_equal, actual_row, expected_row)
            )
            assert is_close, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    return len(actual)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of a query that may reference the shared CTEs, such as ``readings``."""
    return collect_rows(run_sql(with_shared_ctes(sql), data_dir))


def assert_matches_statement(
    result: DataFrame | pa.Table, sql: str, data_dir: str
) -> int:
    expected = run_sql(sql, data_dir)
    assert result.schema.names == expected.column_names
    return assert_rows_equal(result, collect_rows(expected))
