"""Assertions for comparing Spark results with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def open_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row):
    """Sort by non-float values first, so floating-point error cannot misalign rows."""
    exact_keys, float_keys = [], []
    for value in row:
        if isinstance(value, float):
            exact_keys.append((0,))
            float_keys.append((1,) if math.isnan(value) else (0, float(f"{value:.7g}")))
        else:
            exact_keys.append((1,) if value is None else (2, value))
    return exact_keys, float_keys


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_in_order(actual, expected) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Either side may be a DataFrame."""
    row_lists = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    assert_rows_in_order(*[sorted(rows, key=_sort_key) for rows in row_lists])


def assert_matches_sql(actual: DataFrame, connection, query: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    expected = connection.sql(query)
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())
