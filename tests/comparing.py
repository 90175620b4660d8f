"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view over each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sort_nulls_last(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_nulls_last(actual)
    expected = sort_nulls_last(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the DuckDB query."""
    expected = connect(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(map(tuple, actual_df.collect()), expected.fetchall())


def _is_close(got, wanted) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else got == wanted
    )
