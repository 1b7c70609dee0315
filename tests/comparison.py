"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.rows import ALL_TABLES

SPARK_TYPE_OF = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path):
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{path}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPE_OF.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, allowing for float error due to summation order."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain(mode)` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in collected), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats, [value is None for value in row]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
