"""Helpers to compare results as multisets of rows and run the plans' reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roostcast.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files), hive_partitioning=False).create_view(name)
        return conn.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, with timestamps as naive UTC regardless of the system time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles within a small tolerance."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    actual_rows = collect_rows(actual)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(
        sorted(actual_rows, key=_row_sort_key),
        sorted(expected_rows, key=_row_sort_key),
        strict=True,
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the columns and rows match the query result, and return the row count."""
    expected = run_sql(query, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
    return expected.num_rows


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    # The small offset moves short decimals away from rounding boundaries at the sixth decimal place.
    return non_floats, [
        f"{value + 1.234567e-8:.6f}" if isinstance(value, float) else ""
        for value in row
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return (
            math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(value)
            and math.isnan(other)
        )
    return value == other
