"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthlake.sources.tables import TABLE_SCHEMAS, table_path


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = (
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    )
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with naive UTC timestamps regardless of the system time zone."""
    table = _strip_timezones(result)
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists hold the same rows, including duplicates, ignoring order and float rounding errors."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, other in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row == other or (
            len(row) == len(other) and all(map(_values_match, row, other))
        ), f"{row} != {other}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query."""
    actual = _strip_timezones(result)
    expected = _strip_timezones(query_duckdb(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
