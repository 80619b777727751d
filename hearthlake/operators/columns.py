"""Operators for renaming, validating and selecting DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""

    def __init__(self, table: str, missing: Sequence[str]) -> None:
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")
        self.table = table
        self.missing = tuple(missing)


def rename_all(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with `rename_fn`. Duplicate names after the first are suffixed with their position."""
    new_names: list[str] = []
    for position, name in enumerate(map(rename_fn, df.columns), start=1):
        new_names.append(f"{name}__{position}" if name in new_names else name)
    return df if new_names == df.columns else df.toDF(*new_names)


def add_suffix(df: DataFrame, columns: Iterable[str], suffix: str) -> DataFrame:
    """Append `suffix` to the given column names to avoid join collisions. Missing columns are ignored."""
    return df.withColumnsRenamed({name: name + suffix for name in columns})


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Return `df` unchanged, or fail fast with a `MissingColumnsError` listing all missing columns."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def select_as_strings(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Select the required columns as strings, converting empty strings to null to match the CSV reader."""
    select_exprs = (
        f"nullif(cast(`{name}` AS string), '') AS `{name}`" for name in columns
    )
    return require_columns(df, columns, table).selectExpr(*select_exprs)
