"""Measures derived from parsed values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    expr,
    lit,
    month,
    timestamp_micros,
    try_subtract,
    when,
    year,
)

from hearthlake.domain import EARLIEST_YEAR_BUILT
from hearthlake.functions import ColumnOrName, as_column


def resolution_days(created_at: ColumnOrName, closed_at: ColumnOrName) -> Column:
    """Return calendar days from creation to closure, or null if still open or closed before creation."""
    created_at = as_column(created_at)
    closed_at = as_column(closed_at)
    return when(closed_at >= created_at, datediff(closed_at, created_at))


def building_age(year_built: ColumnOrName, as_of: date) -> Column:
    """Return building age in years, or null on overflow. `year_built` is not validated."""
    return try_subtract(lit(as_of.year), year_built)


def clean_year_built(year_built: ColumnOrName, as_of: date) -> Column:
    """Return the year built, or null if it is the source's 0 placeholder, implausibly early or after `as_of`."""
    year_built = as_column(year_built)
    return when(year_built.between(EARLIEST_YEAR_BUILT, as_of.year), year_built)


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of the given day."""
    return lit(day.isoformat()).cast("timestamp")


def instant(unix_micros: int | None) -> Column:
    """Build a timestamp from epoch microseconds, which unlike a `datetime` don't depend on the system time zone."""
    return timestamp_micros(lit(unix_micros).cast("bigint"))


def hours(num_hours: int) -> Column:
    """Return an interval of `num_hours` hours."""
    return expr(f"INTERVAL {num_hours:d} HOURS")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col) - 1
