"""Parsers for raw source strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lpad,
    octet_length,
    regexp_replace,
    substring,
    trim,
    try_to_timestamp,
    upper,
    when,
)

from hearthlake.domain import LATITUDE_RANGE, LONGITUDE_RANGE
from hearthlake.functions import ColumnOrName, as_column

# Timestamp and date formats used by the exports and standardized inputs.
EXPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
EXPORT_DATE_FORMAT = "MM/dd/yyyy"
STANDARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FEED_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_INTEGER_PATTERN = r"^\s*([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?\s*\z"
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"


def _matches_export_format(text: ColumnOrName, expected_length: int) -> Column:
    """Reject signed years, years longer than four digits and year 0, all of which Spark's `yyyy` accepts."""
    return (octet_length(text) == expected_length) & (substring(text, 7, 4) != "0000")


def export_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the CSV export format, such as `07/04/2024 01:05:00 PM`."""
    return when(
        _matches_export_format(text, 22),
        try_to_timestamp(text, lit(EXPORT_TIME_FORMAT)),
    )


def export_date(text: ColumnOrName) -> Column:
    """Parse a date in the CSV export format, such as `07/04/2024`."""
    return when(
        _matches_export_format(text, 10),
        try_to_timestamp(text, lit(EXPORT_DATE_FORMAT)).cast("date"),
    )


def feed_time(text: ColumnOrName) -> Column:
    """Parse a JSON feed timestamp, such as `2024-07-04T13:05:00.000`. Fractional seconds are optional."""
    text = as_column(text)
    return when(text.rlike(_FEED_TIME_PATTERN), text.try_cast("timestamp"))


def parse_feed_date(text: ColumnOrName) -> Column:
    """Parse a JSON feed timestamp and return its date."""
    return feed_time(text).cast("date")


def standard_time(text: ColumnOrName) -> Column:
    """A time as standardised inputs write it, such as `2024-07-04 13:05:00`."""
    return try_to_timestamp(text, lit(STANDARD_TIME_FORMAT))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, truncating any fraction: `12.9` is 12 and `.5` is 0; `1,200` and `1e3` are null."""
    text = as_column(text)
    # Insert a leading zero so values such as `.5` have an integer part.
    return when(
        text.rlike(_INTEGER_PATTERN),
        regexp_replace(text, _INTEGER_PATTERN, r"$1\0$2").try_cast("int"),
    )


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as `-73.5` as a double. Return null for exponents, commas, spaces and `NaN`."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def zip_code(text: ColumnOrName) -> Column:
    """Extract a leading five-digit ZIP code. Return null if a sixth digit follows."""
    text = as_column(text)
    return when(text.rlike(r"^\d{5}(?!\d)"), substring(text, 1, 5))


def lot_key(bbl: ColumnOrName) -> Column:
    """Zero-pad or truncate a borough-block-lot (BBL) number to ten characters."""
    return lpad(bbl, 10, "0")


def tidy_text(text: ColumnOrName) -> Column:
    """Uppercase, trim and collapse repeated spaces. Blank strings become null."""
    trimmed = trim(text)
    collapsed = when(
        trimmed.contains("  "), regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)
    return when(trimmed != "", upper(collapsed))


def in_region(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether a point is within the region's bounding box, which excludes zero and swapped coordinates."""
    return as_column(latitude).between(*LATITUDE_RANGE) & as_column(longitude).between(
        *LONGITUDE_RANGE
    )
