"""DuckDB SQL reference implementations of this package's expressions and queries, used in tests.

Each function returns a SQL expression that the other packages use to build their reference queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from hearthlake import domain


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _build_case_expression(code: str, mapping: Mapping[str, str], default: str) -> str:
    cases = " ".join(
        f"WHEN {_quote_literal(key)} THEN {_quote_literal(value)}"
        for key, value in mapping.items()
    )
    return f"CASE {code} {cases} ELSE {default} END"


def export_time(text: str) -> str:
    """Parse a timestamp in the CSV export format."""
    pattern = r"\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
    matches_format = (
        f"regexp_full_match({text}, '{pattern}') AND {text}[7:10] <> '0000'"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime(upper({text}), '%m/%d/%Y %I:%M:%S %p') END"


def parse_export_date(text: str) -> str:
    """Parse a date in the CSV export format."""
    return "CAST(" + export_time(f"({text} || ' 12:00:00 AM')") + " AS DATE)"


def feed_time(text: str) -> str:
    """Parse a timestamp in the JSON feed format."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN try_cast({text} AS TIMESTAMP) END"


def parse_integer(text: str) -> str:
    """Parse an integer, truncating any fractional part."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*"
    integer_part = rf"regexp_extract({text}, '-') || '0' || regexp_extract(split_part({text}, '.', 1), '\d+')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({integer_part} AS INTEGER) END"


def parse_zip_code(text: str) -> str:
    """Extract a leading five-digit ZIP code."""
    return rf"nullif(regexp_extract({text}, '^(\d{{5}})(\D|$)', 1), '')"


def lot_key(bbl: str) -> str:
    """Zero-pad or truncate a borough-block-lot (BBL) number to ten characters."""
    return f"lpad({bbl}, 10, '0')"


def normalize_text(text: str) -> str:
    """Uppercase, trim and collapse repeated spaces. Blank strings become null."""
    return f"nullif(trim(regexp_replace(upper({text}), ' +', ' ', 'g'), ' '), '')"


def parse_coordinate(column_name: str) -> str:
    """Parse `latitude` or `longitude` as a double if both are valid and within the region's bounding box."""
    pattern = r"-?\d+(\.\d+)?"
    return f"""CASE WHEN regexp_full_match(latitude, '{pattern}') AND regexp_full_match(longitude, '{pattern}')
        AND try_cast(latitude AS DOUBLE) BETWEEN 40 AND 42 AND try_cast(longitude AS DOUBLE) BETWEEN -75 AND -73
        THEN try_cast({column_name} AS DOUBLE) END"""


def complaint_category(complaint_type: str) -> str:
    """Map a complaint type to its category by exact match."""
    category_by_type = {
        name: category
        for category, names in domain.CATEGORY_TYPES.items()
        for name in names
    }
    return _build_case_expression(complaint_type, category_by_type, "'OTHER'")


def normalized_category(complaint_type: str) -> str:
    """Map a complaint type to its category after trimming and lowercasing it."""
    return complaint_category(f"lower(trim({complaint_type}, ' '))")


def expand_borough(borough: str) -> str:
    """Expand a borough abbreviation by exact match."""
    return _build_case_expression(borough, domain.BOROUGH_CODES, borough)


def clean_borough(borough: str) -> str:
    """Uppercase and trim a borough, then expand it if abbreviated."""
    return expand_borough(f"trim(upper({borough}), ' ')")


def landuse_category(landuse: str) -> str:
    """Map a land-use code to its label."""
    return _build_case_expression(landuse, domain.LAND_USES, "'Unknown'")


def validation_category(validation: str) -> str:
    """Map a validation flag to its dashboard label."""
    return f"CASE {validation} WHEN 1 THEN 'Legal Violation' ELSE 'Non-Legal Violation' END"


def resolution_days(created_at: str, closed_at: str) -> str:
    """Compute calendar days from creation to closure."""
    return f"CASE WHEN {closed_at} >= {created_at} THEN CAST({closed_at}::DATE - {created_at}::DATE AS INTEGER) END"


def building_age(year_built: str) -> str:
    """Compute building age as of 2025."""
    return f"try_cast(2025::BIGINT - {year_built} AS INTEGER)"


CATEGORIZED_COMPLAINTS = f"""
SELECT unique_key, complaint_type, {complaint_category("complaint_type")} AS complaint_category FROM complaints
"""

RESOLUTION_DAYS = f"""
SELECT *, {resolution_days("created_at", "closed_at")} AS resolution_time
FROM (
    SELECT unique_key, {export_time("created_date")} AS created_at, {export_time("closed_date")} AS closed_at
    FROM complaints
)
"""

DECODED_LOTS = f"""
SELECT *, {building_age("yearbuilt")} AS building_age
FROM (
    SELECT {lot_key("bbl")} AS lot_key, landuse, {landuse_category("landuse")} AS landuse_category,
           {parse_integer("yearbuilt")} AS yearbuilt
    FROM lots
)
"""
