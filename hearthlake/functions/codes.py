"""Reference data lookups for complaint categories, boroughs, land uses and validation labels."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    lower,
    trim,
    try_element_at,
    upper,
    when,
)

from hearthlake import domain
from hearthlake.functions import ColumnOrName, as_column

_TYPE_CATEGORIES = {
    name: category
    for category, names in domain.CATEGORY_TYPES.items()
    for name in names
}


def constant_map(entries: Mapping[str, object], value_type: str = "string") -> Column:
    """Build a small map from one constant-foldable JSON literal, avoiding two expressions per entry."""
    return from_json(lit(json.dumps(entries)), f"map<string,{value_type}>")


def decode(
    code: ColumnOrName, mapping: Mapping[str, str], default: ColumnOrName
) -> Column:
    """Look up a code by exact match, returning `default` for null or unmapped codes."""
    return coalesce(try_element_at(constant_map(mapping), code), default)


def complaint_category(complaint_type: ColumnOrName) -> Column:
    """Map a complaint type to its category by exact, case-sensitive match, so `HEATING` maps to OTHER."""
    return decode(complaint_type, _TYPE_CATEGORIES, lit(domain.OTHER_CATEGORY))


def normalized_category(complaint_type: ColumnOrName) -> Column:
    """Map a complaint type to its category after trimming and lowercasing it."""
    return complaint_category(lower(trim(complaint_type)))


def expand_borough(borough: ColumnOrName) -> Column:
    """Expand a borough abbreviation by exact match. Other values, such as `bk`, are unchanged."""
    return decode(borough, domain.BOROUGH_CODES, borough)


def clean_borough(borough: ColumnOrName) -> Column:
    """Uppercase and trim a borough, then expand it if abbreviated."""
    return expand_borough(trim(upper(borough)))


def landuse_category(landuse: ColumnOrName) -> Column:
    """Map a land-use code to its label by exact match; `01`, `1.0` and null map to Unknown."""
    return decode(landuse, domain.LAND_USES, lit(domain.UNKNOWN))


def validation_category(validation: ColumnOrName) -> Column:
    """Map a 0/1 validation flag to its dashboard label."""
    flag = as_column(validation)
    labels = domain.VALIDATION_LABELS
    return (
        when(flag == 1, labels[1]).when(flag == 0, labels[0]).otherwise(domain.UNKNOWN)
    )


def is_emergency(problem_type: ColumnOrName) -> Column:
    """Check whether a problem type is an emergency, ignoring case. Return null for null input."""
    return upper(problem_type).isin(*domain.EMERGENCY_TYPES)
