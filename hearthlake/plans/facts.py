"""The warehouse's cleaned and typed tables: one row per request and one per tax lot.

They are plain DataFrames, so column pruning lets a report scan and parse only the columns it uses.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, translate, when

from hearthlake.functions.codes import (
    clean_borough,
    landuse_category,
    normalized_category,
)
from hearthlake.functions.measures import clean_year_built, resolution_days
from hearthlake.functions.parsing import (
    decimal_number,
    export_time,
    in_region,
    lot_key,
    tidy_text,
    whole_number,
    zip_code,
)
from hearthlake.operators.joins import hot_keys
from hearthlake.operators.picking import deduplicate_by_key, first_per_key

COORDINATE_COLUMNS = ["latitude", "longitude"]
REQUEST_COLUMNS = """
    unique_key created_at closed_at resolution_time complaint_category borough zip address latitude longitude
""".split()
LOT_ATTRIBUTES = [
    "borough",
    "zip",
    "address",
    "owner_name",
    "landuse_category",
    "units",
    "yearbuilt",
    *COORDINATE_COLUMNS,
]


def with_coordinates(df: DataFrame) -> DataFrame:
    """Parse `latitude` and `longitude` as numbers; both are null unless they form a point in the region."""
    parsed = df.withColumns({name: decimal_number(name) for name in COORDINATE_COLUMNS})
    is_in_region = in_region(*COORDINATE_COLUMNS)
    return parsed.withColumns(
        {name: when(is_in_region, col(name)) for name in COORDINATE_COLUMNS}
    )


def clean_complaints(
    complaints: DataFrame, parse_time: Callable[[str], Column] = export_time
) -> DataFrame:
    """Derive the `REQUEST_COLUMNS` for each row; for feed records pass `feed_time` as `parse_time`."""
    cleaned = with_coordinates(complaints).withColumns(
        {
            "created_at": parse_time("created_date"),
            "closed_at": parse_time("closed_date"),
            "complaint_category": normalized_category("complaint_type"),
            "borough": clean_borough("borough"),
            "zip": zip_code("incident_zip"),
            "address": tidy_text("incident_address"),
        }
    )
    return cleaned.withColumn(
        "resolution_time", resolution_days("created_at", "closed_at")
    )


def requests(complaints: DataFrame, *raw_columns: str) -> DataFrame:
    """Return one cleaned row per request in the export, passing through any `raw_columns`.

    Export rows that share a key are duplicates, so it doesn't matter which one is kept.
    """
    return deduplicate_by_key(
        clean_complaints(complaints).select(*REQUEST_COLUMNS, *raw_columns),
        "unique_key",
    )


def complaint_facts(
    complaints: DataFrame, inspections: DataFrame, *raw_columns: str
) -> DataFrame:
    """Enrich `requests` with `validation` and the smallest inspected `lot_key`.

    Both sides are reduced to one row per join key first, and the join reuses those two shuffles.
    """
    inspected = inspections.groupBy("unique_key").agg(
        lit(1).alias("validation"), F.min(lot_key("bbl")).alias("lot_key")
    )
    return (
        requests(complaints, *raw_columns)
        .join(inspected, "unique_key", "left")
        .fillna({"validation": 0})
    )


def lot_dimension(lots: DataFrame, as_of: date) -> DataFrame:
    """Clean the lots and deduplicate by `lot_key`, keeping the entire first row in sort order."""
    return first_per_key(clean_lots(lots, as_of), ["lot_key"], LOT_ATTRIBUTES)


def clean_lots(lots: DataFrame, as_of: date, *raw_columns: str) -> DataFrame:
    """Derive `lot_key` and the `LOT_ATTRIBUTES` for each row, passing through any `raw_columns`."""
    typed = with_coordinates(lots).select(
        lot_key("bbl").alias("lot_key"),
        clean_borough("borough").alias("borough"),
        zip_code("postcode").alias("zip"),
        tidy_text("address").alias("address"),
        translate("ownername", ".,", "").alias("owner_name"),
        landuse_category("landuse").alias("landuse_category"),
        whole_number("unitsres").alias("units"),
        whole_number("yearbuilt").alias("yearbuilt"),
        *COORDINATE_COLUMNS,
        *raw_columns,
    )
    cleaned_columns = {
        "owner_name": tidy_text("owner_name"),
        "units": when(col("units") >= 0, col("units")),
        "yearbuilt": clean_year_built("yearbuilt", as_of),
    }
    return typed.withColumns(cleaned_columns)


def lot_keys(lots: DataFrame) -> DataFrame:
    """Return the distinct `lot_key` values in the lot register."""
    return lots.select(lot_key("bbl").alias("lot_key")).distinct()


def find_hot_lot_keys(inspections: DataFrame) -> list[Row]:
    """Find the fact table's hot `lot_key` values without building it. Null (no lot) is always included."""
    return [
        Row(lot_key=None),
        *hot_keys(inspections.select(lot_key("bbl").alias("lot_key")), ["lot_key"]),
    ]
