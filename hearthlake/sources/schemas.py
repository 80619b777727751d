"""Schemas for every source. All source fields arrive as strings, including keys."""

from __future__ import annotations

from collections.abc import Iterable


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


def text_schema(names: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


EXPORT_COLUMNS = {
    "complaints": _split_names("""
        unique_key created_date closed_date resolution_action_updated_date status agency complaint_type
        descriptor incident_zip incident_address city borough latitude longitude community_board landmark
        open_data_channel_type resolution_description
    """),
    "inspections": _split_names("""
        problem_id unique_key received_date borough bbl apartment problem_type major_category problem_status
        problem_status_date
    """),
    "lots": _split_names("""
        bbl borough tax_block tax_lot community_board postcode address landuse bldgclass ownertype ownername
        lotarea bldgarea resarea comarea unitsres unitstotal numfloors yearbuilt yearalter1 yearalter2
        zonedist1 overlay1 landmark latitude longitude
    """),
    "affordable": _split_names("""
        project_id project_name project_start_date building_id building_completion_date borough postcode bbl
        latitude longitude reporting_construction_type low_income_units total_units
    """),
}

# Columns required to build Silver.
REQUIRED_COLUMNS = {
    "complaints": _split_names("""
        unique_key created_date closed_date complaint_type descriptor status borough incident_zip city
        latitude longitude
    """),
    "inspections": _split_names("unique_key bbl borough"),
    "lots": _split_names("""
        bbl tax_block tax_lot landuse bldgclass ownertype ownername lotarea bldgarea resarea comarea unitsres
        unitstotal numfloors yearbuilt yearalter1 yearalter2 zonedist1 overlay1 latitude longitude
    """),
    "affordable": _split_names("borough total_units"),
}

COMPLAINT_FEED_FIELDS = _split_names("""
    unique_key created_date closed_date resolution_action_updated_date status agency complaint_type descriptor
    incident_zip incident_address city borough latitude longitude
""")
INSPECTION_FEED_FIELDS = EXPORT_COLUMNS["inspections"]

# One row per delivery of a record version.
COMPLAINT_FEED = (
    f"delivery_id bigint, fetched_at timestamp, {text_schema(COMPLAINT_FEED_FIELDS)}"
)
INSPECTION_FEED = (
    f"delivery_id bigint, fetched_at timestamp, {text_schema(INSPECTION_FEED_FIELDS)}"
)
# One row per fetched response, file drop and building footprint, respectively.
FEED_PAGES = (
    "page_id bigint, feed string, fetched_at timestamp, http_status int, body string"
)
EXPORT_FILES = "file_id bigint, dataset string, content string"
FOOTPRINTS = "footprint_id bigint, base_bbl string, the_geom string, construction_year string, height_roof string"
