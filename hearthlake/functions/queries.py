"""Queries that apply row-level transformations to the exports in a data directory. None requires a shuffle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthlake.domain import EXPORT_DATE
from hearthlake.functions import measures
from hearthlake.functions.codes import complaint_category, landuse_category
from hearthlake.functions.parsing import export_time, lot_key, whole_number
from hearthlake.sources.tables import read_table


def categorize_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each complaint by exact match on its complaint type."""
    category = complaint_category("complaint_type").alias("complaint_category")
    return read_table(spark, data_dir, "complaints").select(
        "unique_key", "complaint_type", category
    )


def resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's parsed timestamps and resolution time in calendar days."""
    parsed_df = read_table(spark, data_dir, "complaints").select(
        "unique_key",
        export_time("created_date").alias("created_at"),
        export_time("closed_date").alias("closed_at"),
    )
    return parsed_df.withColumn(
        "resolution_time", measures.resolution_days("created_at", "closed_at")
    )


def decode_lots(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each lot record's key, land-use label, year built and building age, without validating the values."""
    decoded_df = read_table(spark, data_dir, "lots").select(
        lot_key("bbl").alias("lot_key"),
        "landuse",
        landuse_category("landuse").alias("landuse_category"),
        whole_number("yearbuilt").alias("yearbuilt"),
    )
    return decoded_df.withColumn(
        "building_age", measures.building_age("yearbuilt", as_of)
    )
