"""Readers for the warehouse tables of a data folder.

If the folder is a lake with materialised tables, they are scanned directly. Otherwise, or when a report also
needs raw columns, they are derived on the fly from the folder's exports.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthlake.domain import EXPORT_DATE
from hearthlake.plans import facts
from hearthlake.plans.lake import Lake
from hearthlake.sources.tables import read_table, read_tables


def read_requests(spark: SparkSession, data_dir: str, *raw_columns: str) -> DataFrame:
    """Return one cleaned row per request, for reports that do not need inspection data."""
    table = Lake(spark, data_dir).fact_table
    if not raw_columns and table.last_commit():
        return table.read().select(*facts.REQUEST_COLUMNS)
    return facts.requests(read_table(spark, data_dir, "complaints"), *raw_columns)


def read_facts(spark: SparkSession, data_dir: str, *raw_columns: str) -> DataFrame:
    """Return one cleaned row per request, with its validation status and lot."""
    table = Lake(spark, data_dir).fact_table
    if not raw_columns and table.last_commit():
        return table.read()
    return facts.complaint_facts(
        *read_tables(spark, data_dir, "complaints", "inspections"), *raw_columns
    )


def read_lots(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return one cleaned row per tax lot. A stored table's years were validated against its write-time `as_of`."""
    table = Lake(spark, data_dir).lot_table
    return (
        table.read()
        if table.last_commit()
        else facts.lot_dimension(read_table(spark, data_dir, "lots"), as_of)
    )
