"""Queries that scan the raw sources in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthlake.sources.dropped_files import read_records
from hearthlake.sources.feeds import scan_records
from hearthlake.sources.schemas import REQUIRED_COLUMNS
from hearthlake.sources.tables import read_table

SCANNED_FIELDS = (
    "unique_key",
    "problem_id",
    "agency",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "borough",
    "bbl",
)


def scan_csv_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all complaint file drops, using each file's own header."""
    file_drops = read_table(spark, data_dir, "export_files").where(
        col("dataset") == "complaints"
    )
    return read_records(
        file_drops, [*REQUIRED_COLUMNS["complaints"], "resolution_description"]
    ).drop("record_no")


def scan_json_feed(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the records from both feeds' valid responses. In strict mode an invalid response fails the query."""
    return scan_records(
        read_table(spark, data_dir, "feed_pages"), SCANNED_FIELDS, strict
    )
