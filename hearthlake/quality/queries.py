"""Data quality queries over a data directory. Quarantined rows are written to `tables_folder` or a scratch path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from hearthlake.domain import EXPORT_DATE
from hearthlake.plans.inputs import standardize_exports
from hearthlake.quality import feed_health, profiles, reconciliation
from hearthlake.quality.quarantine import screen_complaints
from hearthlake.sources.feeds import COMPLAINTS, INSPECTIONS
from hearthlake.sources.tables import export_tables, read_table, read_tables
from hearthlake.storage.scratch import new_scratch_path


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four exports."""
    return profiles.column_profile(export_tables(spark, data_dir))


def standardize_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three borough normalization rules to every borough spelling in the exports."""
    return profiles.borough_spellings(export_tables(spark, data_dir))


def clean_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the column naming rules to every header field in the file drops."""
    return profiles.header_mappings(read_table(spark, data_dir, "export_files"))


def complaints_quarantine(
    spark: SparkSession, data_dir: str, tables_folder: str = ""
) -> DataFrame:
    """Split the requests into clean and quarantine tables, and return one row per failed check."""
    output_dir = tables_folder or new_scratch_path(spark, "screened")
    result = screen_complaints(read_table(spark, data_dir, "complaints"), output_dir)
    return result.quarantine.select("unique_key", explode("reasons").alias("reason"))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that fan out on duplicate keys when building Silver, with row counts after each join."""
    return reconciliation.join_fanout(export_tables(spark, data_dir))


def orphan_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspection problems with no matching complaint or no matching tax lot."""
    return reconciliation.orphan_inspections(
        *read_tables(spark, data_dir, "complaints", "inspections", "lots")
    )


def agency_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose borough or closure status differs between the two agencies."""
    return reconciliation.agency_disagreements(
        *read_tables(spark, data_dir, "complaints", "inspections")
    )


def feed_page_audit(
    spark: SparkSession, data_dir: str, tables_folder: str = ""
) -> DataFrame:
    """Validate every fetched response and quarantine the invalid ones with their bodies."""
    quarantine_path = tables_folder or new_scratch_path(spark, "bad-pages")
    return feed_health.audit_pages(
        read_table(spark, data_dir, "feed_pages"), quarantine_path
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types in each day's responses, flagging new fields."""
    return feed_health.schema_drift(read_table(spark, data_dir, "feed_pages"))


def feed_lag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival lag distribution, showing how many records the daily load's fixed lags miss."""
    complaints, problems = read_tables(
        spark, data_dir, "complaint_feed", "inspection_feed"
    )
    return feed_health.lag_coverage({COMPLAINTS: complaints, INSPECTIONS: problems})
