"""Batch jobs exposed as queries over a single data folder.

Jobs that write output use a new scratch folder and read their results back from it. To keep
the output, pass `tables_folder` where the query supports it, or call the job directly.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod

from hearthlake.domain import EXPORT_DATE, EXPORT_FIRST_DAY
from hearthlake.functions.codes import validation_category
from hearthlake.functions.parsing import parse_feed_date
from hearthlake.plans import (
    boroughs,
    bronze,
    core_tables,
    crawl,
    dashboards,
    facts,
    history,
    master,
)
from hearthlake.plans.current import (
    BoroughProfile,
    CurrentComplaints,
    fetch_periods,
    fetched_between,
)
from hearthlake.plans.drops import load_drops
from hearthlake.plans.inputs import standardize, standardize_exports
from hearthlake.plans.lake import Lake
from hearthlake.plans.lot_changes import lot_changes
from hearthlake.plans.refresh import refresh_daily, refresh_lake
from hearthlake.plans.views import read_facts, read_lots
from hearthlake.session import run_concurrently, get_shuffle_partitions
from hearthlake.sources.feeds import COMPLAINTS, INSPECTIONS, Feed
from hearthlake.sources.tables import (
    export_paths,
    export_tables,
    read_table,
    read_tables,
    table_path,
)
from hearthlake.storage import catalog
from hearthlake.storage.parquet import replace_table, replace_with_single_file
from hearthlake.storage.scratch import materialize, new_scratch_path
from hearthlake.storage.versions import TARGET_FILE_BYTES
from hearthlake.storage.warehouse import get_session_warehouse

RUN_DATE = date(2025, 11, 12)

YEARLY_REPORT = """
    SELECT borough, landuse_category, year(created_date) AS created_year,
           count(*) AS row_count, sum(validation) AS validated_rows,
           count(resolution_time) AS resolved_rows, avg(resolution_time) AS mean_resolution_time
    FROM {silver}
    GROUP BY ALL
"""


def _run_daily_load(
    spark: SparkSession, data_dir: str, feed: Feed, run_date: date
) -> DataFrame:
    records = bronze.load_daily(
        spark,
        feed,
        run_date,
        table_path(data_dir, "feed_pages"),
        new_scratch_path(spark, "bronze"),
    )
    return records.select("data_date", *feed.fields)


def bronze_daily_complaints(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the housing agency's complaints from the day before `run_date` into Bronze."""
    return _run_daily_load(spark, data_dir, COMPLAINTS, run_date)


def bronze_daily_inspections(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the inspection problems received two days before `run_date` into Bronze."""
    return _run_daily_load(spark, data_dir, INSPECTIONS, run_date)


def bronze_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2025, 11, 2),
    last_run: date = date(2025, 11, 16),
    pause_after: date = date(2025, 11, 8),
) -> DataFrame:
    """Backfill both feeds through `pause_after`, resume in a second run, and report daily load coverage."""
    pages_path = table_path(data_dir, "feed_pages")
    folder = new_scratch_path(spark, "bronze")
    bronze.backfill(
        spark, first_run, last_run, pages_path, folder, stop_after=pause_after
    )
    bronze.backfill(spark, first_run, last_run, pages_path, folder)
    return bronze.load_coverage(spark, folder, first_run, last_run)


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    batches: int = 4,
    target_bytes: int = TARGET_FILE_BYTES,
    tables_folder: str = "",
) -> DataFrame:
    """Load pages in batches, compact before and after the last, and report record and file counts per partition."""
    pages = read_table(spark, data_dir, "feed_pages")
    folder = tables_folder or new_scratch_path(spark, "bronze")
    for batch_id in range(batches):
        if batch_id == batches - 1:
            bronze.compact(spark, folder, target_bytes)
        bronze.append_pages(
            pages.where(pmod(F.hash("page_id"), lit(batches)) == batch_id),
            folder,
            batch_id,
        )
    report = bronze.compact(spark, folder, target_bytes)
    stats = bronze.slice_totals(spark, folder).unionByName(
        report, allowMissingColumns=True
    )
    return stats.groupBy("feed", "data_date").agg(
        *(F.max(name).alias(name) for name in stats.columns[2:])
    )


def lot_register_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPORT_DATE,
    tables_folder: str = "",
) -> DataFrame:
    """Write the old and new values of lots that incoming files would add or change, and return the affected lots."""
    incoming_files = read_table(spark, data_dir, "export_files")
    lots = read_lots(spark, data_dir, as_of)
    changes = lot_changes(incoming_files, lots, read_facts(spark, data_dir), as_of)
    return replace_table(
        changes, tables_folder or new_scratch_path(spark, "lot-changes")
    ).drop("old", "new")


def bronze_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming CSV files that have their required columns, and report on every file."""
    return load_drops(
        read_table(spark, data_dir, "export_files"), new_scratch_path(spark, "bronze")
    )


def cap_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries retained under a daily row limit, flagging the days that are truncated."""
    deliveries = read_table(spark, data_dir, "complaint_feed").where(
        bronze.matches_feed_agency(COMPLAINTS)
    )
    dated = deliveries.withColumn(
        "data_date", parse_feed_date(COMPLAINTS.date_field)
    ).where(isnotnull("data_date"))
    capped = bronze.cap_daily_rows(dated, COMPLAINTS)
    return capped.select(
        "delivery_id", "data_date", "unique_key", "row_no", "day_rows", "truncated"
    )


def validate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint with its matching inspection problems and their inspected lots."""
    complaints, inspections = read_tables(spark, data_dir, "complaints", "inspections")
    keyed_inspections = inspections.where(col("unique_key") != "").select(
        "unique_key", "problem_id", "bbl"
    )
    validated = master.join_inspections(
        complaints.select("unique_key"), keyed_inspections
    )
    return validated.withColumn(
        "validation_category", validation_category("validation")
    )


def master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table of categorised complaints joined to their inspections and lots."""
    paths = export_paths(data_dir)
    return master.master_from_files(
        spark, paths.complaints, paths.inspections, paths.lots
    )


def master_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into Bronze and build master rows from Bronze instead of the exports."""
    complaints, inspections, lots = read_tables(
        spark, data_dir, "complaint_feed", "inspection_feed", "lots"
    )
    folder = new_scratch_path(spark, "bronze")
    run_concurrently(
        spark,
        [
            lambda: bronze.land_deliveries(complaints, COMPLAINTS, folder),
            lambda: bronze.land_deliveries(inspections, INSPECTIONS, folder),
        ],
    )
    return master.write_master_from_bronze(spark, folder, lots, f"{folder}/master")


def _master_totals(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    inputs = (
        standardize(read_table(spark, data_dir, name), name)
        for name in ("complaints", "inspections", "lots")
    )
    return master.join_exports(*inputs).totals(as_of)


def borough_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master row count and inspection validation rate per borough."""
    return boroughs.borough_volume(_master_totals(spark, data_dir))


def avg_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average complaint resolution time in days, per borough."""
    return boroughs.avg_resolution(_master_totals(spark, data_dir))


def avg_building_age(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return the average age of the buildings linked to complaints, per borough."""
    return boroughs.avg_building_age(_master_totals(spark, data_dir, as_of))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent complaint categories per borough."""
    return boroughs.top_categories(_master_totals(spark, data_dir))


def affordable_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subsidised building and housing unit counts per borough, numbered in borough order."""
    return boroughs.sorted_affordable_supply(
        standardize(read_table(spark, data_dir, "affordable"), "affordable")
    )


def gold_build(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Refresh a lake from the four exports and return its Gold table."""
    return refresh_lake(
        spark, export_paths(data_dir), new_scratch_path(spark, "lake"), as_of
    ).gold()


def lake_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPORT_DATE,
    earlier_as_of: date = date(2024, 8, 1),
) -> DataFrame:
    """Simulate recovery: stop a populated lake's refresh after Silver, resume it and return the control totals."""
    paths = export_paths(data_dir)
    folder = new_scratch_path(spark, "lake")
    refresh_lake(spark, paths, folder, earlier_as_of)
    refresh_lake(spark, paths, folder, as_of, stop_after_silver=True)
    return refresh_lake(spark, paths, folder, as_of).control_totals()


def gold_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 11, 1),
    runs: int = 2,
    tables_folder: str = "",
) -> DataFrame:
    """Build a lake from the exports, merge both feeds in over subsequent refreshes, and return its Gold table."""
    paths = export_paths(data_dir)
    folder = tables_folder or new_scratch_path(spark, "lake")
    feeds = read_tables(spark, data_dir, "complaint_feed", "inspection_feed")
    lake = refresh_daily(
        spark, paths, *(feed.limit(0) for feed in feeds), folder, as_of
    )
    for start, end in fetch_periods(runs, *feeds):
        refresh_daily(
            spark,
            paths,
            *(fetched_between(feed, start, end) for feed in feeds),
            folder,
            as_of,
        )
    return lake.gold()


def lake_core_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPORT_DATE,
    tables_folder: str = "",
) -> DataFrame:
    """Write the master, fact, lot and history tables to a lake, and return totals by borough and land use."""
    inputs = read_tables(
        spark, data_dir, "complaints", "inspections", "lots", "complaint_feed"
    )
    lake = core_tables.store_core_tables(
        *inputs, tables_folder or new_scratch_path(spark, "lake"), as_of
    )
    return core_tables.core_totals(lake)


def lake_catalog_crawl(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2025, 11, 2),
    last_run: date = date(2025, 11, 16),
    crawl_after: date = date(2025, 11, 8),
    tables_folder: str = "",
) -> DataFrame:
    """Populate and crawl a lake, load more days and recrawl, then count rows by table name from a new session."""
    lake = refresh_lake(
        spark,
        export_paths(data_dir),
        tables_folder or new_scratch_path(spark, "lake"),
        EXPORT_DATE,
    )
    for end_date in (crawl_after, last_run):
        bronze.backfill(
            spark,
            first_run,
            end_date,
            table_path(data_dir, "feed_pages"),
            lake.bronze_folder,
        )
        crawl.crawl_lake(spark, lake.folder, f"{lake.folder}/catalog")
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
    return crawl.catalog_totals(new_session, f"{lake.folder}/catalog")


def _publish_silver(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[Lake, str]:
    """Build a scratch Silver table and publish it to a unique database to avoid replacing a table in use."""
    lake = refresh_lake(
        spark,
        export_paths(data_dir),
        new_scratch_path(spark, "lake"),
        as_of,
        stop_after_silver=True,
    )
    database = f"hearthlake_{uuid.uuid4().hex[:12]}"
    return lake, catalog.publish_table(
        spark, lake.silver_folder, database, database_folder=f"{lake.folder}/catalog"
    )


def catalog_publish(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Publish Silver to the catalog and describe the registered table."""
    _, table = _publish_silver(spark, data_dir, as_of)
    return catalog.describe_table(spark, table)


def sql_report_saved(
    spark: SparkSession,
    data_dir: str,
    statement: str = YEARLY_REPORT,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Run a SQL statement, replacing `{silver}` with the published Silver table name, and save the result."""
    lake, table = _publish_silver(spark, data_dir, as_of)
    layer_folders = [lake.silver_folder, lake.gold_folder]
    return catalog.save_query(
        spark,
        statement.replace("{silver}", table),
        f"{lake.folder}/results/report",
        layer_folders,
    )


def complaint_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, one cleaned and validated row per request, and read it back."""
    facts_df = facts.complaint_facts(
        *read_tables(spark, data_dir, "complaints", "inspections")
    )
    return replace_table(facts_df, new_scratch_path(spark, "facts"))


def lot_dimension(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Write the lot dimension, one cleaned row per tax lot, and read it back."""
    return replace_table(
        facts.lot_dimension(read_table(spark, data_dir, "lots"), as_of),
        new_scratch_path(spark, "lots"),
    )


def complaint_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's status periods, derived from the feed's record versions, and read them back."""
    periods = history.status_history(read_table(spark, data_dir, "complaint_feed"))
    return replace_table(periods, new_scratch_path(spark, "history"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise time in status and how often requests are reopened, using the stored status history."""
    return history.status_transitions(complaint_status_history(spark, data_dir))


def complaints_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Initialise the current-state table from the export, upsert the feed in batches and read the table back."""
    complaints, feed = read_tables(spark, data_dir, "complaints", "complaint_feed")
    table = CurrentComplaints(spark, new_scratch_path(spark, "current"))
    table.start_from(complaints)
    for start, end in fetch_periods(batches, feed):
        table.merge(fetched_between(feed, start, end))
    timestamp_cols = ("created_at", "closed_at", "updated_at")
    return table.read().select(
        "unique_key", *timestamp_cols, "status", "complaint_type", "borough", "outcome"
    )


def borough_profile_incremental(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Initialise the borough metrics from the exports and update them incrementally from both feeds, in batches."""
    feeds = read_tables(spark, data_dir, "complaint_feed", "inspection_feed")
    folder = new_scratch_path(spark, "profile")
    BoroughProfile(spark, folder).start_from(
        *read_tables(spark, data_dir, "complaints", "inspections")
    )
    # As in a scheduled run, each batch sees only the state persisted by the previous one.
    for start, end in fetch_periods(batches, *feeds):
        BoroughProfile(spark, folder).advance(
            *(fetched_between(feed, start, end) for feed in feeds), through=end
        )
    return BoroughProfile(spark, folder).read()
