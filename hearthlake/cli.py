"""The command line: one subcommand for each job that a scheduler would run."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthlake.models.intake import train_and_save_days_model
from hearthlake.plans import bronze, crawl, dashboards
from hearthlake.plans.core_tables import store_core_tables
from hearthlake.plans.corrections import Corrections
from hearthlake.plans.current import BoroughProfile, CurrentComplaints, fetched_between
from hearthlake.plans.drops import load_drops
from hearthlake.plans.lake import Lake
from hearthlake.plans.refresh import refresh_daily, refresh_lake
from hearthlake.plans.silver import write_prestandardized_silver
from hearthlake.plans.views import read_requests
from hearthlake.session import build_session
from hearthlake.sources.dropped_files import read_drop_folder
from hearthlake.sources.exports import ExportPaths
from hearthlake.sources.feeds import FEEDS
from hearthlake.sources.tables import check_tables, read_table, read_tables
from hearthlake.storage import catalog, files, scratch
from hearthlake.storage.parquet import replace_table, replace_with_single_file
from hearthlake.storage.versions import TARGET_FILE_BYTES
from hearthlake.storage.warehouse import Warehouse
from hearthlake.streaming.alerts import BuildingAlerts, OverdueAlerts
from hearthlake.streaming.ingest import BronzeIngest, LotEnrichment
from hearthlake.streaming.job import Pace
from hearthlake.streaming.requests import CurrentStatus, DailyCounts, Validation
from hearthlake.streaming.scoring import IntakeScoring

Arguments = argparse.Namespace

QUERY_PACKAGES = (
    "sources",
    "functions",
    "plans",
    "quality",
    "analytics",
    "geo",
    "models",
)

# Each streaming job and the landing folders that it follows.
STREAMS = {
    "bronze-ingest": (BronzeIngest, ["feed_pages"]),
    "current-status": (CurrentStatus, ["complaint_feed"]),
    "daily-counts": (DailyCounts, ["complaint_feed"]),
    "validation": (Validation, ["complaint_feed", "inspection_feed"]),
    "lot-enrichment": (LotEnrichment, ["inspection_feed"]),
    "building-alerts": (BuildingAlerts, ["complaint_feed"]),
    "overdue-alerts": (OverdueAlerts, ["inspection_feed"]),
    "intake-scoring": (IntakeScoring, ["complaint_feed"]),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the packages' `queries` modules, by name."""
    modules = (
        import_module(f"hearthlake.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_export_paths(args: Arguments) -> ExportPaths:
    return ExportPaths(*(getattr(args, name) for name in ExportPaths._fields))


def _parse_query_parameters(
    query: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Read each `name=value` as the type of that parameter's default."""
    _, _, *optional = inspect.signature(query).parameters.values()
    readers = {
        each.name: {date: date.fromisoformat, str: str}.get(
            type(each.default), json.loads
        )
        for each in optional
    }
    given = dict(setting.split("=", 1) for setting in settings)
    if given.keys() - readers.keys():
        raise ValueError(
            f"The parameters of {query.__name__} are: {', '.join(readers) or 'none'}"
        )
    return {name: readers[name](text) for name, text in given.items()}


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild Silver and Gold from the four exports, or complete a refresh that stopped."""
    corrections = Corrections(**dict.fromkeys(args.correct, True))
    refresh_lake(spark, _get_export_paths(args), args.lake, args.as_of, corrections)


def _refresh_daily(spark: SparkSession, args: Arguments) -> None:
    """Merge both feeds of a data folder into the exports, and rebuild Silver and Gold from the result."""
    feeds = read_tables(spark, args.feeds, "complaint_feed", "inspection_feed")
    deliveries = (fetched_between(feed, args.since, args.as_of) for feed in feeds)
    corrections = Corrections(**dict.fromkeys(args.correct, True))
    refresh_daily(
        spark, _get_export_paths(args), *deliveries, args.lake, args.as_of, corrections
    )


def _store_core(spark: SparkSession, args: Arguments) -> None:
    """Store the master, fact, lot and history tables; queries then take the lake as their data folder."""
    inputs = read_tables(
        spark, args.data_dir, "complaints", "inspections", "lots", "complaint_feed"
    )
    store_core_tables(*inputs, args.lake, args.as_of)


def _train_intake(spark: SparkSession, args: Arguments) -> None:
    """Learn days to close and store the model for the stream intake-scoring."""
    train_and_save_days_model(
        read_requests(spark, args.data_dir, "agency", "descriptor"),
        args.as_of,
        args.model,
    )


def _silver_prestandardized(spark: SparkSession, args: Arguments) -> None:
    """Write Silver from four exports that another system has already standardised."""
    write_prestandardized_silver(
        spark, _get_export_paths(args), args.output, args.as_of
    )


def _load_day(spark: SparkSession, args: Arguments) -> None:
    """Land the day that is due from each feed in Bronze."""
    for feed in FEEDS:
        bronze.load_daily(
            spark, feed, args.run_date, args.pages, args.bronze, args.strict
        )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Land the days of a range of run dates that Bronze doesn't have yet."""
    bronze.backfill(
        spark, args.first_run, args.last_run, args.pages, args.bronze, args.strict
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of each Bronze day."""
    bronze.compact(spark, args.bronze, args.target_bytes).where(
        "files_after < files_before"
    ).show()


def _load_drops(spark: SparkSession, args: Arguments) -> None:
    """Load the new CSV files of a drop folder into Bronze, and set aside those that lack columns."""
    report = load_drops(read_drop_folder(spark, args.folder, args.dataset), args.bronze)
    report.groupBy("accepted").count().show()


def _update_current(spark: SparkSession, args: Arguments) -> None:
    """Bring the current complaints and the borough profile up to date with a data folder's feeds."""
    complaints, inspections = read_tables(
        spark, args.data_dir, "complaints", "inspections"
    )
    feeds = read_tables(spark, args.data_dir, "complaint_feed", "inspection_feed")
    current = CurrentComplaints(spark, f"{args.folder}/complaints")
    profile = BoroughProfile(spark, f"{args.folder}/boroughs")
    current.start_from(complaints)
    profile.start_from(complaints, inspections)
    # The profile commits last, so its day is a safe place to resume from: merging again does no harm.
    batch = [
        fetched_between(feed, profile.applied_through(), args.through) for feed in feeds
    ]
    current.merge(batch[0])
    profile.advance(*batch, args.through)


def _crawl(spark: SparkSession, args: Arguments) -> None:
    """Record all tables of the lake in a stored catalog, which needs no server."""
    print("\n".join(crawl.crawl_lake(spark, args.lake, args.catalog)))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the lake's Silver in the cluster's metastore."""
    is_own = spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") == "builtin"
    if is_own and spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        raise ValueError(
            "This session's catalog ends with it. Set spark.sql.catalogImplementation=hive, or use crawl"
        )
    _register_silver(spark, args)


def _register_silver(spark: SparkSession, args: Arguments) -> str:
    return catalog.publish_table(
        spark,
        Lake(spark, args.lake).silver_folder,
        args.database,
        database_folder=args.database_folder,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Answer a SQL statement, in which {silver} names the published Silver table, and save the answer."""
    if args.catalog:
        crawl.open_catalog(spark, args.catalog)
    lake = Lake(spark, args.lake)
    statement = args.statement.replace("{silver}", _register_silver(spark, args))
    catalog.save_query(
        spark, statement, args.output, [lake.silver_folder, lake.gold_folder]
    )


def _export_gold(spark: SparkSession, args: Arguments) -> None:
    """Write Gold as one Parquet file."""
    lake = Lake(spark, args.lake)
    files.require_disjoint_paths(
        spark, args.output, [lake.silver_folder, lake.gold_folder]
    )
    replace_with_single_file(lake.gold(), args.output)


def _dashboards(spark: SparkSession, args: Arguments) -> None:
    """Write the data sets behind the dashboards from Gold."""
    dashboards.write_extracts(Lake(spark, args.lake).gold(), args.output)


def _load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Replace a table of a JDBC warehouse with Gold."""
    options = json.loads(args.options_file.read_text()) if args.options_file else {}
    Warehouse(args.url, options).replace_table(
        Lake(spark, args.lake).gold(), args.table
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the subfolders feed_pages, complaint_feed and inspection_feed of a landing folder."""
    job_type, landings = STREAMS[args.job]
    inputs: list[object] = [f"{args.landing}/{name}" for name in landings]
    if job_type is LotEnrichment:
        inputs += [
            read_table(spark, args.data_dir or args.landing, "lots"),
            date.today(),
        ]
    if job_type is IntakeScoring:
        inputs += [
            args.model or f"{args.folder}/model",
            read_table(spark, args.data_dir or args.landing, "complaints"),
        ]
    job_type(spark, args.folder, Pace(args.files_per_batch, args.interval)).start(
        *inputs
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over Parquet tables or a lake. Tables that it sets aside go to <output>_tables."""
    files.require_disjoint_paths(spark, args.output, [args.data_dir])
    check_tables(spark, args.data_dir)
    query = discover_queries()[args.name]
    parameters = _parse_query_parameters(query, args.set)
    if "tables_folder" in inspect.signature(query).parameters:
        kept = parameters.setdefault(
            "tables_folder", f"{args.output.rstrip('/')}_tables"
        )
        files.require_disjoint_paths(spark, kept, [args.data_dir, args.output])
    replace_table(query(spark, args.data_dir, **parameters), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser; each subcommand sets `run` to its job."""
    parser = argparse.ArgumentParser(
        prog="hearthlake", description="A Spark data lake for housing complaints."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Arguments], object], *required: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        options.set_defaults(run=job)
        for name in required:
            options.add_argument(f"--{name}", required=True)
        return options

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    refresh = command(_refresh, *ExportPaths._fields, "lake")
    daily = command(_refresh_daily, *ExportPaths._fields, "feeds", "lake")
    daily.add_argument(
        "--since", help="the first day of fetching to merge; default: all", **day
    )
    standardized = command(_silver_prestandardized, *ExportPaths._fields, "output")
    store = command(_store_core, "data-dir", "lake")
    train = command(_train_intake, "data-dir", "model")
    for build in (refresh, daily, standardized, store, train):
        build.add_argument(
            "--as-of",
            default=date.today(),
            help="the day that the data is of; default: today",
            **day,
        )
    for build in (refresh, daily):
        build.add_argument(
            "--correct",
            nargs="*",
            default=[],
            choices=[option.name for option in fields(Corrections)],
        )

    load_day = command(_load_day, "pages", "bronze")
    backfill = command(_backfill, "pages", "bronze")
    load_day.add_argument(
        "--run-date", default=date.today(), help="default: today", **day
    )
    backfill.add_argument("--first-run", required=True, **day)
    backfill.add_argument("--last-run", required=True, **day)
    for load in (load_day, backfill):
        load.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad page instead of reporting it",
        )
    command(_compact, "bronze").add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    command(_load_drops, "folder", "bronze").add_argument(
        "--dataset", required=True, choices=ExportPaths._fields
    )
    update = command(_update_current, "data-dir", "folder")
    update.add_argument(
        "--through",
        required=True,
        help="the last day whose fetching is complete",
        **day,
    )

    command(_crawl, "lake", "catalog")
    sql = command(_sql, "lake", "database", "statement", "output")
    sql.add_argument(
        "--catalog", help="a crawled catalog whose tables the statement may name"
    )
    for publishing in (command(_publish, "lake", "database"), sql):
        publishing.add_argument(
            "--database-folder",
            help="where a new database lives; default: Spark's warehouse",
        )
    command(_export_gold, "lake", "output")
    command(_dashboards, "lake", "output")
    warehouse = command(_load_warehouse, "lake", "url", "table")
    warehouse.add_argument(
        "--options-file",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )

    stream = command(_stream, "landing", "folder")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
    stream.add_argument(
        "--interval", help='such as "5 minutes"; default: stop once all files are read'
    )
    stream.add_argument(
        "--data-dir",
        help="where a job finds the export that it needs; default: the landing folder",
    )
    stream.add_argument(
        "--model", help="where intake-scoring finds its model; default: <folder>/model"
    )
    query = command(_query, "data-dir", "output")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--set",
        nargs="*",
        default=[],
        metavar="NAME=VALUE",
        help="such as as_of=2025-08-01",
    )
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run one parsed command, then clear the working space that it used."""
    try:
        args.run(spark, args)
    finally:
        scratch.cleanup_scratch_dir(spark)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    with build_session() as spark:
        run(spark, args)
