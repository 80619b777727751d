"""Load the JSON feeds into Bronze, with one Parquet partition per feed and day.

    <bronze>/<feed>/              a `PartitionedTable` on `data_date`, with record fields as raw strings
    <bronze>/bad_pages/<feed>/    quarantined responses that failed validation
    <bronze>/page_index/<feed>/   an index of the days that each landed page contains

Daily loads, backfills, streaming and compaction can all share one Bronze folder, running one at a time.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    isnotnull,
    isnull,
    lit,
    map_filter,
    posexplode_outer,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthlake.functions.parsing import parse_feed_date, feed_time
from hearthlake.operators.picking import top_n_per_group
from hearthlake.plans.page_index import PageIndex
from hearthlake.session import run_concurrently
from hearthlake.sources import feeds
from hearthlake.sources.feeds import FEEDS, Feed
from hearthlake.sources.schemas import text_schema
from hearthlake.storage.parquet import replace_table
from hearthlake.storage.scratch import cached
from hearthlake.storage.versions import TARGET_FILE_BYTES, PartitionedTable

logger = logging.getLogger(__name__)

# Default row limit for a capped daily extract. Bronze itself is never capped.
DAILY_ROW_LIMIT = 1500


@dataclass(frozen=True)
class LoadReport:
    """Summary of a single feed load."""

    feed: str
    records_per_day: dict[date, int]
    bad_pages: int


def bronze_table(spark: SparkSession, bronze_path: str, feed: Feed) -> PartitionedTable:
    """Return the Bronze table for a feed."""
    return PartitionedTable(spark, f"{bronze_path}/{feed.name}", "data_date")


def _bronze_schema(feed: Feed) -> StructType:
    metadata_ddl = "other_keys map<string,string>, delivery_id bigint, record_no int, fetched_at timestamp"
    return StructType.fromDDL(
        f"{text_schema(feed.fields)}, {metadata_ddl}, data_date date"
    )


def read_bronze(spark: SparkSession, bronze_path: str, feed: Feed) -> DataFrame:
    """Read all partitions of a feed. Filters on `data_date` benefit from partition pruning.

    In addition to the declared fields, each row has the record's `other_keys` and lineage columns:
    `delivery_id` identifies the page or single delivery, and `record_no` is the record's position in it.
    """
    return bronze_table(spark, bronze_path, feed).read(_bronze_schema(feed))


def matches_feed_agency(feed: Feed) -> Column:
    """Check whether a record matches the feed's agency filter; always true if the feed has none."""
    return col("agency") == feed.agency if feed.agency else lit(True)


def cap_daily_rows(
    deliveries: DataFrame, feed: Feed, limit: int = DAILY_ROW_LIMIT
) -> DataFrame:
    """Keep the first `limit` rows per `data_date`, using a deterministic order.

    Adds `row_no`, the day's row count before the cap as `day_rows`, and a `truncated` flag.
    """
    tiebreakers = [
        name for name in ("delivery_id", "record_no") if name in deliveries.columns
    ]
    timestamped = deliveries.withColumn("_record_at", feed_time(feed.date_field))
    capped = top_n_per_group(
        timestamped, ["data_date"], ["_record_at", feed.key_field, *tiebreakers], limit
    ).drop("_record_at")
    return capped.withColumnRenamed("group_rows", "day_rows").withColumn(
        "truncated", col("day_rows") > limit
    )


def parse_pages(pages: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Parse a feed's pages in one pass. Each output row is either a Bronze record or a rejected page in `bad_page`."""
    validated = feeds.validate_pages(pages.where(col("feed") == feed.name))
    is_bad = col("verdict").isin(*feeds.BAD_VERDICTS)
    bad_page = struct(*pages.drop("source").columns, "verdict")
    exploded = validated.withColumn("bad_page", when(is_bad, bad_page)).select(
        *extra_cols,
        "bad_page",
        "page_id",
        "fetched_at",
        posexplode_outer("records").alias("position", "record"),
    )
    return (
        exploded.where(isnotnull("record") | isnotnull("bad_page"))
        .select(
            *feeds.declared_fields(feed.fields),
            map_filter("record", lambda key, _: ~key.isin(*feed.fields)).alias(
                "other_keys"
            ),
            col("page_id").alias("delivery_id"),
            (col("position") + 1).alias("record_no"),
            "fetched_at",
            "bad_page",
            *extra_cols,
        )
        .where(matches_feed_agency(feed) | isnotnull("bad_page"))
        .withColumn("data_date", parse_feed_date(feed.date_field))
    )


def select_records(parsed: DataFrame) -> DataFrame:
    """Select the Bronze records from the output of `parse_pages`."""
    return parsed.where(isnull("bad_page")).drop("bad_page")


def select_bad_pages(parsed: DataFrame) -> DataFrame:
    """Select the bad pages, with their body and verdict, from the output of `parse_pages`."""
    return parsed.where(isnotnull("bad_page")).select("bad_page.*")


def _update_page_index(
    spark: SparkSession, feed: Feed, feed_path: str, bronze_path: str, strict: bool
) -> PageIndex:
    """Index new pages and quarantine the bad ones."""
    index = PageIndex(spark, feed_path, f"{bronze_path}/page_index/{feed.name}")
    if strict:
        feeds.fail_on_bad_page(
            select_bad_pages(parse_pages(index.suspect_pages(), feed))
        )
    new_pages = index.new_pages()
    if new_pages is not None:
        parsed = parse_pages(new_pages, feed, "source").selectExpr(
            "source",
            "delivery_id AS page_id",
            "data_date",
            "bad_page",
            "bad_page IS NOT NULL AS is_bad",
        )
        with cached(parsed):
            select_bad_pages(parsed).write.parquet(
                f"{bronze_path}/bad_pages/{feed.name}/load=daily-{uuid.uuid4().hex[:12]}"
            )
            index.add(new_pages, parsed)
    return index


def load_days(
    spark: SparkSession,
    feed: Feed,
    days: Sequence[date],
    feed_path: str,
    bronze_path: str,
    strict: bool = False,
    only_stale: bool = False,
) -> LoadReport:
    """Overwrite only the partitions for `days` with their records from all valid pages, regardless of fetch time.

    Bad pages are logged and quarantined; in strict mode a bad page raises `BadPageError` before
    anything is written. A day without records becomes empty. The commit stores a fingerprint of each day's
    source file list, and `only_stale` skips days whose fingerprint is unchanged.
    """
    index = _update_page_index(spark, feed, feed_path, bronze_path, strict)
    entries = index.entries(days)
    sources = {
        day: [entry.source for entry in entries if day in entry.records] for day in days
    }
    fingerprints = {
        day.isoformat(): hashlib.sha256("\n".join(sources[day]).encode()).hexdigest()[
            :16
        ]
        for day in days
    }
    table = bronze_table(spark, bronze_path, feed)
    last_commit = table.last_commit()
    committed = last_commit.get("covers", {})
    days = [
        day
        for day in days
        if not only_stale
        or fingerprints[day.isoformat()] != committed.get(day.isoformat())
    ]
    if days:
        pages = index.pages_holding(
            days, {source for day in days for source in sources[day]}
        )
        records = select_records(parse_pages(pages, feed)).where(
            col("data_date").isin(days)
        )
        table.write(
            last_commit,
            _rebalance_by_day(records),
            map(date.isoformat, days),
            covers=committed | fingerprints,
        )
    bad_count = sum(entry.bad_pages for entry in entries)
    if bad_count:
        logger.warning(
            "%d bad pages of feed %s were left out; see %s/bad_pages",
            bad_count,
            feed.name,
            bronze_path,
        )
    return LoadReport(
        feed.name,
        {day: sum(entry.records.get(day, 0) for entry in entries) for day in days},
        bad_count,
    )


def _rebalance_by_day(records: DataFrame) -> DataFrame:
    """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
    return records.hint("rebalance", "data_date")


def load_daily(
    spark: SparkSession,
    feed: Feed,
    run_date: date,
    feed_path: str,
    bronze_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load the day that is due on `run_date` and return its partition, read back from Bronze."""
    day = feed.day_to_load(run_date)
    load_days(spark, feed, [day], feed_path, bronze_path, strict)
    return bronze_table(spark, bronze_path, feed).read(
        _bronze_schema(feed), [day.isoformat()]
    )


def backfill(
    spark: SparkSession,
    first_run: date,
    last_run: date,
    feed_path: str,
    bronze_path: str,
    strict: bool = False,
    stop_after: date | None = None,
) -> list[LoadReport]:
    """Run the daily loads of both feeds for a range of run dates, and report the days that were loaded.

    A day is skipped only if it was already loaded from all its current source pages. Rerunning the same call
    therefore resumes a backfill that failed or ended early via `stop_after`, and picks up late-arriving pages.
    """
    run_count = (min(last_run, stop_after or last_run) - first_run).days + 1
    run_dates = [first_run + timedelta(days=offset) for offset in range(run_count)]

    def load_feed(feed: Feed) -> LoadReport:
        days = list(map(feed.day_to_load, run_dates))
        return load_days(
            spark, feed, days, feed_path, bronze_path, strict, only_stale=True
        )

    return [
        report
        for report in run_concurrently(
            spark, [partial(load_feed, feed) for feed in FEEDS]
        )
        if report.records_per_day
    ]


def append_pages(pages: DataFrame, bronze_path: str, batch_no: int) -> None:
    """Append a batch of pages from both feeds, writing each record to its date partition or the null partition.

    Batches that are already committed are skipped, as are a page's records for any day a daily load ingested it for.
    """

    def append_feed(feed: Feed) -> None:
        table = bronze_table(pages.sparkSession, bronze_path, feed)
        last_commit = table.last_commit()
        if batch_no <= last_commit.get("batch_no", -1):
            return
        with cached(parse_pages(pages, feed)) as parsed:
            replace_table(
                select_bad_pages(parsed),
                f"{bronze_path}/bad_pages/{feed.name}/load=batch-{batch_no}",
            )
            records, join_keys = select_records(parsed), ["data_date", "delivery_id"]
            if last_commit.get("covers"):
                batch_days = {
                    day
                    for (day,) in records.selectExpr("string(data_date)")
                    .distinct()
                    .collect()
                }
                existing = table.read(
                    _bronze_schema(feed),
                    batch_days & last_commit["covers"].keys(),
                    last_commit,
                )
                records = records.join(
                    existing.select(*join_keys).distinct(), join_keys, "left_anti"
                ).select(*records.columns)
            table.write(last_commit, _rebalance_by_day(records), (), batch_no=batch_no)

    run_concurrently(pages.sparkSession, [partial(append_feed, feed) for feed in FEEDS])


def compact(
    spark: SparkSession, bronze_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition's small files without changing any records, and return file counts before and after."""

    def compact_feed(feed: Feed) -> list[tuple]:
        table = bronze_table(spark, bronze_path, feed)
        sizes_before = table.file_sizes()
        table.compact(
            _bronze_schema(feed), xxhash64("delivery_id", "record_no"), target_bytes
        )
        sizes_after = table.file_sizes()
        return [
            (feed.name, day, len(sizes), sum(sizes), len(sizes_after[day]))
            for day, sizes in sizes_before.items()
        ]

    stats = [
        row
        for rows in run_concurrently(
            spark, [partial(compact_feed, feed) for feed in FEEDS]
        )
        for row in rows
    ]
    schema = "feed string, data_date string, files_before bigint, bytes_before bigint, files_after bigint"
    return spark.createDataFrame(stats, schema).withColumn(
        "data_date", col("data_date").try_cast("date")
    )


def slice_totals(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Count the records, distinct source pages and distinct requests in each partition."""
    columns = ("data_date", "delivery_id", "unique_key")
    feed_dfs = (
        read_bronze(spark, bronze_path, feed).select(
            lit(feed.name).alias("feed"), *columns
        )
        for feed in FEEDS
    )
    by_partition = reduce(DataFrame.union, feed_dfs).groupBy("feed", "data_date")
    return by_partition.agg(
        count("*").alias("records"),
        count_distinct("delivery_id").alias("source_pages"),
        count_distinct("unique_key").alias("distinct_keys"),
    )


def load_coverage(
    spark: SparkSession, bronze_path: str, first_run: date, last_run: date
) -> DataFrame:
    """Count Bronze records and distinct keys per feed and run date in a range, including empty days."""

    def get_feed_coverage(feed: Feed) -> DataFrame:
        first_day = feed.day_to_load(first_run)
        last_day = feed.day_to_load(last_run)
        counts = (
            read_bronze(spark, bronze_path, feed)
            .where(col("data_date").between(first_day, last_day))
            .groupBy("data_date")
            .agg(
                count("*").alias("records"),
                count_distinct("unique_key").alias("distinct_keys"),
            )
        )
        offset = col("id").cast("int")
        calendar = spark.range((last_day - first_day).days + 1).select(
            lit(feed.name).alias("feed"),
            date_add(lit(first_run), offset).alias("run_date"),
            date_add(lit(first_day), offset).alias("data_date"),
        )
        return (
            calendar.join(counts, "data_date", "left")
            .select(*calendar.columns, "records", "distinct_keys")
            .fillna(0)
        )

    return reduce(DataFrame.union, map(get_feed_coverage, FEEDS))


def land_deliveries(deliveries: DataFrame, feed: Feed, bronze_path: str) -> None:
    """Ingest a feed that arrives as single deliveries instead of pages.

    The table is partitioned by fetch date, so use a different Bronze folder from the daily loads.
    """
    lineage_cols = ("delivery_id", lit(1).alias("record_no"), "fetched_at")
    records = deliveries.select(
        *feed.fields, *lineage_cols, to_date("fetched_at").alias("data_date")
    )
    table = bronze_table(records.sparkSession, bronze_path, feed)
    table.write(table.last_commit(), _rebalance_by_day(records), replacing=None)
