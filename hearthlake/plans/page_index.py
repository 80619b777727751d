"""Index landed pages by data date, so a load parses only new pages and those containing the requested dates.

The index has one row per landed file. Each row is written atomically, so an interrupted update is safe to
retry. A file is reindexed when its size or modification time changes.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    map_from_arrays,
    struct,
    when,
)

from hearthlake.sources.feeds import list_page_sources, read_pages
from hearthlake.storage import files

_SCHEMA = "source string, held array<struct<data_date date, records bigint, page_ids array<bigint>>>, bad_pages bigint"


class PageIndex:
    """Index of the pages at `feed_location`, stored in `folder`.

    Only file names and counts per file and date are collected to the driver, which has to list those files anyway.
    """

    def __init__(self, spark: SparkSession, feed_location: str, folder: str) -> None:
        self._spark, self._folder = spark, folder
        # List before reading, so a file that arrives between the two calls is not indexed without its pages.
        self._landed = list_page_sources(spark, feed_location)
        self._pages = read_pages(spark, feed_location)

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(self._folder)

    def _in_files(self, sources: Collection[str]) -> DataFrame:
        return (
            self._pages
            if len(sources) == len(self._landed)
            else self._pages.where(col("source").isin([*sources]))
        )

    def entries(self, dates: Sequence[date] = ()) -> list[Row]:
        """Return `source`, `bad_pages` and daily `records` counts for `dates`, per indexed file that still exists."""
        if not files.exists(self._spark, self._folder):
            return []
        daily_stats = F.filter("held", lambda entry: entry["data_date"].isin([*dates]))
        record_counts = map_from_arrays(
            daily_stats["data_date"], daily_stats["records"]
        ).alias("records")
        by_source = {
            row.source: row
            for row in self._stored()
            .select("source", "bad_pages", record_counts)
            .collect()
        }
        return [by_source[source] for source in sorted(self._landed & by_source.keys())]

    def new_pages(self) -> DataFrame | None:
        """Return the pages from unindexed files, or None if every file is indexed."""
        new_sources = self._landed - {entry.source for entry in self.entries()}
        return self._in_files(new_sources) if new_sources else None

    def suspect_pages(self) -> DataFrame:
        """Return all pages from files that are unindexed or contain bad pages."""
        return self._in_files(
            self._landed
            - {entry.source for entry in self.entries() if not entry.bad_pages}
        )

    def add(self, new_pages: DataFrame, parse_results: DataFrame) -> None:
        """Index `new_pages` from `parse_results`: a (source, page_id, data_date, is_bad) row per record or bad page."""
        daily_stats = (
            parse_results.unionByName(
                new_pages.select("source"), allowMissingColumns=True
            )
            .groupBy("source", "data_date")
            .agg(
                count("*").alias("records"),
                collect_set("page_id").alias("page_ids"),
                count_if("is_bad").alias("bad_pages"),
            )
        )
        date_entry = when(
            isnotnull("data_date"), struct("data_date", "records", "page_ids")
        )
        index_rows = daily_stats.groupBy("source").agg(
            collect_list(date_entry).alias("held"),
            F.sum("bad_pages").alias("bad_pages"),
        )
        index_rows.write.mode("append").parquet(self._folder)

    def pages_holding(
        self, dates: Sequence[date], sources: Collection[str]
    ) -> DataFrame:
        """Return the pages in `sources` that contain a record for any of `dates`."""
        if not sources:
            return self._pages.limit(0)
        daily_stats = (
            self._stored()
            .select("source", inline("held"))
            .where(col("data_date").isin([*dates]))
        )
        page_keys = daily_stats.select("source", explode("page_ids").alias("page_id"))
        return self._in_files(sources).join(
            page_keys, ["source", "page_id"], "left_semi"
        )
