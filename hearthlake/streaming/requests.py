"""Streaming jobs that maintain the request tables. Each micro-batch upserts only the rows it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hearthlake.functions.measures import hours, instant
from hearthlake.functions.parsing import feed_time, lot_key
from hearthlake.operators.joins import skew_join
from hearthlake.plans.facts import clean_complaints
from hearthlake.sources import schemas
from hearthlake.sources.feeds import COMPLAINTS
from hearthlake.storage.keyed_table import Commit
from hearthlake.storage.scratch import cached
from hearthlake.storage.versions import PartitionedTable
from hearthlake.streaming.job import StreamingUpsertJob, drop_redeliveries


class CurrentStatus(StreamingUpsertJob):
    """Track the latest status of each request. A late-arriving stale version never overwrites a newer one."""

    keys = ("unique_key",)

    def start(self, complaint_landing_dir: str) -> StreamingQuery:
        """Start streaming from the complaint feed."""
        # Structs compare field by field, nulls first, and the first three fields uniquely identify a version.
        version = struct(
            feed_time(COMPLAINTS.version_field).alias("updated_at"),
            "fetched_at",
            "delivery_id",
            "status",
            feed_time("closed_date").alias("closed_at"),
        )
        by_request = self._arrivals(
            complaint_landing_dir, schemas.COMPLAINT_FEED
        ).groupBy("unique_key")
        latest_df = by_request.agg(
            F.max(version).alias("newest"), count("*").alias("deliveries")
        )
        output_cols = (
            f"newest.{name}"
            for name in ("delivery_id", "status", "updated_at", "closed_at")
        )
        return self._start(latest_df.select("unique_key", *output_cols, "deliveries"))


class DailyCounts(StreamingUpsertJob):
    """Count distinct requests, and those too late for the daily load, by creation date, borough and category."""

    keys = ("created_day", "borough", "complaint_category")

    def start(self, complaint_landing_dir: str) -> StreamingQuery:
        """Start streaming from the complaint feed."""
        deliveries_df = clean_complaints(
            self._arrivals(complaint_landing_dir, schemas.COMPLAINT_FEED), feed_time
        )
        # A request stops being late if an earlier delivery arrives out of order, but a stream can't retract
        # a count. Derive the late count from two monotonic counts instead: all requests and on-time requests.
        is_on_time = datediff("fetched_at", "created_at") <= COMPLAINTS.lag_days
        count_tags = when(is_on_time, lit(["at_all", "in_time"])).otherwise(
            lit(["at_all"])
        )
        total_count, on_time_count = (
            count_if(col("seen") == tag) for tag in ("at_all", "in_time")
        )
        counts_df = (
            deliveries_df.where(isnotnull("created_at"))
            .withColumn("created_day", to_date("created_at"))
            .select(*self.keys, "unique_key", explode(count_tags).alias("seen"))
            .transform(drop_redeliveries)
            .groupBy(*self.keys)
            .agg(
                total_count.alias("requests"),
                (total_count - on_time_count).alias("late_requests"),
            )
        )
        return self._start(counts_df)


class Validation(StreamingUpsertJob):
    """Match each request to the inspection problems fetched within `match_hours` of its first delivery.

    A late delivery can move a request's `first_seen`, and therefore its match window, earlier, so
    problems can't be evicted as they would be in a stream-stream join. They are appended to a separate
    table, from which each micro-batch reads only the weekly partitions around its own fetch times.
    """

    keys = ("unique_key",)
    match_hours = 168

    def start(
        self, complaint_landing_dir: str, inspection_landing_dir: str
    ) -> StreamingQuery:
        """Start streaming from the complaint and inspection feeds."""
        complaints_df = self._arrivals(
            complaint_landing_dir, schemas.COMPLAINT_FEED
        ).select("unique_key", "fetched_at")
        inspections_df = self._arrivals(
            inspection_landing_dir, schemas.INSPECTION_FEED
        ).dropna(subset=["unique_key", "problem_id"])
        problems_df = inspections_df.select(
            "unique_key", "fetched_at", "problem_id", lot_key("bbl").alias("lot_key")
        )
        return self._start(
            complaints_df.unionByName(problems_df, allowMissingColumns=True)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super().write_batch(batch_df, batch_id)

    def _merge(
        self, batch_df: DataFrame, batch_id: int, last_commit: Commit | None
    ) -> None:
        margin = hours(self.match_hours)
        fetched_at = col("fetched_at")
        first_seen = col("first_seen")
        time_bounds = batch_df.agg(
            unix_micros(F.min(fetched_at)), unix_micros(F.max(fetched_at))
        ).first()
        start, end = map(instant, time_bounds)

        # Only requests first seen within `match_hours` of this batch's time range can gain or lose a match.
        affected_df = self._first_sightings(batch_df, last_commit).where(
            first_seen.between(start - margin, end + margin)
        )
        problems_df = self._problems_around(batch_df, batch_id)
        with cached(affected_df):
            self.table.upsert(self._validated(affected_df, problems_df), batch_id)

    def _problems_around(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's problems, partitioned by fetch week, and read only the partitions the batch needs."""
        week = floor(unix_seconds("fetched_at") / (3600 * self.match_hours))
        table = PartitionedTable(self.spark, f"{self.folder}/problems", "week")
        commit = table.last_commit()
        if batch_id > commit.get("batch_no", -1):
            table.write(
                commit,
                batch_df.where(isnotnull("problem_id")).withColumn("week", week),
                (),
                batch_no=batch_id,
            )
        weeks = (
            batch_df.select(explode(sequence(week - 2, week + 2))).distinct().collect()
        )
        return table.read(batch_df.schema, {str(week_index) for (week_index,) in weeks})

    def _validated(self, requests_df: DataFrame, problems_df: DataFrame) -> DataFrame:
        margin = hours(self.match_hours)
        first_seen = col("first_seen")
        joined_df = skew_join(problems_df, requests_df, ["unique_key"], "inner")
        matched_df = joined_df.where(
            col("fetched_at").between(first_seen - margin, first_seen + margin)
        )
        return (
            requests_df.unionByName(matched_df, allowMissingColumns=True)
            .groupBy("unique_key", "first_seen")
            .agg(
                count_distinct("problem_id").alias("problems"),
                (count("problem_id") > 0).cast("int").alias("validation"),
                F.min("lot_key").alias("lot_key"),
            )
        )

    def _first_sightings(
        self, batch_df: DataFrame, last_commit: Commit | None
    ) -> DataFrame:
        """Return `first_seen` for each known request referenced by either feed in the batch."""
        requests_df = batch_df.where(isnull("problem_id")).select(
            "unique_key", col("fetched_at").alias("first_seen")
        )
        if last_commit:
            existing_df = self.table.rows_for(batch_df.select("unique_key").distinct())
            requests_df = requests_df.union(existing_df.select(*requests_df.columns))
        return requests_df.groupBy("unique_key").agg(
            F.min("first_seen").alias("first_seen")
        )
