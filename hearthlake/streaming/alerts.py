"""Streaming alerts for tenants and inspectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    unix_micros,
    upper,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hearthlake.functions.codes import is_emergency
from hearthlake.functions.measures import hours, instant
from hearthlake.functions.parsing import feed_time
from hearthlake.plans.facts import clean_complaints
from hearthlake.sources import schemas
from hearthlake.storage.keyed_table import Commit
from hearthlake.storage.scratch import cached
from hearthlake.streaming.job import StreamingUpsertJob, drop_redeliveries


class BuildingAlerts(StreamingUpsertJob):
    """Emit one alert per address, category and 24-hour window with at least `min_requests` distinct requests.

    The window slides every six hours, so that a burst spanning midnight is still detected.
    """

    keys = ("zip", "address", "complaint_category", "window_start")
    min_requests = 3

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start the streaming query on the complaint feed."""
        complaints_df = clean_complaints(
            self._arrivals(landing_dir, schemas.COMPLAINT_FEED), feed_time
        )
        # Versions of a request may differ in creation time, so deduplicate within each window.
        counts_df = (
            complaints_df.dropna(subset=["zip", "address", "created_at"])
            .withColumn(
                "window_start", window("created_at", "24 hours", "6 hours")["start"]
            )
            .select(*self.keys, "unique_key")
            .transform(drop_redeliveries)
            .groupBy(*self.keys)
            .agg(count("*").alias("requests"))
        )
        return self._start(counts_df.where(col("requests") >= self.min_requests))


class OverdueAlerts(StreamingUpsertJob):
    """Alert on emergencies that were not closed within `allowed_hours`.

    Deadlines are checked against the maximum fetch time seen, so any new record can make any emergency
    overdue. The table holds all emergencies, partitioned by `alert`: "averted" (closed on time), "standing"
    (overdue) or "pending". Only pending rows can become overdue, so a batch reads only that partition.
    The maximum fetch time is stored in the commit metadata as `clock`.
    """

    keys = ("problem_id",)
    sliced_by = ("alert",)
    allowed_hours = 72

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start the streaming query on the inspection feed."""
        closed_at = when(
            upper("problem_status") == "CLOSE", feed_time("problem_status_date")
        )
        problems_df = (
            self._arrivals(landing_dir, schemas.INSPECTION_FEED)
            .groupBy("problem_id")
            .agg(
                F.min(feed_time("received_date")).alias("received_at"),
                F.min(closed_at).alias("closed_at"),
                bool_or(is_emergency("problem_type")).alias("emergency"),
                F.max("fetched_at").alias("fetched_at"),
            )
        )
        return self._start(problems_df)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            super().write_batch(batch_df, batch_no)

    def _merge(self, batch_df: DataFrame, batch_no: int, last: Commit | None) -> None:
        previous_max_fetched_at = instant(last and last.progress["clock"])
        as_of_micros = batch_df.agg(
            unix_micros(greatest(F.max("fetched_at"), previous_max_fetched_at))
        ).first()[0]
        due_at = col("due_at")
        closed_at = col("closed_at")
        is_due = due_at <= instant(as_of_micros)
        alert_status = (
            when(closed_at <= due_at, "averted")
            .when(is_due, "standing")
            .otherwise("pending")
        )

        updates_df = batch_df.where(col("emergency") & isnotnull("received_at")).select(
            "problem_id",
            "received_at",
            (col("received_at") + hours(self.allowed_hours)).alias("due_at"),
            closed_at,
        )
        if last:
            newly_overdue_df = (
                self.table.read()
                .where((col("alert") == "pending") & is_due)
                .drop("alert")
            )
            updates_df = newly_overdue_df.join(
                updates_df, "problem_id", "left_anti"
            ).union(updates_df)
        self.table.upsert(
            updates_df.withColumn("alert", alert_status),
            batch_no,
            {"clock": as_of_micros},
        )

    def read(self) -> DataFrame:
        """Return the active alerts, excluding any retracted by a late-arriving record of an on-time closure."""
        return self.table.read().where(col("alert") == "standing").drop("alert")
