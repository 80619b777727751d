"""Tables initialised from the bulk exports and updated incrementally from the feeds.

The latest version of a request depends only on the versions themselves: the latest update, then a
feed row over the export, then the latest fetch and delivery. Merges are therefore idempotent and
independent of batch boundaries and order. A batch rewrites only the affected buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from hearthlake.functions.codes import clean_borough
from hearthlake.functions.measures import start_of_day, resolution_days
from hearthlake.functions.parsing import export_time, feed_time
from hearthlake.sources.feeds import COMPLAINTS, INSPECTIONS, Feed
from hearthlake.storage.scratch import cached, materialize
from hearthlake.storage.versions import BucketedTable

# Maps the timestamp fields of both feeds to their column names after parsing.
_TIMESTAMP_COLUMNS = {
    "created_date": "created_at",
    "closed_date": "closed_at",
    "resolution_action_updated_date": "updated_at",
    "received_date": "received_at",
    "problem_status_date": "updated_at",
}
_VERSION_ORDER = ("updated_at", "fetched_at", "delivery_id")


def _select_versions(
    df: DataFrame, feed: Feed, parse_time: Callable[[str], Column] = feed_time
) -> DataFrame:
    fields = (
        (
            parse_time(name).alias(_TIMESTAMP_COLUMNS[name])
            if name in _TIMESTAMP_COLUMNS
            else name
        )
        for name in feed.fields
    )
    return df.select(*fields, "fetched_at", "delivery_id")


def _export_versions(export: DataFrame, feed: Feed) -> DataFrame:
    """Convert export rows to versions with null fetch metadata, so feed rows take precedence on ties."""
    with_metadata = export.selectExpr(
        "*", "timestamp(NULL) AS fetched_at", "bigint(NULL) AS delivery_id"
    )
    return _select_versions(with_metadata, feed, export_time)


def fetched_between(
    feed: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Return deliveries fetched from `start_date` to `end_date` inclusive; None means no lower bound."""
    filtered = feed.where(
        col("fetched_at") < start_of_day(end_date + timedelta(days=1))
    )
    return (
        filtered
        if start_date is None
        else filtered.where(col("fetched_at") >= start_of_day(start_date))
    )


def fetch_periods(max_periods: int, *feeds: DataFrame) -> list[tuple[date, date]]:
    """Split the feeds' fetch date range into at most `max_periods` inclusive (start, end) ranges."""
    fetch_dates = reduce(
        DataFrame.union,
        (feed.select(to_date("fetched_at").alias("day")) for feed in feeds),
    )
    min_date, max_date = fetch_dates.agg(F.min("day"), F.max("day")).first()
    if min_date is None:
        return []
    period_days = (max_date - min_date).days // max_periods + 1
    starts = (
        min_date + timedelta(days=offset)
        for offset in range(0, (max_date - min_date).days + 1, period_days)
    )
    return [
        (start, min(max_date, start + timedelta(days=period_days - 1)))
        for start in starts
    ]


class CurrentTable:
    """The latest version of each record from an export and its `feed`, stored in `folder`."""

    feed: Feed

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = BucketedTable(
            spark, folder, self.feed.key_field, self._winning_versions
        )

    def _winning_versions(self, versions: DataFrame) -> DataFrame:
        key = self.feed.key_field
        row_struct = struct(*versions.drop(key, "in_export").columns)
        latest = versions.groupBy(key).agg(
            max_by(row_struct, struct(*_VERSION_ORDER)).alias("winner"),
            F.max("in_export").alias("in_export"),
        )
        return latest.select(key, "winner.*", "in_export")

    def export_stamp(self) -> int | None:
        """Return the fingerprint of the last merged export, or None if there is none."""
        return self._table.last_commit().get("export_stamp")

    def buckets(self) -> int:
        """Return the number of buckets in the table, which is bucketed by record key."""
        return self._table.last_commit()["buckets"]

    def merge_export(self, export: DataFrame, fingerprint: int = 0) -> None:
        """Upsert a bulk export and record its `fingerprint`."""
        versions = _export_versions(export, self.feed)
        self._table.merge(
            versions.withColumn("in_export", lit(True)), export_stamp=fingerprint
        )

    def start_from(self, export: DataFrame) -> None:
        """Merge the export, unless one has been merged already."""
        if self.export_stamp() is None:
            self.merge_export(export)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert one feed batch atomically. A failure leaves the table unchanged."""
        self._table.merge(
            _select_versions(deliveries, self.feed).withColumn("in_export", lit(False))
        )

    def read(self) -> DataFrame:
        """Scan the table and add each record's `outcome` relative to the export: inserted, updated or kept."""
        outcome = (
            when(~col("in_export"), "inserted")
            .when(isnull("fetched_at"), "kept")
            .otherwise("updated")
        )
        return self._table.read().withColumn("outcome", outcome).drop("in_export")

    def as_export(self, keep_key: bool = False) -> DataFrame:
        """Return the table as a standardised export for the main job, with empty strings converted to null.

        With `keep_key` the key column is left unchanged, so a join on it can use the table's bucketing.
        """
        excluded = (
            {*_TIMESTAMP_COLUMNS, self.feed.key_field}
            if keep_key
            else _TIMESTAMP_COLUMNS
        )
        string_columns = (name for name in self.feed.fields if name not in excluded)
        return self._table.read().withColumns(
            {name: nullif(name, lit("")) for name in string_columns}
        )


class CurrentComplaints(CurrentTable):
    """The latest version of each request."""

    feed = COMPLAINTS

    def as_export(self, keep_key: bool = False) -> DataFrame:
        """Return the table as a standardised export, with timestamps already parsed in their source's format."""
        timestamps = {
            "created_date": col("created_at"),
            "closed_date": col("closed_at"),
        }
        string_columns = {
            name: column.cast("string") for name, column in timestamps.items()
        }
        parsed_columns = {
            f"{name}_stand": column for name, column in timestamps.items()
        }
        return super().as_export(keep_key).withColumns(string_columns | parsed_columns)


class CurrentInspections(CurrentTable):
    """The latest version of each inspection problem."""

    feed = INSPECTIONS


class BoroughProfile:
    """Incremental complaint metrics per borough, stored in `folder`, that always match a full rebuild.

    Each request's contribution is stored alongside the aggregates. A batch subtracts the old
    contributions of the affected requests and adds the new ones. Contributions, aggregates
    and the last applied date are committed atomically, so a restart can't double-count.
    """

    _SUMS = "borough string, requests bigint, validated bigint, resolved bigint, days bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._contributions = BucketedTable(
            spark, f"{folder}/requests", "unique_key", self._combined
        )

    def start_from(self, complaints: DataFrame, inspections: DataFrame) -> None:
        """Initialise the metrics from the exports, unless a commit already exists."""
        if not self._contributions.last_commit():
            updates = self._news(_export_versions(complaints, COMPLAINTS), inspections)
            with cached(self._combined(updates)) as contributions:
                self._commit(contributions, self._terms(contributions, 1), None)

    def applied_through(self) -> date | None:
        """Return the latest fetch date included in the metrics, or None before the first batch."""
        day = self._progress()["applied_through"]
        return day and date.fromisoformat(day)

    def advance(
        self, complaint_feed: DataFrame, inspection_feed: DataFrame, through: date
    ) -> None:
        """Apply the given deliveries fetched on or before `through` as a single batch.

        Replaying deliveries is safe. To avoid reprocessing, pass only those from `applied_through` onwards.
        """
        versions = _select_versions(
            fetched_between(complaint_feed, None, through), COMPLAINTS
        )
        updates = materialize(
            self._combined(
                self._news(versions, fetched_between(inspection_feed, None, through))
            )
        )
        through = max(through, self.applied_through() or through)
        existing = materialize(self._contributions.rows_for(updates))
        merged = self._combined(existing.unionByName(updates))
        self._commit(
            merged,
            self._sums().union(self._terms(merged, 1)).union(self._terms(existing, -1)),
            through,
        )

    def read(self) -> DataFrame:
        """Return the metrics as of the last committed batch."""
        return self._sums().select(
            "borough",
            col("requests").alias("total_complaints"),
            col("validated").alias("validated_complaints"),
            try_divide("validated", "requests").alias("validation_rate"),
            col("resolved").alias("resolved_complaints"),
            try_divide("days", "resolved").alias("avg_resolution_time"),
        )

    @staticmethod
    def _news(versions: DataFrame, problems: DataFrame) -> DataFrame:
        """Union request versions with validations. A problem may arrive before its request, leaving `request` null."""
        request = struct(
            *_VERSION_ORDER,
            clean_borough("borough").alias("borough"),
            resolution_days("created_at", "closed_at").alias("resolution_time"),
        )
        validations = problems.where(isnotnull("unique_key")).select(
            "unique_key", lit(True).alias("validated")
        )
        changes = versions.select(
            "unique_key", request.alias("request"), lit(False).alias("validated")
        )
        return changes.unionByName(validations, allowMissingColumns=True)

    @staticmethod
    def _combined(df: DataFrame) -> DataFrame:
        return df.groupBy("unique_key").agg(
            F.max("request").alias("request"), F.max("validated").alias("validated")
        )

    @staticmethod
    def _terms(contributions: DataFrame, sign: int) -> DataFrame:
        days = col("request.resolution_time")
        measures = {
            "requests": lit(1),
            "validated": col("validated"),
            "resolved": days.isNotNull(),
            "days": zeroifnull(days),
        }
        deltas = (
            (sign * measure.cast("bigint")).alias(name)
            for name, measure in measures.items()
        )
        return contributions.where(isnotnull("request")).select(
            "request.borough", *deltas
        )

    def _progress(self) -> dict[str, str | None]:
        commit = self._contributions.last_commit()
        if not commit:
            raise FileNotFoundError(f"No profile has been started in {self._folder}")
        return commit

    def _sums(self) -> DataFrame:
        return self._spark.read.schema(self._SUMS).parquet(
            f"{self._folder}/{self._progress()['figures']}"
        )

    def _commit(
        self, contributions: DataFrame, measures: DataFrame, through: date | None
    ) -> None:
        sums = measures.groupBy("borough").agg(
            *(F.sum(name).alias(name) for name in measures.columns[1:])
        )
        metrics_path = f"figures/{through or 'exports'}-{uuid.uuid4().hex[:8]}"
        sums.where(col("requests") > 0).write.parquet(f"{self._folder}/{metrics_path}")
        progress = {
            "figures": metrics_path,
            "applied_through": through and through.isoformat(),
        }
        self._contributions.merge(contributions, **progress)
