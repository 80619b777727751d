"""Base classes for streaming jobs: landing directory ingestion, checkpointing and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthlake.session import temporary_settings, use_utc
from hearthlake.storage.keyed_table import Commit, KeyedTable

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's changelog instead of uploading RocksDB data files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def drop_redeliveries(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns.

    Unlike a batch `distinct`, a streaming `dropDuplicates` shuffles every duplicate of a row to the same
    task. To limit skew, each Arrow batch is deduplicated map-side before the shuffle.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


@dataclass(frozen=True)
class Pace:
    """Micro-batch settings for ingesting a job's landing directories.

    files_per_batch: maximum number of files read from each directory per micro-batch.
    interval: trigger interval, such as "5 minutes"; None processes all available files and stops.
    state_partitions: number of state store partitions; defaults to the session's shuffle partitions.
        Cannot be changed after the first run.
    max_changes: number of change batches a table accumulates before compacting them into its base.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    max_changes: int = KeyedTable.max_changes


class StreamingJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, config: Pace | None = None
    ) -> None:
        self.spark = use_utc(spark)
        self.folder = folder
        self.pace = config or Pace()

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because the batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all micro-batches committed so far."""

    def _arrivals(self, landing_dir: str, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.pace.files_per_batch
        )
        return reader.parquet(landing_dir)

    def _start(self, updates_df: DataFrame) -> StreamingQuery:
        """Start the query, or resume from its checkpoint, passing new and updated rows to `write_batch`."""
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = (
            updates_df.writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        settings = dict(_STATE_STORE_CONFIG)
        if self.pace.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.pace.state_partitions)
        # A query keeps the settings that it was started with.
        with temporary_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/_progress"
            ).start()


class StreamingUpsertJob(StreamingJob):
    """A streaming job that upserts each micro-batch into a table whose primary key is `keys`."""

    keys: tuple[str, ...]
    sliced_by: tuple[str, ...] = ()

    @property
    def table(self) -> KeyedTable:
        """The target table."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/table",
            self.keys,
            self.sliced_by,
            self.pace.max_changes,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_commit = self.table.last_commit()
        if last_commit and batch_id <= last_commit.batch_no:
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._merge(batch_df, batch_id, last_commit)

    def _merge(
        self, batch_df: DataFrame, batch_id: int, last_commit: Commit | None
    ) -> None:
        """Upsert a new micro-batch on top of `last_commit`."""
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
