"""Append-only streaming jobs that ingest raw responses into Bronze and enrich problems with building data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlake.functions.measures import building_age
from hearthlake.functions.parsing import feed_time, lot_key
from hearthlake.operators.joins import skew_join
from hearthlake.plans import bronze
from hearthlake.plans.facts import lot_dimension
from hearthlake.sources import schemas
from hearthlake.storage.parquet import replace_table
from hearthlake.storage.scratch import cached, materialize
from hearthlake.streaming.job import StreamingJob, drop_redeliveries


class BronzeIngest(StreamingJob):
    """Ingest responses into a Bronze table, partitioning records by event date regardless of how late they arrive.

    Daily loads and compaction may run on the same table, and no page is stored twice. Records
    without a parseable date go to the null partition, and malformed pages go to `bad_pages`.
    """

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start the streaming query on a directory of logged responses."""
        return self._start(self._arrivals(landing_dir, schemas.FEED_PAGES))

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        bronze.append_pages(batch_df, self.folder, batch_no)

    def read(self) -> DataFrame:
        """Return the record count and source page count for each partition."""
        return bronze.slice_totals(self.spark, self.folder).drop("distinct_keys")


class LotEnrichment(StreamingJob):
    """Append each new status of an inspection problem, with its building's owner, land use, unit count and age."""

    attributes = ("owner_name", "landuse_category", "units", "building_age")
    _buildings: DataFrame

    def start(
        self, landing_dir: str, lots_df: DataFrame, as_of: date
    ) -> StreamingQuery:
        """Start the streaming query on the inspection feed, dropping duplicates regardless of how late they arrive.

        The `lots_df` export is cleaned once and used as a static dimension until the next start.
        """
        buildings_df = lot_dimension(lots_df, as_of).withColumn(
            "building_age", building_age("yearbuilt", as_of)
        )
        self._buildings = materialize(buildings_df.select("lot_key", *self.attributes))
        statuses_df = self._arrivals(landing_dir, schemas.INSPECTION_FEED).select(
            "problem_id",
            "problem_status",
            feed_time("problem_status_date").alias("status_at"),
            lot_key("bbl").alias("lot_key"),
        )
        return self._start(drop_redeliveries(statuses_df))

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        # Join per micro-batch, because a stream-static join could not mitigate skew on `lot_key`.
        with cached(batch_df):
            enriched_df = skew_join(batch_df, self._buildings, ["lot_key"]).select(
                *batch_df.columns, *self.attributes
            )
            replace_table(enriched_df, f"{self.folder}/problems/batch_no={batch_no}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/problems").drop("batch_no")
