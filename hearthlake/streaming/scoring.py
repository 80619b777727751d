"""Streaming inference on the complaint feed using a saved model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from hearthlake.functions.parsing import feed_time
from hearthlake.models.intake import FEED_INPUTS, load_days_model
from hearthlake.plans.facts import clean_complaints
from hearthlake.sources import schemas
from hearthlake.sources.feeds import COMPLAINTS
from hearthlake.storage.keyed_table import Commit
from hearthlake.storage.scratch import materialize
from hearthlake.streaming.job import StreamingUpsertJob


class IntakeScoring(StreamingUpsertJob):
    """Predict days to close from each new request's first delivery, and record the outcome from its latest one."""

    keys = ("unique_key",)
    _predict: Callable[[DataFrame], DataFrame]
    _known: DataFrame

    def start(
        self, complaint_landing_dir: str, model_dir: str, export_df: DataFrame
    ) -> StreamingQuery:
        """Score the feed with a model from `train_and_save_days_model`, skipping requests already in `export_df`."""
        self._predict, self._known = load_days_model(
            self.spark, model_dir
        ), export_df.select("unique_key")
        deliveries_df = clean_complaints(
            self._arrivals(complaint_landing_dir, schemas.COMPLAINT_FEED), feed_time
        )
        order_cols = ("fetched_at", "delivery_id")
        version = struct(
            feed_time(COMPLAINTS.version_field).alias("updated_at"),
            *order_cols,
            "resolution_time",
        )
        requests_df = deliveries_df.groupBy("unique_key").agg(
            F.min(struct(*order_cols, *FEED_INPUTS)).alias("first"),
            F.max(version).alias("newest"),
        )
        return self._start(
            requests_df.select("unique_key", "first.*", "newest.resolution_time")
        )

    def _merge(
        self, batch_df: DataFrame, batch_id: int, last_commit: Commit | None
    ) -> None:
        batch_df = materialize(batch_df)
        # Semi-join the export's keys to the batch first, so that a small batch doesn't shuffle all of them.
        new_df = batch_df.join(
            self._known.join(batch_df, "unique_key", "left_semi").distinct(),
            "unique_key",
            "left_anti",
        )
        scored_df = self._predict(new_df).select(
            "unique_key", "delivery_id", "predicted_days", "resolution_time"
        )
        self.table.upsert(scored_df, batch_id)
