"""Force small test datasets through the code paths used for large data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from hearthlake.geo import search
from hearthlake.operators import joins, spelling
from hearthlake.session import temporary_settings


@contextmanager
def plans_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing, set the hot-key threshold to 3 rows and shrink Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with pytest.MonkeyPatch.context() as patch, temporary_settings(spark, settings):
        patch.setattr(joins, "SMALL_TABLE_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 3)
        patch.setattr(joins, "PROBED_SHARE", 1.0)
        patch.setattr(joins, "MAX_HOT_KEYS", 5)
        patch.setattr(spelling, "DIRECT_CANDIDATES", 2)
        patch.setattr(search, "CROWDED_CELL_PLACES", 1)
        yield
