"""Write plain Parquet directories for downstream tools. See `versions` for the lake's internal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthlake.storage import files
from hearthlake.storage.scratch import materialize


def replace_table(
    rows: DataFrame, folder: str, data_files: int | None = None
) -> DataFrame:
    """Overwrite `folder` with `rows` and return a DataFrame that reads the written files.

    If the table already exists, `rows` is materialized first, so a failed computation leaves the table intact.
    """
    if files.exists(rows.sparkSession, folder):
        rows = materialize(rows)
    return _overwrite_and_reload(
        rows.repartition(data_files) if data_files else rows, folder
    )


def replace_with_single_file(rows: DataFrame, folder: str) -> DataFrame:
    """Like `replace_table`, but write a single data file for tools that can open only one.

    A single task writes the file, so this suits extracts, not the lake's internal tables. The rows are
    computed in parallel and staged as zstd-compressed Parquet, which that task streams through. A shuffle
    would transfer several times as much data to it.
    """
    return _overwrite_and_reload(
        materialize(rows, compression="zstd").coalesce(1), folder
    )


def _overwrite_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
