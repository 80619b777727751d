"""Load CSV export file drops into Bronze after validating each file's header.

<bronze>/exports/<dataset>/   records from accepted files, as strings
<bronze>/exports/rejected/    rejected files in full, with the rejection reason
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    col,
    concat,
    count,
    isnull,
    lit,
    nullif,
    size,
    try_element_at,
    when,
)

from hearthlake.functions.codes import constant_map
from hearthlake.session import run_concurrently
from hearthlake.sources.dropped_files import data_records, header_columns, read_records
from hearthlake.sources.schemas import EXPORT_COLUMNS, REQUIRED_COLUMNS
from hearthlake.storage import files


def validate_files(drops: DataFrame) -> DataFrame:
    """Validate each file's header, adding `missing_columns`, an `accepted` flag and any rejection `reason`."""
    required = try_element_at(
        constant_map(REQUIRED_COLUMNS, "array<string>"), col("dataset")
    )
    missing = array_join(array_sort(array_except(required, header_columns())), ",")
    reason = when(
        col("dataset").isin(*REQUIRED_COLUMNS),
        concat(lit("missing columns: "), "missing_columns"),
    )
    return (
        drops.withColumn("missing_columns", nullif(missing, lit("")))
        .withColumn("reason", reason.otherwise("unknown dataset"))
        .withColumn("accepted", isnull("reason"))
    )


def _stored_file_ids(drops: DataFrame, *folders: str) -> DataFrame:
    return drops.sparkSession.read.schema("file_id bigint").parquet(*folders)


def _append_new_files(
    drops: DataFrame, folder: str, as_rows: Callable[[DataFrame], DataFrame]
) -> None:
    """Append the files that have not yet been loaded into `folder`.

    All rows of a file are written by one task, so they are committed atomically: an interrupted
    run never leaves a partially loaded file.
    """
    if files.exists(drops.sparkSession, folder):
        drops = drops.join(
            _stored_file_ids(drops, folder).distinct(), "file_id", "left_anti"
        )
    as_rows(drops).write.mode("append").option("maxRecordsPerFile", 0).parquet(folder)


def load_drops(drops: DataFrame, bronze_path: str) -> DataFrame:
    """Load new accepted files into Bronze, quarantine rejected ones, and return a per-file report."""
    validated = validate_files(drops)
    folders = {
        dataset: f"{bronze_path}/exports/{dataset}" for dataset in EXPORT_COLUMNS
    }
    loads = [
        partial(
            _append_new_files,
            validated.where((col("dataset") == dataset) & col("accepted")),
            folder,
            partial(read_records, columns=EXPORT_COLUMNS[dataset]),
        )
        for dataset, folder in folders.items()
    ]
    rejected = validated.where(~col("accepted"))
    loads.append(
        partial(
            _append_new_files,
            rejected,
            f"{bronze_path}/exports/rejected",
            lambda df: df.drop("accepted"),
        )
    )
    run_concurrently(drops.sparkSession, loads)

    loaded_counts = (
        _stored_file_ids(drops, *folders.values())
        .groupBy("file_id")
        .agg(count("*").alias("loaded_records"))
    )
    record_count = size(data_records()).cast("bigint").alias("records")
    report = validated.select(
        "file_id", "dataset", "accepted", "missing_columns", record_count
    )
    return report.join(loaded_counts, "file_id", "left").fillna({"loaded_records": 0})
