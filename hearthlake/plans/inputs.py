"""Standardise the bulk exports to the main job's input schema, failing fast if they don't conform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlake.functions.names import (
    lower_case,
    sanitize,
    sanitize_slashes,
    snake_case,
)
from hearthlake.operators.columns import rename_all, select_as_strings
from hearthlake.session import run_concurrently
from hearthlake.sources.exports import ExportPaths, Exports, is_parquet, read_export
from hearthlake.sources.schemas import REQUIRED_COLUMNS
from hearthlake.storage.scratch import materialize

# Header normalisation rules for each publisher. Affordable housing uses the default.
HEADER_RULES = {
    "complaints": lambda name: lower_case(sanitize(name)),
    "inspections": lambda name: lower_case(sanitize_slashes(name)),
    "lots": snake_case,
}

# Lot columns that also appear in complaints or inspections, and the suffix that disambiguates them.
SHARED_LOT_COLUMNS = (
    "bbl",
    "latitude",
    "longitude",
    "community_board",
    "borough",
    "landmark",
)
LOT_SUFFIX = "_pluto"


def standardize(
    export: DataFrame, dataset: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Normalise column names and select the required columns as strings, converting empty strings to null.

    Raises `MissingColumnsError` listing every missing column. Other columns, such as a complaint's
    own `bbl`, are dropped here to avoid name collisions in downstream joins.
    """
    renamed = rename_all(export, HEADER_RULES.get(dataset, snake_case))
    return select_as_strings(renamed, required or REQUIRED_COLUMNS[dataset], dataset)


def standardize_exports(exports: Exports) -> Exports:
    """Apply `standardize` to all four exports."""
    return Exports(*map(standardize, exports, Exports._fields))


def load_inputs(
    spark: SparkSession,
    paths: Mapping[str, str],
    csv_options: Mapping[str, str] | None = None,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> list[DataFrame]:
    """Read and standardise the CSV or Parquet exports at `paths`, which is keyed by dataset.

    All headers are validated before any row is read. CSV is then parsed once and staged as Parquet,
    because the job scans its inputs multiple times and usually needs only a few columns.
    """

    def read_standardized(dataset: str) -> DataFrame:
        return standardize(
            read_export(spark, paths[dataset], csv_options), dataset, required[dataset]
        )

    def stage_as_parquet(df: DataFrame, path: str) -> DataFrame:
        return df if is_parquet(spark, path) else materialize(df)

    inputs = run_concurrently(
        spark, [partial(read_standardized, dataset) for dataset in paths]
    )
    return run_concurrently(
        spark,
        [
            partial(stage_as_parquet, df, path)
            for df, path in zip(inputs, paths.values())
        ],
    )


def load_exports(
    spark: SparkSession,
    paths: ExportPaths,
    csv_options: Mapping[str, str] | None = None,
) -> Exports:
    """Load all four exports with `load_inputs`."""
    return Exports(*load_inputs(spark, paths._asdict(), csv_options))
