"""Read the four bulk exports from Parquet or from CSV with a header row."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from hearthlake.session import use_utc
from hearthlake.sources.csv_records import read_csv_records, split_fields
from hearthlake.storage import files

# Default options for Spark's built-in CSV reader, used when the caller specifies a custom dialect.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}
# Number of lines read to determine the column names. The job validates the names against each file's full header.
_HEADER_LINES = 100


class ExportPaths(NamedTuple):
    """Paths to the exports. Each is a file, or a directory of files with the same header."""

    complaints: str
    inspections: str
    lots: str
    affordable: str


class Exports(NamedTuple):
    """The four exports as DataFrames."""

    complaints: DataFrame
    inspections: DataFrame
    lots: DataFrame
    affordable: DataFrame


def _first_data_file(spark: SparkSession, path: str) -> str | None:
    return next((file for file, size in files.data_files(spark, path) if size), None)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    lines = spark.read.text(_first_data_file(spark, path) or path, lineSep="\n").take(
        _HEADER_LINES
    )
    return next(filter(None, csv.reader(line.value + "\n" for line in lines)), [])


def _column_names(header: list[str]) -> list[str]:
    """Return the header's column names, suffixing blank or duplicate names with their position."""
    names: list[str] = []
    for position, name in enumerate(header, start=1):
        is_available = name and name.lower() not in map(str.lower, names)
        names.append(name if is_available else f"{name}__{position}")
    return names


def read_csv(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV with a header row as string columns. A header mismatch fails instead of misaligning columns.

    Files are split across tasks and yield the same rows at any split size; see `csv_records`. Empty fields
    and missing trailing fields are null. `options` specify a custom dialect and are passed to Spark's
    built-in reader, which splits files only if the options include `multiLine=false`.
    """
    if options:
        return use_utc(spark).read.options(**{**CSV_OPTIONS, **options}).csv(path)
    header = _read_header(use_utc(spark), path)
    fields = split_fields(col("record"))
    mismatch_error = raise_error(
        concat(lit("This file's header differs from the first file's: "), "file")
    )
    is_data = (
        when(col("record_no") > 0, True)
        .when(fields == lit(header), False)
        .otherwise(mismatch_error)
    )
    records = (
        read_csv_records(spark, path).where(is_data).select(fields.alias("fields"))
    )
    column_exprs = (
        f"nullif(get(fields, {position}), '')" for position in range(len(header))
    )
    return records.selectExpr(*column_exprs).toDF(*_column_names(header))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet using its stored schema."""
    return use_utc(spark).read.parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check whether the first data file under a path, at any partition depth, starts with the Parquet magic bytes."""
    first_file = _first_data_file(spark, path)
    if first_file is None:
        return False
    file_system, hadoop_path = files.resolve_hadoop_path(spark, first_file)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(4)) == b"PAR1"


def read_export(
    spark: SparkSession, path: str, csv_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read an export as Parquet if that format is detected, otherwise as CSV."""
    return (
        read_parquet(spark, path)
        if is_parquet(spark, path)
        else read_csv(spark, path, csv_options)
    )
