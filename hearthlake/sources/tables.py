"""Read source tables from a data directory that stores each one as `<name>.parquet`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake.operators.columns import rename_all, require_columns
from hearthlake.session import use_utc
from hearthlake.sources import schemas
from hearthlake.sources.exports import ExportPaths, Exports
from hearthlake.storage import files

TABLE_SCHEMAS = {
    **{
        name: schemas.text_schema(columns)
        for name, columns in schemas.EXPORT_COLUMNS.items()
    },
    "footprints": schemas.FOOTPRINTS,
    "complaint_feed": schemas.COMPLAINT_FEED,
    "inspection_feed": schemas.INSPECTION_FEED,
    "feed_pages": schemas.FEED_PAGES,
    "export_files": schemas.EXPORT_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read_footer_columns(spark: SparkSession, path: str) -> set[str]:
    """Read the column names from one file's Parquet footer. Unlike schema inference, this triggers no Spark job."""
    first_file, _ = next(files.data_files(spark, path), (None, 0))
    if first_file is None:
        return set()
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(),
        files.resolve_hadoop_path(spark, first_file)[1],
    )
    return set(
        re.findall(
            r"\[(\w+)\]", footer.getFileMetaData().getSchema().getColumns().toString()
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raise `MissingColumnsError` if a column is missing."""
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    if not _read_footer_columns(spark, path).issuperset(schema.names):
        require_columns(
            rename_all(spark.read.parquet(path), str.lower), schema.names, name
        )
    return use_utc(spark).read.schema(schema).parquet(path)


def check_tables(spark: SparkSession, data_dir: str) -> None:
    """Fail fast with `MissingColumnsError` if any table in `data_dir` lacks a declared column."""
    for name in TABLE_SCHEMAS:
        if files.exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def export_tables(spark: SparkSession, data_dir: str) -> Exports:
    """Read the four bulk export tables."""
    return Exports(*read_tables(spark, data_dir, *Exports._fields))


def export_paths(data_dir: str) -> ExportPaths:
    """Return the paths of the four bulk export tables."""
    return ExportPaths(*(table_path(data_dir, name) for name in ExportPaths._fields))
