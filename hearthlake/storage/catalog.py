"""Register external tables in the Spark catalog and save the results of SQL queries on them."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, lit, lower, posexplode

from hearthlake.storage import files
from hearthlake.storage.parquet import replace_table
from hearthlake.storage.versions import VersionedTable

TABLE_PREFIX = "transformed_"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(
    spark: SparkSession,
    folder: str,
    database: str,
    prefix: str = TABLE_PREFIX,
    database_folder: str | None = None,
) -> str:
    """Register a Parquet directory or versioned table as `<database>.<prefix><folder name>` and return that name.

    The schema and any partitions are discovered from the files on every call, so republishing picks
    up an overwritten table. The table is external, so the catalog never manages its files.
    """
    # The catalog would resolve a relative path against the database location.
    folder = files.qualify_path(spark, folder)
    table = f"{_quote_identifier(database)}.{_quote_identifier(prefix + posixpath.basename(folder))}"
    versioned_table = VersionedTable(spark, folder)
    folder = versioned_table.data_folder() if versioned_table.last_commit() else folder
    create_db_sql = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if database_folder:
        spark.sql(
            f"{create_db_sql} LOCATION :folder",
            {"folder": files.qualify_path(spark, database_folder)},
        )
    else:
        spark.sql(create_db_sql)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and owns its data; it will not be replaced"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="parquet")
    if files.last_glob_match(spark, f"{folder}/*=*"):
        spark.catalog.recoverPartitions(table)
    return table


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Profile a catalog table in a single scan, returning one row per column with its type and non-null count."""
    df = spark.table(table)
    non_null_counts = expr(
        "array("
        + ", ".join(f"count({_quote_identifier(name)})" for name in df.columns)
        + ")"
    )
    counts_df = df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
    column_names, data_types = zip(*df.dtypes)
    return counts_df.select(
        "row_count", posexplode("filled").alias("position", "non_null_rows")
    ).select(
        lit(spark.catalog.getTable(table).name).alias("table_name"),
        (col("position") + 1).alias("column_no"),
        lower(get(lit(list(column_names)), "position")).alias("column_name"),
        get(lit(list(data_types)), "position").alias("data_type"),
        "row_count",
        "non_null_rows",
    )


def save_query(
    spark: SparkSession,
    query: str,
    result_folder: str,
    keep_clear_of: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL query, save the result and return a DataFrame that reads the saved files.

    `keep_clear_of` lists directories that get overwritten, such as the Gold layer's. An overlapping
    `result_folder` is rejected: the next refresh would delete the result, or the result would overwrite the table.
    """
    files.require_disjoint_paths(spark, result_folder, keep_clear_of)
    return replace_table(spark.sql(query), result_folder)
