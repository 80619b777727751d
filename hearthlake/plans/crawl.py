"""A persistent, file-based catalog that records each lake table's schema and paths without a metastore."""

from __future__ import annotations

import posixpath
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from hearthlake.plans.bronze import bronze_table
from hearthlake.plans.lake import Lake
from hearthlake.session import run_concurrently, use_utc
from hearthlake.sources.feeds import FEEDS
from hearthlake.storage import files
from hearthlake.storage.catalog import TABLE_PREFIX
from hearthlake.storage.versions import CommitLogTable


def crawl_lake(spark: SparkSession, lake_path: str, catalog_path: str) -> list[str]:
    """Catalog every table currently in the lake, with its inferred schema and date partitions. No data is copied."""
    lake = Lake(spark, files.qualify_path(spark, lake_path))
    snapshot_tables = {
        TABLE_PREFIX + posixpath.basename(lake.silver_folder): lake.silver_table,
        "gold": lake.gold_table,
        "master": lake.master_table,
        "complaint_facts": lake.fact_table,
        "lot_dimension": lake.lot_table,
        "status_history": lake.history_table,
    }
    locations = {
        name: (table.data_folder(),) * 2
        for name, table in snapshot_tables.items()
        if table.last_commit()
    }
    for feed in FEEDS:
        table = bronze_table(spark, lake.bronze_folder, feed)
        if data_paths := table.folders(table.last_commit()):
            locations[f"bronze_{feed.name}"] = (table.folder, *data_paths)

    def describe_table(base_path: str, *data_paths: str) -> dict:
        schema = (
            spark.read.option("basePath", base_path)
            .parquet(*data_paths)
            .drop("load")
            .schema
        )
        return {"base": base_path, "folders": data_paths, "schema": schema.jsonValue()}

    tables = dict(
        zip(
            locations,
            run_concurrently(
                spark, [partial(describe_table, *paths) for paths in locations.values()]
            ),
        )
    )
    catalog = CommitLogTable(spark, catalog_path)
    catalog.commit(catalog.last_commit(), tables=tables)
    return list(tables)


def open_catalog(spark: SparkSession, catalog_path: str) -> list[str]:
    """Register the tables from the latest crawl as temporary views and return their names."""
    tables = CommitLogTable(spark, catalog_path).required_commit()["tables"]
    for name, table in tables.items():
        schema = StructType.fromJson(table["schema"])
        df = (
            use_utc(spark)
            .read.schema(schema)
            .option("basePath", table["base"])
            .parquet(*table["folders"])
        )
        df.select(*schema.names).createOrReplaceTempView(name)
    return list(tables)


def catalog_totals(spark: SparkSession, catalog_path: str) -> DataFrame:
    """Count rows and distinct requests per table and Bronze date partition, using the catalog's views."""

    def select_keys(name: str) -> DataFrame:
        df = spark.table(name)
        return df.select(
            lit(name).alias("table_name"),
            *({"data_date", "unique_key"} & set(df.columns)),
        )

    empty_df = spark.range(0).selectExpr(
        "'' AS table_name", "date(NULL) AS data_date", "'' AS unique_key"
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    keys = reduce(
        union_by_name, map(select_keys, open_catalog(spark, catalog_path)), empty_df
    )
    return keys.groupBy("table_name", "data_date").agg(
        count("*").alias("row_count"),
        count_distinct("unique_key").alias("distinct_keys"),
    )
