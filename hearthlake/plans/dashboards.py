"""Aggregates of Gold that are small enough for a dashboard tool to import."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from hearthlake.domain import EARLIEST_YEAR_BUILT, UNKNOWN
from hearthlake.functions.measures import resolution_days
from hearthlake.functions.parsing import zip_code
from hearthlake.session import run_concurrently
from hearthlake.storage.parquet import replace_table

AGE_BAND_YEARS = 25


def kpi_cube(gold: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of borough, category and land use; a null dimension means "all".

    A request has one borough and one category but may match lots with different land uses. Distinct
    requests are therefore counted at two grains, with and without land use, and are additive across
    the other two dimensions. A plain cube would expand every row eightfold before the shuffle.
    """
    request_keys = ["unique_key", "borough", "complaint_category"]
    per_request = gold.groupingSets(
        [request_keys, [*request_keys, "landuse_category"]],
        *request_keys,
        "landuse_category",
    ).agg(
        count("*").alias("row_count"),
        isnotnull("unique_key").cast("int").alias("requests"),
        F.sum("validation").alias("validated"),
        F.sum("resolution_time").alias("days"),
    )
    dimensions = ["borough", "complaint_category", "landuse_category"]
    sums = [
        F.sum(name).alias(name)
        for name in ("row_count", "requests", "validated", "days")
    ]
    grouping_sets = [
        [*keys, "landuse_category"]
        for keys in ([], ["borough"], ["complaint_category"], dimensions[:2])
    ]
    cube = (
        per_request.groupBy(*dimensions)
        .agg(*sums)
        .groupingSets(grouping_sets, *dimensions)
        .agg(*sums)
    )
    return cube.select(
        *dimensions,
        "row_count",
        "requests",
        try_divide("validated", "row_count").alias("validation_rate"),
        try_divide("days", "row_count").alias("mean_resolution_time"),
    )


def _aggregate_metrics(gold: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Compute only sums and counts, so a dashboard can filter and roll them up and still derive correct means."""
    # Gold sets the resolution time of open requests to 0, so recompute it from the dates.
    return (
        gold.withColumn("days", resolution_days("created_date", "closed_date"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("row_count"),
            F.sum("validation").alias("validated_rows"),
            count("days").alias("resolved_rows"),
            zeroifnull(F.sum("days")).alias("resolution_days_sum"),
        )
    )


def complaint_overview(gold: DataFrame) -> DataFrame:
    """Aggregate volume, validation and resolution time by borough, category and month for the officials' dashboard."""
    return _aggregate_metrics(
        gold,
        "borough",
        "complaint_category",
        trunc("created_date", "month").alias("month_start"),
    )


def building_conditions(gold: DataFrame) -> DataFrame:
    """Aggregate metrics by borough, ZIP code, land use and building age for the tenants' and planners' dashboard."""
    age = when(
        (col("yearbuilt") >= EARLIEST_YEAR_BUILT) & (col("building_age") >= 0),
        col("building_age"),
    )
    zip_column = coalesce(zip_code("incident_zip"), lit(UNKNOWN)).alias("zip")
    return _aggregate_metrics(
        gold,
        "borough",
        zip_column,
        "landuse_category",
        (age - age % AGE_BAND_YEARS).alias("age_from"),
    )


DASHBOARDS = {
    "complaint_overview": complaint_overview,
    "building_conditions": building_conditions,
}


def write_extracts(gold: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite each dashboard's extract in `<folder>/<dashboard>` and return the written tables."""
    writes = [
        partial(replace_table, build_extract(gold), f"{folder}/{name}")
        for name, build_extract in DASHBOARDS.items()
    ]
    return dict(zip(DASHBOARDS, run_concurrently(gold.sparkSession, writes)))
