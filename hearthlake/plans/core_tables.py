"""Materialize the master, fact, lot and history tables so that reports do not have to re-read the exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from hearthlake.operators.joins import hot_keys, skew_join
from hearthlake.plans.facts import complaint_facts, lot_dimension
from hearthlake.plans.history import status_history
from hearthlake.plans.inputs import standardize
from hearthlake.plans.lake import Lake
from hearthlake.plans.master import build_master
from hearthlake.session import run_concurrently


def store_core_tables(
    complaints: DataFrame,
    inspections: DataFrame,
    lots: DataFrame,
    complaint_feed: DataFrame,
    lake_path: str,
    as_of: date,
) -> Lake:
    """Overwrite the lake's four core tables. Fact and lot queries can then use the lake as their data folder."""
    lake = Lake(complaints.sparkSession, lake_path)
    standardized = list(
        map(
            standardize,
            (complaints, inspections, lots),
            ("complaints", "inspections", "lots"),
        )
    )
    run_concurrently(
        lake.spark,
        [
            lambda: lake.master_table.replace(build_master(*standardized)),
            lambda: lake.fact_table.replace(complaint_facts(complaints, inspections)),
            lambda: lake.lot_table.replace(lot_dimension(lots, as_of)),
            lambda: lake.history_table.replace(status_history(complaint_feed)),
        ],
    )
    return lake


def core_totals(lake: Lake) -> DataFrame:
    """Aggregate the four core tables by borough and land use, counting each request exactly once."""
    facts = lake.fact_table.read()
    facts_with_counts = facts
    for name, table in (
        ("master_rows", lake.master_table),
        ("status_periods", lake.history_table),
    ):
        counts = (
            table.read()
            .where(col("unique_key") != "")
            .groupBy("unique_key")
            .agg(count("*").alias(name))
        )
        facts_with_counts = facts_with_counts.join(counts, "unique_key", "left")
    lots = lake.lot_table.read().select(
        "lot_key", col("lot_key").alias("known_lot"), "landuse_category"
    )
    return (
        skew_join(
            facts_with_counts, lots, ["lot_key"], hot=hot_keys(facts, ["lot_key"])
        )
        .groupBy("borough", "landuse_category")
        .agg(
            count("*").alias("requests"),
            F.sum("validation").alias("validated_requests"),
            F.sum("resolution_time").alias("resolution_days_sum"),
            count_distinct("known_lot").alias("lot_count"),
            *(
                F.sum(zeroifnull(name)).alias(name)
                for name in ("master_rows", "status_periods")
            ),
        )
    )
