"""Reconcile the exports and measure how their data quality issues affect the main job's metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    nullif,
    upper,
)

from hearthlake.domain import OTHER_CATEGORY
from hearthlake.functions.codes import clean_borough, expand_borough
from hearthlake.functions.parsing import lot_key
from hearthlake.operators.joins import join_group_summary, hot_keys, skew_join
from hearthlake.plans.boroughs import with_measures
from hearthlake.plans.corrections import Corrections
from hearthlake.plans.facts import lot_keys
from hearthlake.plans.master import build_master
from hearthlake.sources.exports import Exports


def _null_if_empty(column: str) -> Column:
    return nullif(col(column), lit(""))


def _at_least_one(column: str) -> Column:
    """Default a null match count to 1, because a left join keeps unmatched rows."""
    return coalesce(column, lit(1))


def join_fanout(exports: Exports) -> DataFrame:
    """Return requests that fan out to multiple Silver rows, with their row count after each join.

    Counts are computed by multiplying per-key totals, so the fan-out itself is never materialized.
    """
    lots = exports.lots.groupBy(lot_key(_null_if_empty("bbl")).alias("lot_key")).agg(
        count("*").alias("lot_rows")
    )
    problems = exports.inspections.select(
        _null_if_empty("unique_key").alias("unique_key"),
        lot_key(_null_if_empty("bbl")).alias("lot_key"),
    )
    match_counts = (
        skew_join(problems, lots, ["lot_key"])
        .groupBy("unique_key")
        .agg(
            count("*").alias("problems"),
            F.sum(_at_least_one("lot_rows")).alias("problem_lots"),
        )
    )
    spelling_counts = exports.affordable.groupBy(
        upper(_null_if_empty("borough")).alias("join_borough")
    ).agg(count_distinct("borough").alias("spellings"))
    complaints = exports.complaints.select(
        "unique_key", upper(expand_borough("borough")).alias("join_borough")
    )
    complaint_counts = (
        join_group_summary(complaints, spelling_counts, ["join_borough"])
        .groupBy("unique_key")
        .agg(
            count("*").alias("export_rows"),
            F.sum(_at_least_one("spellings")).alias("spelled_rows"),
        )
    )
    fanout_counts = complaint_counts.join(match_counts, "unique_key", "left").select(
        "unique_key",
        "export_rows",
        (col("export_rows") * _at_least_one("problems")).alias("validated_rows"),
        (col("export_rows") * _at_least_one("problem_lots")).alias("master_rows"),
        (col("spelled_rows") * _at_least_one("problem_lots")).alias("silver_rows"),
    )
    return fanout_counts.where(col("silver_rows") > 1)


def orphan_inspections(
    complaints: DataFrame, inspections: DataFrame, lots: DataFrame
) -> DataFrame:
    """Return the distinct inspection problems with no matching complaint or no matching lot."""
    problems = inspections.select(
        "problem_id", "unique_key", lot_key("bbl").alias("lot_key")
    )
    known_lots = lot_keys(lots).withColumn("has_lot", lit(True))
    known_requests = (
        complaints.select("unique_key")
        .distinct()
        .withColumn("has_complaint", lit(True))
    )
    joined = skew_join(problems, known_lots, ["lot_key"])
    joined = skew_join(
        joined, known_requests, ["unique_key"], hot=hot_keys(problems, ["unique_key"])
    )
    orphans = joined.where(isnull("has_complaint") | isnull("has_lot"))
    return (
        orphans.select(*problems.columns, "has_complaint", "has_lot")
        .fillna(False)
        .distinct()
    )


def agency_disagreements(complaints: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return requests whose borough or closure status conflicts with the housing agency's inspection records."""
    borough = col("borough")
    status = col("status")
    requests = complaints.select(
        "unique_key",
        clean_borough("borough").alias("borough"),
        upper("status").alias("status"),
    ).dropDuplicates(["unique_key"])
    problems = inspections.select(
        "problem_id",
        "unique_key",
        clean_borough("borough").alias("borough"),
        upper("problem_status").alias("status"),
    ).distinct()
    problem_summary = problems.groupBy("unique_key").agg(
        count("*").alias("problems"),
        count_if(status == "OPEN").alias("open_problems"),
        count_if(status == "CLOSE").alias("closed_problems"),
        # At least one borough differs from the request's if and only if the min or the max does.
        F.min(borough).alias("first_borough"),
        F.max(borough).alias("last_borough"),
    )
    flags = {
        "borough_conflict": (col("first_borough") != borough)
        | (col("last_borough") != borough),
        "closed_but_open": (status == "CLOSED") & (col("open_problems") > 0),
        "open_but_closed": (status != "CLOSED")
        & (col("closed_problems") == col("problems")),
    }
    flagged = (
        requests.join(problem_summary, "unique_key").withColumns(flags).fillna(False)
    )
    return flagged.where(greatest(*flags)).select(
        "unique_key", "problems", "open_problems", *flags
    )


def correction_impact(
    exports: Exports, corrections: Corrections, as_of: date
) -> DataFrame:
    """Compute metrics per cleaned borough from standardized exports, before and after applying `corrections`."""

    def compute_measures(basis: str, inputs: Exports) -> DataFrame:
        master = with_measures(
            build_master(inputs.complaints, inputs.inspections, inputs.lots), as_of
        )
        measures = (
            "complaint_category",
            "validation",
            "resolution_time",
            "building_age",
        )
        return master.select(
            clean_borough("borough").alias("borough"),
            lit(basis).alias("basis"),
            *measures,
        )

    df = compute_measures("published", exports).union(
        compute_measures("corrected", corrections.apply(exports, as_of))
    )
    return df.groupBy("borough", "basis").agg(
        count("*").alias("row_count"),
        count_if(col("complaint_category") == OTHER_CATEGORY).alias(
            "uncategorized_rows"
        ),
        avg("validation").alias("validation_rate"),
        avg("resolution_time").alias("avg_resolution_time"),
        avg("building_age").alias("avg_building_age"),
    )
