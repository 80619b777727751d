"""The master table: categorised complaints, validated against inspections and enriched with lot attributes.

Its grain is complaint x matching inspection x matching lot row. Nothing is deduplicated, so duplicate
join keys cause fan-out; see `hearthlake.plans.facts` for the one-row-per-request view.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when, zeroifnull

from hearthlake.functions.codes import (
    complaint_category,
    expand_borough,
    landuse_category,
)
from hearthlake.functions.measures import building_age, resolution_days
from hearthlake.functions.parsing import export_time, feed_time, lot_key, whole_number
from hearthlake.operators.columns import add_suffix
from hearthlake.operators.joins import (
    two_sided_skew_join,
    hot_keys,
    hot_keys_of_each,
    skew_join,
)
from hearthlake.operators.picking import latest_per_key
from hearthlake.plans.bronze import read_bronze
from hearthlake.plans.inputs import LOT_SUFFIX, SHARED_LOT_COLUMNS, load_inputs
from hearthlake.session import run_concurrently
from hearthlake.sources.feeds import COMPLAINTS, INSPECTIONS, Feed
from hearthlake.storage.parquet import replace_table
from hearthlake.storage.scratch import materialize_all

# The columns of the master table, in order.
MASTER_COLUMNS = """
    unique_key created_date closed_date created_date_stand closed_date_stand complaint_type descriptor
    complaint_category status validation borough incident_zip city latitude longitude bbl tax_block tax_lot
    landuse landuse_category bldgclass ownertype ownername lotarea bldgarea resarea comarea unitsres unitstotal
    numfloors yearbuilt yearalter1 yearalter2 zonedist1 overlay1 latitude_pluto longitude_pluto
""".split()


def join_inspections(
    complaints: DataFrame,
    inspections: DataFrame,
    skewed_keys: Sequence[Sequence[Row]] | None = None,
) -> DataFrame:
    """Left join complaints to inspections on `unique_key`, returning one row per match with `validation` 1.

    Unmatched complaints appear once, with `validation` 0. `skewed_keys` is passed to `two_sided_skew_join`.
    """
    joined = two_sided_skew_join(
        complaints,
        inspections.withColumn("validation", lit(1)),
        "unique_key",
        skewed_keys,
    )
    return joined.withColumn("validation", zeroifnull("validation"))


class MasterJoin:
    """Join complaints to their inspections and inspected lots, producing detail rows or aggregates.

    Lots are joined on the lot key, which replaces `bbl`. Complaints link to lots only through inspections,
    so lots are joined to inspections first. This shuffles the wide complaint rows once instead of twice and
    avoids null-key skew from unvalidated complaints. Hot keys are detected once per input and reused
    every time the join runs.
    """

    def __init__(
        self, complaints: DataFrame, inspections: DataFrame, lots: DataFrame
    ) -> None:
        self._complaints = complaints
        self._inspections = inspections.withColumn("bbl", lot_key("bbl"))
        self._lots = add_suffix(lots, SHARED_LOT_COLUMNS, LOT_SUFFIX).withColumn(
            "bbl", lot_key("bbl" + LOT_SUFFIX)
        )
        hot_key_jobs = [
            partial(hot_keys, self._complaints, ["unique_key"]),
            partial(hot_keys_of_each, self._inspections, ["unique_key", "bbl"]),
            partial(hot_keys, self._lots, ["bbl"]),
        ]
        complaint_keys, (inspection_keys, inspection_bbls), lot_bbls = run_concurrently(
            complaints.sparkSession, hot_key_jobs
        )
        self._hot_requests = (complaint_keys, inspection_keys)
        self._hot_lots = (inspection_bbls, lot_bbls)

    def rows(self) -> DataFrame:
        """Return one row per complaint, matching inspection and matching lot row, with the columns of all three."""
        inspections_with_lots = two_sided_skew_join(
            self._inspections, self._lots, "bbl", self._hot_lots
        )
        return join_inspections(
            self._complaints, inspections_with_lots, self._hot_requests
        )

    def totals(self, as_of: date) -> DataFrame:
        """Return the per-complaint aggregates of `rows` used by `hearthlake.plans.boroughs`.

        Lots are pre-aggregated by lot key and inspections by request to avoid join fan-out.
        """
        age = building_age(whole_number("yearbuilt"), as_of)
        lot_totals = self._lots.groupBy("bbl").agg(
            count("*").alias("matches"),
            F.sum(age).alias("years"),
            count(age).alias("aged"),
        )
        # An unmatched row still produces one row in a left join.
        row_count = coalesce("matches", lit(1))
        keyed_inspections = self._inspections.where(isnotnull("unique_key"))
        request_totals = (
            skew_join(keyed_inspections, lot_totals, ["bbl"], hot=self._hot_lots[0])
            .groupBy("unique_key")
            .agg(
                F.sum(row_count).alias("matches"),
                F.sum("years").alias("years"),
                F.sum("aged").alias("aged"),
            )
        )
        days = resolution_days("created_date_stand", "closed_date_stand")
        complaints = self._complaints.select(
            "unique_key", "borough", "complaint_category", days.alias("days")
        )
        return skew_join(
            complaints, request_totals, ["unique_key"], hot=self._hot_requests[0]
        ).select(
            "borough",
            "complaint_category",
            row_count.alias("rows"),
            zeroifnull("matches").alias("validated"),
            (col("days") * row_count).alias("days"),
            when(isnotnull("days"), row_count).otherwise(0).alias("resolved"),
            "years",
            zeroifnull("aged").alias("aged"),
        )


def _decode_complaints(complaints: DataFrame) -> DataFrame:
    decoded_cols = {
        "complaint_category": complaint_category("complaint_type"),
        "borough": expand_borough("borough"),
    }
    return complaints.withColumns(decoded_cols)


def join_exports(
    complaints: DataFrame, inspections: DataFrame, lots: DataFrame
) -> MasterJoin:
    """Decode and join three exports already processed by `hearthlake.plans.inputs.standardize`.

    If complaints already have parsed `created_date_stand` or `closed_date_stand` timestamps, those are reused.
    """
    unparsed_cols = (
        name
        for name in ("created_date", "closed_date")
        if f"{name}_stand" not in complaints.columns
    )
    timestamp_cols = {f"{name}_stand": export_time(name) for name in unparsed_cols}
    return MasterJoin(
        _decode_complaints(complaints).withColumns(timestamp_cols),
        inspections.select("unique_key", "bbl"),
        lots.withColumn("landuse_category", landuse_category("landuse")),
    )


def build_master(
    complaints: DataFrame, inspections: DataFrame, lots: DataFrame
) -> DataFrame:
    """Build the master table from three standardised exports."""
    return (
        join_exports(complaints, inspections, lots).rows().selectExpr(*MASTER_COLUMNS)
    )


def master_from_files(
    spark: SparkSession,
    complaints: str,
    inspections: str,
    lots: str,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the master table from three exports stored as Parquet or as CSV with a header row."""
    paths = {"complaints": complaints, "inspections": inspections, "lots": lots}
    return build_master(*load_inputs(spark, paths, csv_options))


def _read_latest_versions(
    spark: SparkSession, bronze_folder: str, feed: Feed, *columns: str
) -> DataFrame:
    order_by = ["version_at", "fetched_at", "delivery_id", "record_no"]
    versions = read_bronze(spark, bronze_folder, feed).withColumn(
        "version_at", feed_time(feed.version_field)
    )
    return latest_per_key(
        versions.select(feed.key_field, *columns, *order_by), [feed.key_field], order_by
    ).drop(*order_by)


def write_master_from_bronze(
    spark: SparkSession, bronze_folder: str, lots: DataFrame, output_folder: str
) -> DataFrame:
    """Write master rows built from the latest version of each record across all Bronze partitions of both feeds."""
    complaint_cols = ("created_date", "closed_date", "complaint_type", "borough")
    complaints, inspections = materialize_all(
        _read_latest_versions(spark, bronze_folder, COMPLAINTS, *complaint_cols),
        _read_latest_versions(spark, bronze_folder, INSPECTIONS, "unique_key", "bbl"),
    )
    lot_attributes = lots.select(
        "bbl",
        landuse_category("landuse").alias("landuse_category"),
        whole_number("yearbuilt").alias("yearbuilt"),
    )
    timestamp_cols = {
        "created_at": feed_time("created_date"),
        "closed_at": feed_time("closed_date"),
    }
    master = MasterJoin(
        _decode_complaints(complaints).withColumns(timestamp_cols),
        inspections,
        lot_attributes,
    ).rows()
    request_cols = (
        "unique_key",
        "problem_id",
        "created_at",
        "closed_at",
        "complaint_category",
        "borough",
        "validation",
    )
    return replace_table(
        master.select(*request_cols, "bbl", "landuse_category", "yearbuilt"),
        output_folder,
    )
