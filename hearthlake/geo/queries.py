"""Geospatial report queries over a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthlake.geo import footprints, heat_map, proximity
from hearthlake.plans.facts import COORDINATE_COLUMNS
from hearthlake.plans.views import read_facts, read_lots, read_requests
from hearthlake.sources.tables import read_table
from hearthlake.storage.parquet import replace_table
from hearthlake.storage.scratch import new_scratch_path


def _read_request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_requests(spark, data_dir)
        .select("unique_key", *COORDINATE_COLUMNS)
        .dropna(subset=COORDINATE_COLUMNS)
    )


def complaints_in_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the building footprints that contain each request's location."""
    return footprints.find_containing_footprints(
        _read_request_points(spark, data_dir), read_table(spark, data_dir, "footprints")
    )


def footprint_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the building map layer, including geometry, and return each building's centroid, area and request count."""
    layer = footprints.map_layer(
        read_facts(spark, data_dir), read_table(spark, data_dir, "footprints")
    )
    return replace_table(
        layer, output_dir or new_scratch_path(spark, "map-layer")
    ).drop("the_geom")


def nearest_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest tax lot within 100 metres of each request's location."""
    return proximity.nearest_lot(
        _read_request_points(spark, data_dir), read_lots(spark, data_dir)
    )


def complaints_near_affordable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests within 150 metres of each subsidised building."""
    return proximity.count_requests_near_sites(
        read_requests(spark, data_dir), read_table(spark, data_dir, "affordable")
    )


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each heat map cell with a statistic that distinguishes hot spots from noise."""
    return heat_map.score_hot_spots(
        heat_map.count_requests_by_cell(read_requests(spark, data_dir))
    )


def complaint_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high request counts into complaint zones."""
    return heat_map.cluster_dense_cells(
        heat_map.count_requests_by_cell(read_requests(spark, data_dir))
    )
