"""Joins between complaints and building footprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    cos,
    count,
    explode,
    greatest,
    least,
    lit,
    radians,
    when,
    xxhash64,
    zeroifnull,
)

from hearthlake.domain import LATITUDE_RANGE, LONGITUDE_RANGE
from hearthlake.functions.parsing import lot_key
from hearthlake.geo.cells import point_to_cell, bbox_to_cells
from hearthlake.geo.outlines import contains, with_area_and_centroid, with_polygons
from hearthlake.operators.joins import two_sided_skew_join, hot_keys, skew_join
from hearthlake.plans.facts import COORDINATE_COLUMNS
from hearthlake.storage.scratch import materialize_all

METRES_PER_DEGREE = 111_195

# Cell sizes in degrees, from building scale to regional scale. Each polygon is indexed in the finest grid
# where it spans at most `_MAX_SPAN` cells per axis, which bounds the fan-out even for malformed geometries.
_GRID_CELL_SIZES = (0.0004, 0.0064, 0.1024, 1.6384)
_MAX_SPAN = 16


def _explode_polygons_with_bbox(footprints_df: DataFrame) -> DataFrame:
    """Explode multipolygons so each part gets a tight bounding box, clipped to the valid coordinate range."""
    xs = col("polygon")[0]["x"]
    ys = col("polygon")[0]["y"]
    bbox = {
        "west": greatest(array_min(xs), lit(LONGITUDE_RANGE[0])),
        "east": least(array_max(xs), lit(LONGITUDE_RANGE[1])),
        "south": greatest(array_min(ys), lit(LATITUDE_RANGE[0])),
        "north": least(array_max(ys), lit(LATITUDE_RANGE[1])),
    }
    width = col("east") - col("west")
    height = col("north") - col("south")
    cell_size = coalesce(
        *(
            when(greatest(width, height) <= _MAX_SPAN * size, size)
            for size in _GRID_CELL_SIZES
        )
    )
    return (
        with_polygons(footprints_df, "the_geom")
        .select(
            "footprint_id",
            lot_key("base_bbl").alias("footprint_lot"),
            explode("polygons").alias("polygon"),
        )
        .withColumns(bbox)
        .where(least(width, height) >= 0)
        .withColumn("grid", cell_size)
    )


def _collect_grid_sizes(polygons_df: DataFrame) -> Column:
    return lit(polygons_df.agg(collect_set("grid")).first()[0]).cast("array<double>")


def find_containing_footprints(
    points_df: DataFrame, footprints_df: DataFrame
) -> DataFrame:
    """Return one row per request and containing footprint, with null footprint columns for unmatched requests."""
    points_df, polygons_df = materialize_all(
        points_df, _explode_polygons_with_bbox(footprints_df)
    )
    x = col("longitude")
    y = col("latitude")
    size = col("grid")
    west, south, east, north = map(col, ("west", "south", "east", "north"))
    index_df = polygons_df.withColumn(
        "cell", explode(bbox_to_cells(west, south, east, north, size, size))
    )
    # Many requests share coordinates, so deduplicate to look up each point only once.
    probe_df = (
        points_df.select(*COORDINATE_COLUMNS)
        .distinct()
        .withColumn("grid", explode(_collect_grid_sizes(polygons_df)))
    )
    probe_df = probe_df.withColumn("cell", point_to_cell(x, y, size, size))
    # Hash cell size and ID into one join key. The point-in-polygon test below filters out hash collisions.
    probe_df, index_df = (
        df.withColumn("cell", xxhash64(size, "cell")).drop("grid")
        for df in (probe_df, index_df)
    )
    matches_df = (
        two_sided_skew_join(probe_df, index_df, "cell")
        .where(
            x.between(west, east)
            & y.between(south, north)
            & contains(col("polygon"), x, y)
        )
        .select(*COORDINATE_COLUMNS, "footprint_id", "footprint_lot")
    )
    # Deduplicate matches because polygons in the same footprint may overlap.
    return skew_join(points_df, matches_df.distinct(), COORDINATE_COLUMNS).select(
        "unique_key", "footprint_id", "footprint_lot"
    )


def map_layer(facts_df: DataFrame, footprints_df: DataFrame) -> DataFrame:
    """Return each parseable footprint with its centroid, area and the request count for its lot."""
    geometries_df = with_area_and_centroid(
        with_polygons(footprints_df, "the_geom")
    ).select(
        "footprint_id",
        lot_key("base_bbl").alias("lot_key"),
        col("centre_y").alias("center_latitude"),
        col("centre_x").alias("center_longitude"),
        zeroifnull(
            col("area") * METRES_PER_DEGREE**2 * cos(radians("centre_y"))
        ).alias("area_m2"),
        "the_geom",
    )
    lot_counts_df = facts_df.groupBy("lot_key").agg(count("*").alias("lot_requests"))
    hot_lot_keys = hot_keys(
        footprints_df.select(lot_key("base_bbl").alias("lot_key")), ["lot_key"]
    )
    layer_df = skew_join(
        geometries_df, lot_counts_df, ["lot_key"], hot=hot_lot_keys
    ).fillna({"lot_requests": 0})
    return layer_df.select(
        *geometries_df.drop("the_geom").columns, "lot_requests", "the_geom"
    )
