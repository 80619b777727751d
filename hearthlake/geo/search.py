"""Two exact radius search strategies for DataFrames with numeric `latitude` and `longitude` columns.

`within_distance` joins on grid cell, which is fastest when one side is sparse.
`search_hierarchical_grid` handles the case where both sides are dense in the same area, where the
number of joined pairs would grow quadratically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

from hearthlake.domain import LATITUDE_RANGE
from hearthlake.geo.cells import point_to_cell, bbox_to_cells
from hearthlake.operators.joins import skew_join
from hearthlake.storage.scratch import materialize

EARTH_RADIUS_M = 6_371_000
# A cell with more places than this is too dense to join pairwise with every nearby row.
CROWDED_CELL_PLACES = 2000
# Each level of `search_hierarchical_grid` splits a cell into this many columns and rows. A power of two nests exactly.
_SUBDIVISION_FACTOR = 8
# Tolerance for rounding error and the earth's curvature in the distance to a bounding box.
_BOX_MARGIN_M = 1e-4


def distance_m(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    lat_term = F.pow(sin(radians(other_latitude - latitude) / 2), 2)
    lon_term = F.pow(sin(radians(other_longitude - longitude) / 2), 2)
    lon_scale = cos(radians(latitude)) * cos(radians(other_latitude))
    return 2 * EARTH_RADIUS_M * asin(sqrt(lat_term + lon_scale * lon_term))


def _radius_to_degrees(metres: float) -> tuple[float, float]:
    """Convert a radius to (longitude, latitude) degrees guaranteed to cover it anywhere in the region."""
    lat_degrees = 1.001 * math.degrees(metres / EARTH_RADIUS_M)
    return lat_degrees / math.cos(math.radians(LATITUDE_RANGE[1])), lat_degrees


def has_dense_cells(places: DataFrame, metres: float) -> bool:
    """Return whether any `within_distance` grid cell would contain more than `CROWDED_CELL_PLACES` places."""
    radius_x, radius_y = _radius_to_degrees(metres)
    cell_counts = places.groupBy(
        point_to_cell(col("longitude"), col("latitude"), 2 * radius_x, 2 * radius_y)
    ).count()
    return not cell_counts.where(col("count") > CROWDED_CELL_PLACES).isEmpty()


def within_distance(points: DataFrame, places: DataFrame, metres: float) -> DataFrame:
    """Join each point to the places at most `metres` away, adding `distance_m`.

    Place coordinates are returned as `place_latitude` and `place_longitude`. Places, the smaller side,
    are replicated to the four cells their radius can overlap, so each pair is joined exactly once.
    """
    radius_x, radius_y = _radius_to_degrees(metres)
    y, x, place_y, place_x = map(
        col, ("latitude", "longitude", "place_latitude", "place_longitude")
    )
    west = place_x - radius_x
    south = place_y - radius_y
    east = place_x + radius_x
    north = place_y + radius_y
    places_by_cell = places.withColumnsRenamed(
        {"latitude": "place_latitude", "longitude": "place_longitude"}
    ).withColumn(
        "cell",
        explode(bbox_to_cells(west, south, east, north, 2 * radius_x, 2 * radius_y)),
    )
    return (
        skew_join(
            points.withColumn("cell", point_to_cell(x, y, 2 * radius_x, 2 * radius_y)),
            places_by_cell,
            ["cell"],
            "inner",
        )
        .where(x.between(west, east) & y.between(south, north))
        .withColumn("distance_m", distance_m(y, x, place_y, place_x))
        .where(col("distance_m") <= metres)
        .drop("cell")
    )


def _box_distance_bounds() -> dict[str, Column]:
    """Return bounds on a row's distance to any place in a bounding box. Both are exact for a single-point box."""
    y, x, west, south, east, north = map(
        col, ("latitude", "longitude", "west", "south", "east", "north")
    )
    is_point = (west == east) & (south == north)
    margin = when(is_point, 0.0).otherwise(_BOX_MARGIN_M)
    axes = ((y, south, north), (x, west, east))
    nearest = (least(greatest(coord, low), high) for coord, low, high in axes)
    farthest = (
        when(coord - low > high - coord, low).otherwise(high)
        for coord, low, high in axes
    )
    return {
        "is_point": is_point,
        "at_least_m": distance_m(y, x, *nearest) - margin,
        "at_most_m": distance_m(y, x, *farthest) + margin,
    }


def search_hierarchical_grid(
    points: DataFrame,
    places: DataFrame,
    metres: float,
    agg_exprs: Sequence[Column],
    prune_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join each point to bounding boxes of nearby places, subdividing boxes only where needed.

    Each pair has the point's columns, the box's `agg_exprs`, `at_least_m`, `at_most_m` and `is_point`.
    `prune_fn` drops irrelevant pairs and adds a `settled` flag, which must be true for single-point boxes.
    Boxes that aren't `settled` are subdivided at the next level. Returns all `settled` pairs.
    """
    y = col("latitude")
    x = col("longitude")
    join_keys = ["column", "row"]
    radius_x, radius_y = _radius_to_degrees(metres)
    width, height = 2 * radius_x, 2 * radius_y
    frontier = points
    for name, coord, radius in (("column", x, radius_x), ("row", y, radius_y)):
        first, last = (
            floor(bound / (2 * radius)) for bound in (coord - radius, coord + radius)
        )
        frontier = frontier.withColumn(name, explode(sequence(first, last)))

    level_results = []
    while True:
        parent_cell = (floor(x / width).alias("column"), floor(y / height).alias("row"))
        width = width / _SUBDIVISION_FACTOR
        height = height / _SUBDIVISION_FACTOR
        child_cell = (
            floor(x / width).alias("inner_column"),
            floor(y / height).alias("inner_row"),
        )
        bbox_exprs = (
            F.min(x).alias("west"),
            F.min(y).alias("south"),
            F.max(x).alias("east"),
            F.max(y).alias("north"),
        )
        boxes = places.groupBy(*parent_cell, *child_cell).agg(*bbox_exprs, *agg_exprs)
        pairs = skew_join(frontier, boxes, join_keys, "inner").withColumns(
            _box_distance_bounds()
        )
        pruned = materialize(prune_fn(pairs.where(col("at_least_m") <= metres)))
        level_results.append(pruned.where("settled"))
        frontier = pruned.where("NOT settled").selectExpr(
            *points.columns, "inner_column AS column", "inner_row AS row"
        )
        if frontier.isEmpty():
            return reduce(DataFrame.union, level_results)
