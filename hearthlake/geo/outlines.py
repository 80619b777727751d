"""Column expressions for building footprints, treating longitude and latitude as planar `x` and `y`.

A ring is an array of vertices, a polygon is an array of rings (the exterior, then its holes) and a
footprint is an array of polygons.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    element_at,
    explode,
    flatten,
    forall,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    signum,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)


def _list_pattern(item_pattern: str, at_least: int = 1) -> str:
    """Build a regex for a parenthesised list. Possessive repetition avoids a stack overflow on large geometries."""
    return rf"\(\s*{item_pattern}(?:\s*,\s*{item_pattern}){{{at_least - 1},}}+\s*\)"


_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_RING_PATTERN = _list_pattern(rf"{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}", at_least=4)
_MULTIPOLYGON_PATTERN = (
    rf"^\s*(?i:MULTIPOLYGON)\s*{_list_pattern(_list_pattern(_RING_PATTERN))}\s*\z"
)

# Coordinates near the city have a precision of about 1e-14 degrees. Rings thinner than this tolerance count as lines.
_SLIVER_TOLERANCE_DEGREES = 1e-13


def _parse_ring(text: Column) -> Column:
    def parse_vertex(pair: Column) -> Column:
        x, y = (
            substring_index(trim(pair), " ", index).cast("double") for index in (1, -1)
        )
        return struct(x.alias("x"), y.alias("y"))

    return transform(split(text, ","), parse_vertex)


def _parse_polygons(wkt: Column) -> Column:
    def parse_rings(polygon: Column) -> Column:
        return transform(
            regexp_extract_all(polygon, lit(r"\(([^()]++)(?:\)|\z)"), 1), _parse_ring
        )

    normalized_wkt = regexp_replace(wkt, r"[^\S ]", " ")
    return transform(split(normalized_wkt, r"\) *\) *,"), parse_rings)


def with_polygons(df: DataFrame, wkt_col: str) -> DataFrame:
    """Parse well-known text (WKT) into a `polygons` column, dropping rows with invalid WKT.

    Valid WKT is a complete, non-empty MULTIPOLYGON whose rings are closed and have at least four vertices.
    """
    parsed = when(
        col(wkt_col).rlike(_MULTIPOLYGON_PATTERN), _parse_polygons(col(wkt_col))
    )

    def all_rings_closed(polygons: Column) -> Column:
        return forall(
            flatten(polygons), lambda ring: element_at(ring, 1) == element_at(ring, -1)
        )

    # Filter with `explode`, because a `where` would parse the WKT a second time.
    return df.withColumn("polygons", explode(F.filter(array(parsed), all_rings_closed)))


def _fold_edges(
    ring: Column, initial: Column, merge: Callable[[Column, Column, Column], Column]
) -> Column:
    """Fold `merge(acc, start_vertex, end_vertex)` over a ring's edges."""
    end_indices = sequence(lit(1), size(ring) - 1)
    return aggregate(
        end_indices, initial, lambda acc, i: merge(acc, ring[i - 1], ring[i])
    )


def contains(polygon: Column, x: Column, y: Column) -> Column:
    """Return whether a point lies inside a polygon's exterior ring and outside all of its holes."""

    def toggle_on_crossing(inside: Column, a: Column, b: Column) -> Column:
        spans_y = (a["y"] > y) != (b["y"] > y)
        is_east = x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
        return when(spans_y, inside != is_east).otherwise(inside)

    # Ray casting: an eastward ray crosses a ring an odd number of times if and only if it starts inside.
    ring_checks = transform(
        polygon,
        lambda ring, i: _fold_edges(ring, lit(False), toggle_on_crossing) == (i == 0),
    )
    return array_min(ring_checks)


def _moments_struct(area: Column, x: Column, y: Column, length: Column) -> Column:
    return struct(
        area.alias("area"), x.alias("x"), y.alias("y"), length.alias("length")
    )


def with_area_and_centroid(df: DataFrame) -> DataFrame:
    """Add the `area` of `polygons` in square degrees and the centroid `centre_x`, `centre_y` (null for zero area)."""
    # Use the first vertex as the origin; rounding error in products of absolute coordinates would swamp the area.
    origin = col("_origin")
    zero_moments = _moments_struct(*[lit(0.0)] * 4)

    def add_edge(acc: Column, a: Column, b: Column) -> Column:
        ax = a["x"] - origin["x"]
        ay = a["y"] - origin["y"]
        bx = b["x"] - origin["x"]
        by = b["y"] - origin["y"]
        triangle_area = (ax * by - bx * ay) / 2
        return _moments_struct(
            acc["area"] + triangle_area,
            acc["x"] + triangle_area * (ax + bx) / 3,
            acc["y"] + triangle_area * (ay + by) / 3,
            acc["length"] + F.abs(bx - ax) + F.abs(by - ay),
        )

    def add_ring(acc: Column, ring: Column) -> Column:
        # Exterior rings add area and holes subtract it, regardless of winding order.
        sign = signum(ring["moments"]["area"]) * when(ring["is_hole"], -1).otherwise(1)
        signed_sums = (
            acc[name] + sign * ring["moments"][name] for name in ("area", "x", "y")
        )
        return _moments_struct(*signed_sums, acc["length"] + ring["moments"]["length"])

    def compute_moments(ring: Column, index: Column) -> Column:
        return struct(
            _fold_edges(ring, zero_moments, add_edge).alias("moments"),
            (index > 0).alias("is_hole"),
        )

    rings = flatten(
        transform("polygons", lambda polygon: transform(polygon, compute_moments))
    )
    total = col("_total")
    area = when(
        total["area"] > _SLIVER_TOLERANCE_DEGREES * total["length"], total["area"]
    )
    centroid_cols = {
        f"centre_{axis}": origin[axis] + total[axis] / area for axis in ("x", "y")
    }
    return (
        df.withColumn("_origin", col("polygons")[0][0][0])
        .withColumn("_total", aggregate(rings, zero_moments, add_ring))
        .withColumns({"area": zeroifnull(area), **centroid_cols})
        .drop("_origin", "_total")
    )
