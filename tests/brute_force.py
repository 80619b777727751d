"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Hashable, Iterable
from fractions import Fraction


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance in code points."""
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into a header and records using the standard library reader."""
    csv.field_size_limit(1 << 30)
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header, *records = [row for row in reader if row] or [[]]
    return header, records


def parse_multipolygon(wkt: str | None) -> list | None:
    """Parse a WKT MULTIPOLYGON into polygons with exact coordinates, or return None if it is malformed."""
    bracketed = (
        (wkt or "").removeprefix("MULTIPOLYGON").replace("(", "[").replace(")", "]")
    )
    try:
        polygons = json.loads(
            re.sub(r"([-\d.]+) ([-\d.]+)", r"[\1,\2]", bracketed),
            parse_float=Fraction,
            parse_int=Fraction,
        )
    except ValueError:
        return None
    return (
        polygons
        if all(
            len(ring) >= 4 and ring[0] == ring[-1]
            for rings in polygons
            for ring in rings
        )
        else None
    )


def _ring_contains_point(ring: list, x: float, y: float) -> bool:
    winding_number = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        cross = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
        winding_number += (ay <= y < by and cross > 0) - (by <= y < ay and cross < 0)
    return winding_number != 0


def covers(polygons: list, x: float, y: float) -> bool:
    """Return whether a multipolygon contains a point, using the winding number algorithm."""
    return any(
        _ring_contains_point(exterior, x, y)
        and not any(_ring_contains_point(hole, x, y) for hole in holes)
        for exterior, *holes in polygons
    )


def compute_area_and_centroid(
    polygons: list,
) -> tuple[float, float | None, float | None]:
    """Compute a multipolygon's area and centroid using exact arithmetic."""
    area = x = y = Fraction(0)
    for rings in polygons:
        for ring_index, ring in enumerate(rings):
            edges = [
                (ax * by - bx * ay, ax + bx, ay + by)
                for (ax, ay), (bx, by) in zip(ring, ring[1:])
            ]
            sign = (1 if sum(cross for cross, _, _ in edges) > 0 else -1) * (
                -1 if ring_index else 1
            )
            area += sign * sum(cross for cross, _, _ in edges) / 2
            x += sign * sum(cross * x_sum for cross, x_sum, _ in edges) / 6
            y += sign * sum(cross * y_sum for cross, _, y_sum in edges) / 6
    return (
        (float(area), float(x / area), float(y / area)) if area else (0.0, None, None)
    )
