"""Test spatial queries against exact reference results. Edge-case and malformed geometries are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthlake.geo import duckdb_sql, proximity, queries, search
from hearthlake.plans.duckdb_sql import COMPLAINT_FACTS
from hearthlake.sources.tables import table_path
from tests import brute_force
from tests.comparing import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import write_dataset


def ring(x, y, radius, num_vertices=4, turn=1):
    angles = (
        turn * 2 * math.pi * (i % num_vertices) / num_vertices
        for i in range(num_vertices + 1)
    )
    return (
        "("
        + ", ".join(
            f"{x + radius * math.cos(a):.7f} {y + radius * math.sin(a):.7f}"
            for a in angles
        )
        + ")"
    )


@pytest.fixture(scope="module")
def odd_outlines_dir(tmp_path_factory):
    x, y, rng = -73.9, 40.7, random.Random(2)
    geometries = [
        f"MULTIPOLYGON (({ring(x, y, 0.002)}, {ring(x, y, 0.001)}))",
        f"MULTIPOLYGON (({ring(x, y, 0.002, turn=-1)},{ring(x, y, 0.001)}),\n({ring(x, y, 0.0005, 3)}))",
        f"MULTIPOLYGON(({ring(x + 0.002, y, 0.0007, 3000)}), ({ring(x - 0.002, y, 0.0007, 5, -1)}))",
        f"MULTIPOLYGON (({ring(x + 0.05, y, 0.05)}))",
        f"MULTIPOLYGON (({ring(x, y - 60, 60)}))",
        f"MULTIPOLYGON (({ring(0, 0, 1)}))",
        f"MULTIPOLYGON (({ring(x, y, 0.001)}, {ring(x, y, 0.001, turn=-1)}))",
        "MULTIPOLYGON (((-73.9001 40.7003, -73.9002 40.7006, -73.9004 40.7012, -73.9001 40.7003)))",
        "MULTIPOLYGON (((-74 40, -73 40, -73 41, -74 41)))",
        "MULTIPOLYGON (((-74 40, -73 41, -74 40)))",
        f"MULTIPOLYGON (({ring(x, y, 0.01)})",
        f"POLYGON ({ring(x, y, 0.01)})",
        "MULTIPOLYGON EMPTY",
        "",
        None,
    ]
    footprints = [
        {"footprint_id": n, "the_geom": wkt, "base_bbl": "7" if n % 2 else None}
        for n, wkt in enumerate(geometries)
    ]
    points = [
        (
            f"{y + rng.uniform(-0.003, 0.003):.9f}",
            f"{x + rng.uniform(-0.003, 0.003):.9f}",
        )
        for _ in range(200)
    ]
    complaints = [
        {"unique_key": str(key), "latitude": lat, "longitude": lon}
        for key, (lat, lon) in enumerate([*points, *points[:1] * 100, ("0", "0")])
    ]
    inspections = [{"problem_id": "1", "unique_key": "1", "bbl": "07"}]
    dataset_dir = tmp_path_factory.mktemp("outlines")
    return write_dataset(
        dataset_dir,
        parts=2,
        footprints=footprints,
        complaints=complaints * 2,
        inspections=inspections,
    )


@pytest.fixture(params=["sample_dir", "odd_outlines_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_valid_footprints(data_dir):
    for row in pq.read_table(table_path(data_dir, "footprints")).to_pylist():
        polygons = brute_force.parse_multipolygon(row["the_geom"])
        if polygons:
            yield row["footprint_id"], row["base_bbl"] and row["base_bbl"].rjust(
                10, "0"
            )[:10], polygons


def test_point_in_polygon_join_matches_brute_force(spark, data_dir, as_if_large):
    facts = collect_sorted_rows(
        query_duckdb(COMPLAINT_FACTS, data_dir), "unique_key", "longitude", "latitude"
    )
    keys, xs, ys = map(np.array, zip(*(fact for fact in facts if None not in fact)))
    expected = []
    for footprint_id, lot_key, exact_polygons in read_valid_footprints(data_dir):
        polygons = [
            [np.array(ring, float).tolist() for ring in rings]
            for rings in exact_polygons
        ]
        vertices = np.concatenate([rings[0] for rings in polygons])
        (min_x, min_y), (max_x, max_y) = vertices.min(axis=0), vertices.max(axis=0)
        for i in np.flatnonzero(
            (min_x <= xs) & (xs <= max_x) & (min_y <= ys) & (ys <= max_y)
        ):
            if brute_force.covers(polygons, float(xs[i]), float(ys[i])):
                expected.append((str(keys[i]), footprint_id, lot_key))
    expected += [
        (key, None, None) for key in set(keys.tolist()) - {row[0] for row in expected}
    ]
    assert_same_rows(
        collect_sorted_rows(queries.complaints_in_footprints(spark, data_dir)), expected
    )


def test_areas_and_centroids_match_exact_arithmetic(spark, data_dir):
    requests_per_lot = Counter(
        lot_key
        for (lot_key,) in collect_sorted_rows(
            query_duckdb(COMPLAINT_FACTS, data_dir), "lot_key"
        )
        if lot_key
    )
    rows_by_footprint = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.footprint_map_layer(spark, data_dir))
    }
    for footprint_id, lot_key, polygons in read_valid_footprints(data_dir):
        area, x, y = brute_force.compute_area_and_centroid(polygons)
        actual_lot_key, *centroid, area_m2, lot_requests = rows_by_footprint.pop(
            footprint_id
        )
        assert (actual_lot_key, lot_requests) == (lot_key, requests_per_lot[lot_key])
        assert centroid == pytest.approx([y, x], abs=1e-11)
        assert area_m2 == pytest.approx(
            area and area * 111195**2 * math.cos(math.radians(y)), rel=1e-8
        )
    assert not rows_by_footprint


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write requests, lots and sites, most at distinct points within a few metres and some at the distance thresholds."""
    rng = random.Random(4)

    def generate_points(count):
        for _ in range(count):
            lat_offset, spread = rng.choice(
                [(0, 2e-5)] * 8 + [(0.00135, 1e-5), (0, 0.004)]
            )
            coords = (
                40.7 + lat_offset + rng.uniform(-spread, spread),
                -73.9 + rng.uniform(-spread, spread),
            )
            yield {"latitude": f"{coords[0]:.9f}", "longitude": f"{coords[1]:.9f}"}

    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        complaints=[
            {"unique_key": str(i), **point}
            for i, point in enumerate(generate_points(900))
        ],
        lots=[
            {"bbl": str(i), **point} for i, point in enumerate(generate_points(3000))
        ],
        affordable=[
            {"building_id": str(i), **point}
            for i, point in enumerate(generate_points(3000))
        ],
    )


@pytest.mark.parametrize("by_boxes", [True, False])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_lot, duckdb_sql.NEAREST_LOTS),
        (queries.complaints_near_affordable, duckdb_sql.REQUESTS_NEAR_SITES),
    ],
    ids=["nearest", "near"],
)
def test_both_search_strategies_are_exact_on_dense_clusters(
    spark, crowded_dir, monkeypatch, query, sql, by_boxes
):
    if by_boxes:
        monkeypatch.delattr(proximity, "within_distance")
    else:
        monkeypatch.setattr(search, "CROWDED_CELL_PLACES", 10_000)
    assert_matches_sql(query(spark, crowded_dir), sql, crowded_dir)
