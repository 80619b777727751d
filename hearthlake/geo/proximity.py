"""Proximity joins from requests to nearby lots and subsidised buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    try_divide,
)

from hearthlake.domain import HEAT_CATEGORY
from hearthlake.geo.search import (
    has_dense_cells,
    within_distance,
    search_hierarchical_grid,
)
from hearthlake.operators.joins import skew_join
from hearthlake.plans.facts import COORDINATE_COLUMNS, with_coordinates
from hearthlake.storage.scratch import materialize, materialize_all

# The first search pass uses this fraction of the maximum radius, which is enough for nearly all requests.
_INITIAL_RADIUS_FRACTION = 1 / 8


def _with_nearest(points: DataFrame, candidates: DataFrame) -> DataFrame:
    nearest = candidates.groupBy(*COORDINATE_COLUMNS).agg(
        F.min(struct("distance_m", "nearest_lot_key")).alias("nearest")
    )
    return points.join(nearest, COORDINATE_COLUMNS, "left")


def _search_expanding_radius(
    points: DataFrame, places: DataFrame, metres: float
) -> DataFrame:
    """Search a small radius first. Its best match is the nearest overall, so only unmatched points need the full radius."""
    first_pass = materialize(
        _with_nearest(
            points, within_distance(points, places, metres * _INITIAL_RADIUS_FRACTION)
        )
    )
    unmatched = first_pass.where(isnull("nearest")).drop("nearest")
    second_pass = _with_nearest(unmatched, within_distance(unmatched, places, metres))
    return first_pass.where(isnotnull("nearest")).unionByName(second_pass)


def _search_by_boxes(points: DataFrame, places: DataFrame, metres: float) -> DataFrame:
    def prune_by_upper_bound(pairs: DataFrame) -> DataFrame:
        bounded = pairs.withColumn(
            "surely_m", F.min("at_most_m").over(Window.partitionBy(*COORDINATE_COLUMNS))
        )
        return bounded.where(col("at_least_m") <= col("surely_m")).withColumn(
            "settled", col("is_point")
        )

    candidates = search_hierarchical_grid(
        points,
        places,
        metres,
        [F.min("nearest_lot_key").alias("nearest_lot_key")],
        prune_by_upper_bound,
    )
    return _with_nearest(
        points, candidates.withColumnRenamed("at_most_m", "distance_m")
    )


def nearest_lot(
    points: DataFrame, lots: DataFrame, max_metres: float = 100.0
) -> DataFrame:
    """Return the nearest lot and its distance for each request in `points`, or nulls if none is within `max_metres`."""
    places = (
        lots.dropna(subset=COORDINATE_COLUMNS)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("lot_key").alias("nearest_lot_key"))
    )
    points, places = materialize_all(points, places)
    search_fn = (
        _search_by_boxes
        if has_dense_cells(places, max_metres)
        else _search_expanding_radius
    )
    # Many requests share coordinates, so deduplicate them before searching.
    matches = search_fn(
        materialize(points.select(*COORDINATE_COLUMNS).distinct()), places, max_metres
    )
    return skew_join(points, matches, COORDINATE_COLUMNS).select(
        "unique_key", "nearest.nearest_lot_key", "nearest.distance_m"
    )


def count_requests_near_sites(
    requests: DataFrame, affordable: DataFrame, metres: float = 150.0
) -> DataFrame:
    """Count the requests within `metres` of each subsidised building.

    Requests are pre-aggregated by coordinates, and site coordinates are deduplicated before the search.
    """
    raw_site = struct("building_id", *COORDINATE_COLUMNS).alias("site")
    sites, point_totals = materialize_all(
        with_coordinates(
            affordable.where(isnotnull("building_id"))
            .select(raw_site, *COORDINATE_COLUMNS)
            .distinct()
        ).dropna(),
        requests.dropna(subset=COORDINATE_COLUMNS)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            count("*").alias("requests"),
            count_if(col("complaint_category") == HEAT_CATEGORY).alias("heat_requests"),
            count("resolution_time").alias("resolved"),
            F.sum("resolution_time").alias("days"),
        ),
    )
    site_points = sites.select(*COORDINATE_COLUMNS).distinct()
    agg_exprs = [
        F.sum(name).alias(name)
        for name in point_totals.drop(*COORDINATE_COLUMNS).columns
    ]
    if has_dense_cells(site_points, metres):
        box_within_radius = col("at_most_m") <= metres
        matches = search_hierarchical_grid(
            site_points,
            point_totals,
            metres,
            agg_exprs,
            lambda pairs: pairs.withColumn("settled", box_within_radius),
        )
    else:
        matches = within_distance(point_totals, site_points, metres).withColumns(
            {name: col(f"place_{name}") for name in COORDINATE_COLUMNS}
        )
    count_cols = ["requests", "heat_requests"]
    mean_resolution_time = try_divide("days", "resolved").alias("mean_resolution_time")
    return (
        skew_join(
            sites,
            matches.groupBy(*COORDINATE_COLUMNS).agg(*agg_exprs),
            COORDINATE_COLUMNS,
        )
        .select("site.*", *count_cols, mean_resolution_time)
        .fillna(0, count_cols)
    )
