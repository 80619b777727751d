"""DuckDB SQL reference implementations of this package's queries, used in tests. Joins use no grid index."""

from hearthlake.analytics.duckdb_sql import WAREHOUSE_CTES
from hearthlake.functions.duckdb_sql import parse_coordinate

# Haversine distance in metres between `a` and `b`, and a latitude prefilter that keeps all pairs within 200 metres.
_HAVERSINE_DISTANCE = """
    2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))
"""
_LATITUDE_PREFILTER = "b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002"

_CELL_COUNTS = """
    SELECT floor(1000 * longitude)::INTEGER AS cell_x, floor(1000 * latitude)::INTEGER AS cell_y, count(*) AS requests
    FROM facts WHERE latitude IS NOT NULL GROUP BY ALL
"""
_ADJACENCY_CONDITION = "abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1"

NEAREST_LOTS = f"""
{WAREHOUSE_CTES}, nearest AS (
    SELECT unique_key, min({{'distance': {_HAVERSINE_DISTANCE}, 'lot': b.lot_key}}) AS best
    FROM facts a JOIN lot_rows b ON {_LATITUDE_PREFILTER} WHERE {_HAVERSINE_DISTANCE} <= 100 GROUP BY unique_key
)
SELECT unique_key, best.lot AS nearest_lot_key, best.distance AS distance_m
FROM facts LEFT JOIN nearest USING (unique_key) WHERE latitude IS NOT NULL
"""

REQUESTS_NEAR_SITES = f"""
{WAREHOUSE_CTES}, sites AS (
    SELECT DISTINCT {{'building_id': building_id, 'latitude': latitude, 'longitude': longitude}} AS site,
           {parse_coordinate("latitude")} AS latitude, {parse_coordinate("longitude")} AS longitude
    FROM affordable WHERE building_id IS NOT NULL
), near AS (
    SELECT site, complaint_category, resolution_time FROM sites a JOIN facts b ON {_LATITUDE_PREFILTER} WHERE {_HAVERSINE_DISTANCE} <= 150
)
SELECT site.building_id, site.latitude, site.longitude, count(complaint_category) AS requests,
       count(*) FILTER (complaint_category = 'HEAT_ISSUE') AS heat_requests,
       avg(resolution_time) AS mean_resolution_time
FROM sites LEFT JOIN near USING (site) WHERE sites.latitude IS NOT NULL GROUP BY site
"""

HOT_SPOTS = f"""
{WAREHOUSE_CTES}, cells AS ({_CELL_COUNTS}), near AS (
    SELECT a.*, count(*)::INTEGER AS near_cells, sum(b.requests)::BIGINT AS near_requests
    FROM cells a JOIN cells b ON {_ADJACENCY_CONDITION} GROUP BY ALL
)
SELECT near.*, CASE WHEN s > 0 AND near_cells < n THEN
       (near_requests - near_cells * m) / (s * sqrt((n * near_cells - near_cells * near_cells) / (n - 1)))
       END AS z_score
FROM near, (SELECT count(*) AS n, avg(requests) AS m, stddev_pop(requests) AS s FROM cells)
"""

ZONES = f"""
WITH RECURSIVE cells AS ({WAREHOUSE_CTES} {_CELL_COUNTS}),
dense AS (FROM cells QUALIFY 2 * requests * count(*) OVER () >= 3 * sum(requests) OVER ()),
reached AS (
    SELECT cell_x AS from_x, cell_y AS from_y, * FROM dense
    UNION
    SELECT from_x, from_y, b.* FROM reached a JOIN dense b ON {_ADJACENCY_CONDITION}
)
SELECT d.*, min(r.cell_x) AS zone_x, first(r.cell_y ORDER BY r.cell_x, r.cell_y) AS zone_y, count(*) AS zone_cells,
       sum(r.requests)::BIGINT AS zone_requests
FROM dense d JOIN reached r ON from_x = d.cell_x AND from_y = d.cell_y GROUP BY ALL
"""
