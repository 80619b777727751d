"""This package's queries restated in DuckDB SQL, as a second opinion for the tests."""

from hearthlake.functions.duckdb_sql import (
    parse_export_date,
    export_time,
    lot_key,
    parse_integer,
    parse_zip_code,
)
from hearthlake.plans.duckdb_sql import COMPLAINT_FACTS, LOT_DIMENSION

WAREHOUSE_CTES = f"WITH facts AS ({COMPLAINT_FACTS}), lot_rows AS ({LOT_DIMENSION})"

MONTHLY_TREND = f"""
{WAREHOUSE_CTES}, months AS (
    SELECT borough, complaint_category, date_trunc('month', created_at)::DATE AS month_start, count(*) AS requests
    FROM facts WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       coalesce(max(e.requests) FILTER (e.month_start = m.month_start - INTERVAL 1 YEAR), 0) AS prior_year_requests,
       (m.requests - prior_year_requests) / nullif(prior_year_requests, 0) AS yoy_change,
       (sum(e.requests) FILTER (e.month_start > m.month_start - INTERVAL 1 YEAR))::BIGINT AS trailing_year_requests
FROM months m JOIN months e
    ON e.borough IS NOT DISTINCT FROM m.borough AND e.complaint_category = m.complaint_category
    AND e.month_start <= m.month_start
GROUP BY m.borough, m.complaint_category, m.month_start, m.requests
"""

DAILY_SPIKES = f"""
{WAREHOUSE_CTES}, days AS (
    SELECT zip, created_at::DATE AS created_day, count(*) AS requests
    FROM facts WHERE zip IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.requests), 0) / 28 AS baseline, d.requests / nullif(baseline, 0) AS spike_ratio
FROM days d LEFT JOIN days e ON e.zip = d.zip AND e.created_day BETWEEN d.created_day - 28 AND d.created_day - 1
GROUP BY d.zip, d.created_day, d.requests
HAVING d.requests >= 5 AND 28 * d.requests > 3 * coalesce(sum(e.requests), 0)
"""

OPEN_BACKLOG = f"""
{WAREHOUSE_CTES}, sound AS (
    SELECT borough, created_at::DATE AS opened_on, closed_at::DATE AS closed_on
    FROM facts WHERE coalesce(closed_at, created_at) >= created_at
), days AS (
    SELECT unnest(generate_series(min(opened_on), DATE '2025-07-31', INTERVAL 1 DAY))::DATE AS report_day FROM sound
)
SELECT borough, report_day, count(*) FILTER (opened_on = report_day) AS opened,
       count(*) FILTER (closed_on = report_day) AS closed,
       count(*) FILTER (opened_on <= report_day AND coalesce(closed_on > report_day, true)) AS backlog
FROM sound, days GROUP BY ALL
"""

RESOLUTION_PERCENTILES = f"""
{WAREHOUSE_CTES}
SELECT borough, complaint_category, resolved, days[(50 * resolved + 99) // 100] AS p50_days,
       days[(90 * resolved + 99) // 100] AS p90_days, days[(99 * resolved + 99) // 100] AS p99_days,
       days[resolved] AS max_days
FROM (
    SELECT borough, complaint_category, count(*) AS resolved, list(resolution_time ORDER BY resolution_time) AS days
    FROM facts WHERE resolution_time IS NOT NULL GROUP BY ALL
)
"""

SORTED_HOURS_PER_ZIP = f"""
{WAREHOUSE_CTES}
SELECT zip, list_sort(list((epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9)) AS hours
FROM facts WHERE resolution_time IS NOT NULL GROUP BY zip
"""

SURVIVAL_CURVE = f"""
{WAREHOUSE_CTES}, watched AS (
    SELECT complaint_category, coalesce(closed_at < DATE '2025-08-01', false) AS has_closed,
           CASE WHEN has_closed THEN resolution_time ELSE DATE '2025-07-31' - created_at::DATE END::INTEGER AS days
    FROM facts WHERE created_at < DATE '2025-08-01' AND coalesce(closed_at >= created_at, true)
), steps AS (
    SELECT complaint_category, days_open, count(*) AS at_risk,
           count(*) FILTER (has_closed AND days = days_open) AS closed
    FROM (SELECT DISTINCT complaint_category, days AS days_open FROM watched WHERE has_closed)
    JOIN watched USING (complaint_category)
    WHERE days >= days_open GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY complaint_category ORDER BY days_open) AS share_open
FROM steps
"""

EXACT_DISTINCT_ADDRESSES = f"""
{WAREHOUSE_CTES}
SELECT ['borough_month', 'borough', 'month', 'all'][grouping(borough, month_start) + 1] AS grain, borough,
       month_start, count(*) AS requests, count(DISTINCT (zip, address)) AS addresses
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month_start FROM facts)
WHERE zip IS NOT NULL AND address IS NOT NULL AND created_at IS NOT NULL
GROUP BY CUBE (borough, month_start) HAVING count(*) > 0
"""

HEAVY_HITTERS = f"""
{WAREHOUSE_CTES}
SELECT zip, address, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM facts WHERE zip IS NOT NULL AND address IS NOT NULL GROUP BY zip, address
QUALIFY 1000 * estimated_requests >= total_requests
"""

HEAT_EPISODES = f"""
{WAREHOUSE_CTES}, gaps AS (
    SELECT zip, address, created_at,
           epoch(created_at - lag(created_at) OVER (PARTITION BY zip, address ORDER BY created_at)) AS gap
    FROM facts
    WHERE complaint_category = 'HEAT_ISSUE' AND zip IS NOT NULL AND address IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 48 * 3600) OVER (PARTITION BY zip, address ORDER BY created_at) AS episode
    FROM gaps
)
SELECT zip, address, episode::INTEGER AS episode_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS requests
FROM numbered GROUP BY ALL
"""

_NORMALIZED_ADDRESS = """
    regexp_replace(address, '[^ ]*$', '') || CASE split_part(address, ' ', -1)
        WHEN 'ST' THEN 'STREET' WHEN 'AVE' THEN 'AVENUE' WHEN 'RD' THEN 'ROAD' WHEN 'PL' THEN 'PLACE'
        WHEN 'BLVD' THEN 'BOULEVARD' WHEN 'LN' THEN 'LANE' ELSE split_part(address, ' ', -1) END
"""

# DuckDB counts edits in bytes, so this holds for addresses in ASCII.
ADDRESS_LINKS = f"""
{WAREHOUSE_CTES}, candidates AS (
    SELECT unique_key, l.lot_key, levenshtein(f.spelled, l.spelled)::INTEGER AS edit_distance
    FROM (SELECT *, {_NORMALIZED_ADDRESS} AS spelled FROM facts WHERE lot_key IS NULL) f
    JOIN (SELECT *, {_NORMALIZED_ADDRESS} AS spelled FROM lot_rows) l
        ON f.zip = l.zip AND split_part(f.spelled, ' ', 1) = split_part(l.spelled, ' ', 1)
)
SELECT unique_key, min(lot_key) AS lot_key, edit_distance, count(*) AS tied_lots
FROM candidates WHERE edit_distance <= 2 GROUP BY unique_key, edit_distance
QUALIFY edit_distance = min(edit_distance) OVER (PARTITION BY unique_key)
"""

_LOT_REQUEST_STATS = """
    SELECT * FROM lot_rows LEFT JOIN (
        SELECT lot_key, count(*) AS filed, count(resolution_time) AS resolved, sum(resolution_time) AS days
        FROM facts GROUP BY lot_key
    ) USING (lot_key)
"""

LANDUSE_AGE_RATES = f"""
{WAREHOUSE_CTES}
SELECT *, 100 * requests / nullif(units, 0) AS requests_per_100_units
FROM (
    SELECT landuse_category, yearbuilt // 10 * 10 AS decade_built, count(*) AS lot_count,
           count(filed) AS lots_with_requests, coalesce(sum(units), 0)::BIGINT AS units,
           coalesce(sum(filed), 0)::BIGINT AS requests
    FROM ({_LOT_REQUEST_STATS}) GROUP BY ALL
)
"""

WORST_LOTS = f"""
{WAREHOUSE_CTES}
SELECT lot_key, l.borough,
       row_number() OVER (PARTITION BY l.borough ORDER BY count(*) DESC, lot_key)::INTEGER AS lot_rank,
       l.address, units, count(*) AS requests, count(*) FILTER (closed_at IS NULL) AS open_requests,
       first(complaint_category ORDER BY alike DESC, complaint_category) AS top_category
FROM (SELECT *, count(*) OVER (PARTITION BY lot_key, complaint_category) AS alike FROM facts)
JOIN lot_rows l USING (lot_key)
GROUP BY lot_key, l.borough, l.address, units
QUALIFY lot_rank <= 20
"""

CATEGORY_COOCCURRENCE = f"""
{WAREHOUSE_CTES}, held AS (
    SELECT (lot_key, date_trunc('month', created_at)) AS lot_month, complaint_category AS category
    FROM facts WHERE lot_key IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS months FROM held)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS both_count, a.months AS a_count,
       b.months AS b_count, count(*) * (SELECT count(DISTINCT lot_month) FROM held) / (a.months * b.months) AS lift
FROM counted a JOIN counted b ON a.lot_month = b.lot_month AND a.category < b.category
GROUP BY a.category, b.category, a.months, b.months
"""

REPEAT_COMPLAINTS = f"""
{WAREHOUSE_CTES}, closings AS (
    SELECT lot_key, complaint_category, closed_at, min(unique_key) AS previous_key
    FROM facts WHERE resolution_time IS NOT NULL GROUP BY ALL
)
SELECT unique_key, f.lot_key, f.complaint_category, previous_key, epoch(created_at - c.closed_at)::BIGINT AS gap_seconds
FROM (FROM facts WHERE lot_key IS NOT NULL AND created_at IS NOT NULL) f
ASOF JOIN closings c
    ON f.lot_key = c.lot_key AND f.complaint_category = c.complaint_category AND created_at > c.closed_at
WHERE gap_seconds <= 720 * 3600
"""

BEFORE_AND_AFTER_COMPLETION = f"""
{WAREHOUSE_CTES}, completions AS (
    SELECT {lot_key("bbl")} AS lot_key, min({parse_export_date("building_completion_date")}) AS completed_on
    FROM affordable WHERE bbl IS NOT NULL GROUP BY 1 HAVING completed_on IS NOT NULL
)
SELECT lot_key, completed_on,
       count(*) FILTER (created_at::DATE BETWEEN completed_on - 365 AND completed_on - 1) AS requests_before,
       count(*) FILTER (created_at::DATE BETWEEN completed_on AND completed_on + 364) AS requests_after,
       completed_on - 365 >= DATE '2021-08-01' AND completed_on + 364 <= DATE '2025-07-31' AS fully_observed
FROM completions LEFT JOIN facts USING (lot_key) GROUP BY lot_key, completed_on
"""

PRIORITY_ZONES = f"""
SELECT *, row_number() OVER (
    PARTITION BY borough_digit ORDER BY open_emergencies DESC, open_problems DESC, zone
)::INTEGER AS priority
FROM (
    SELECT lot_key[1:6] AS zone, lot_key[1] AS borough_digit, count(*) AS open_problems,
           count(*) FILTER (upper(problem_type) IN ('EMERGENCY', 'IMMEDIATE EMERGENCY')) AS open_emergencies,
           count(DISTINCT lot_key) AS lots_affected, max(DATE '2025-08-01' - received_at::DATE)::INTEGER AS oldest_days
    FROM (
        SELECT DISTINCT *, {lot_key("bbl")} AS lot_key, {export_time("received_date")} AS received_at FROM inspections
    )
    WHERE upper(problem_status) = 'OPEN' AND received_at < DATE '2025-08-01'
        AND lot_key IN (SELECT {lot_key("bbl")} FROM lots)
    GROUP BY ALL
)
"""

OWNER_PORTFOLIOS = f"""
{WAREHOUSE_CTES}
SELECT owner_name, count(*) AS lot_count, coalesce(sum(r.units), 0)::BIGINT AS units,
       coalesce(sum(filed), 0)::BIGINT AS requests, requests / nullif(sum(r.units), 0) AS requests_per_unit,
       sum(days) / nullif(sum(resolved), 0) AS mean_resolution_time, rank() OVER (ORDER BY requests DESC) AS owner_rank
FROM ({_LOT_REQUEST_STATS}) r WHERE owner_name IS NOT NULL GROUP BY owner_name
"""


def _subsidised_units_sql(key: str, site: str) -> str:
    homes = parse_integer("total_units")
    return f"SELECT {site} AS {key}, sum({homes}) AS subsidised FROM (SELECT DISTINCT * FROM affordable) GROUP BY 1"


_SCORE = """
    100 * (40 / (1 + requests_per_unit) + 25 * affordable_share + coalesce(25 * 14 / (14 + mean_resolution_time), 0)
           + coalesce(10 * 75 / (75 + {age}), 0))
        / (65 + if(mean_resolution_time IS NULL, 0, 25) + if({age} IS NULL, 0, 10))
"""

LOT_SCORES = f"""
{WAREHOUSE_CTES}
SELECT *, {_SCORE.format(age="building_age")} AS score
FROM (
    SELECT lot_key, coalesce(filed, 0) / units AS requests_per_unit, days / nullif(resolved, 0) AS mean_resolution_time,
           2025 - yearbuilt AS building_age, least(greatest(coalesce(subsidised, 0) / units, 0), 1) AS affordable_share
    FROM ({_LOT_REQUEST_STATS}) LEFT JOIN ({_subsidised_units_sql("lot_key", lot_key("bbl"))}) USING (lot_key)
    WHERE units > 0
)
"""

ZIP_SCORES = f"""
{WAREHOUSE_CTES}
SELECT *, {_SCORE.format(age="NULL")} AS score, rank() OVER (ORDER BY score DESC)::INTEGER AS zip_rank
FROM (
    SELECT zip, units, coalesce(filed, 0) / units AS requests_per_unit, mean_resolution_time,
           least(greatest(coalesce(subsidised, 0) / units, 0), 1) AS affordable_share
    FROM (SELECT zip, sum(units)::BIGINT AS units FROM lot_rows WHERE zip IS NOT NULL GROUP BY zip)
    LEFT JOIN (
        SELECT zip, count(*) AS filed, avg(resolution_time) AS mean_resolution_time FROM facts GROUP BY zip
    ) USING (zip)
    LEFT JOIN ({_subsidised_units_sql("zip", parse_zip_code("postcode"))}) USING (zip)
    WHERE units > 0
)
"""
