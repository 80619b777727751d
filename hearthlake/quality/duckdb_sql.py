"""DuckDB SQL reference implementations of this package's queries, used to cross-check results in tests."""

from hearthlake.functions.duckdb_sql import (
    clean_borough,
    parse_coordinate,
    expand_borough,
    export_time,
    feed_time,
    lot_key,
    normalized_category,
)
from hearthlake.plans.duckdb_sql import MASTER, MEASURED, SILVER, VALIDATED_COMPLAINTS
from hearthlake.sources.duckdb_sql import VALID_PAGES, PAGE_RECORDS
from hearthlake.sources.schemas import EXPORT_COLUMNS


def _union_over_exports(query_template: str) -> str:
    return " UNION ALL ".join(
        query_template.format(export=export) for export in EXPORT_COLUMNS
    )


_CELLS = _union_over_exports(
    "SELECT '{export}' AS source, * FROM {export} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"
)

COLUMN_PROFILE = f"""
SELECT source, column_name, sum(times)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(times) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT *, count(*) AS times FROM ({_CELLS}) GROUP BY ALL)
GROUP BY ALL
"""

BOROUGH_SPELLINGS = f"""
SELECT source, borough AS raw_borough, {expand_borough("borough")} AS aliased, upper(aliased) AS join_key,
       {clean_borough("borough")} AS cleaned, count(*) AS row_count
FROM ({_union_over_exports("SELECT '{export}' AS source, borough FROM {export}")})
GROUP BY source, borough
"""

QUARANTINE_REASONS = f"""
WITH read AS (
    SELECT *, {export_time("created_date")} AS created_at, {export_time("closed_date")} AS closed_at FROM complaints
)
SELECT unique_key, 'bad_created' AS reason FROM read WHERE created_at IS NULL
UNION SELECT unique_key, 'bad_closed' FROM read WHERE closed_date <> '' AND closed_at IS NULL
UNION SELECT unique_key, 'closed_before_created' FROM read WHERE closed_at < created_at
UNION SELECT unique_key, 'no_point' FROM read WHERE {parse_coordinate("latitude")} IS NULL
UNION SELECT unique_key, 'unknown_borough' FROM read
      WHERE coalesce({clean_borough("borough")}, '')
          NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
"""


def _rows_per_request(subquery: str, count_alias: str) -> str:
    return f"(SELECT coalesce(unique_key, '') AS unique_key, count(*) AS {count_alias} FROM ({subquery}) GROUP BY 1)"


JOIN_FANOUT = f"""
SELECT * FROM {_rows_per_request("FROM complaints", "export_rows")}
JOIN {_rows_per_request(VALIDATED_COMPLAINTS, "validated_rows")} USING (unique_key)
JOIN {_rows_per_request(MASTER, "master_rows")} USING (unique_key)
JOIN {_rows_per_request(SILVER, "silver_rows")} USING (unique_key)
WHERE silver_rows > 1
"""

ORPHAN_INSPECTIONS = f"""
SELECT * FROM (
    SELECT DISTINCT problem_id, unique_key, {lot_key("bbl")} AS lot_key,
           EXISTS (FROM complaints c WHERE c.unique_key = i.unique_key) AS has_complaint,
           EXISTS (FROM lots l WHERE {lot_key("l.bbl")} = {lot_key("i.bbl")}) AS has_lot
    FROM inspections i
)
WHERE NOT (has_complaint AND has_lot)
"""

AGENCY_DISAGREEMENTS = f"""
SELECT unique_key, count(*) AS problems, count(*) FILTER (upper(problem_status) = 'OPEN') AS open_problems,
       count(*) FILTER ({clean_borough("i.borough")} <> {clean_borough("c.borough")}) > 0 AS borough_conflict,
       count(*) FILTER (upper(status) = 'CLOSED' AND upper(problem_status) = 'OPEN') > 0 AS closed_but_open,
       count(*) FILTER (upper(status) <> 'CLOSED' AND upper(problem_status) = 'CLOSE') = count(*) AS open_but_closed
FROM (SELECT DISTINCT * FROM complaints) c JOIN (SELECT DISTINCT * FROM inspections) i USING (unique_key)
GROUP BY unique_key
HAVING borough_conflict OR closed_but_open OR open_but_closed
"""

CORRECTION_IMPACT = f"""
WITH measured AS ({MEASURED}), corrected AS (
    SELECT * REPLACE (
        {normalized_category("complaint_type")} AS complaint_category,
        CASE WHEN yearbuilt BETWEEN 1600 AND 2025 THEN building_age END AS building_age
    )
    FROM measured
    QUALIFY row_number() OVER (
        PARTITION BY unique_key
        ORDER BY bbl, tax_block, tax_lot, landuse, bldgclass, ownertype, ownername, lotarea, bldgarea, resarea,
                 comarea, unitsres, unitstotal, numfloors, written_year
    ) = 1
)
SELECT {clean_borough("borough")} AS borough, basis, count(*) AS row_count,
       count(*) FILTER (complaint_category = 'OTHER') AS uncategorized_rows, avg(validation) AS validation_rate,
       avg(resolution_time) AS avg_resolution_time, avg(building_age) AS avg_building_age
FROM (SELECT 'published' AS basis, * FROM measured UNION ALL SELECT 'corrected', * FROM corrected)
GROUP BY 1, 2
"""

PAGE_VERDICTS = rf"""
SELECT page_id, feed,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'no_body'
            WHEN records IS NULL THEN 'malformed' WHEN records = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       records, CASE WHEN records > 0 THEN nullif(original, page_id) END AS repeat_of
FROM feed_pages LEFT JOIN (
    SELECT page_id, len(records) AS records,
           first_value(page_id) OVER (PARTITION BY feed, body ORDER BY fetched_at, page_id) AS original
    FROM ({VALID_PAGES})
) USING (page_id)
"""

SCHEMA_DRIFT = f"""
WITH dated AS (
    SELECT feed, fetched_at::DATE AS fetch_date, record, count(*) OVER (PARTITION BY feed, fetch_date) AS records
    FROM ({PAGE_RECORDS})
), keys AS (
    SELECT feed, fetch_date, entry.key AS field_name, records,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'number' ELSE lower(entry.type) END AS kind
    FROM dated, json_each(record) entry
)
SELECT feed, fetch_date, field_name, records, count(*) AS present_records,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_types,
       fetch_date = min(fetch_date) OVER (PARTITION BY feed, field_name) AS is_new
FROM keys GROUP BY feed, fetch_date, field_name, records
"""

LAG_COVERAGE = f"""
WITH firsts AS (
    SELECT 'complaints' AS feed, 1 AS allowed, fetched_at::DATE - ({feed_time("created_date")})::DATE AS lag
    FROM complaint_feed QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at, delivery_id) = 1
    UNION ALL
    SELECT 'inspections', 2, fetched_at::DATE - ({feed_time("received_date")})::DATE
    FROM inspection_feed QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY fetched_at, delivery_id) = 1
)
SELECT feed, lag::INTEGER AS lag_days, count(*) AS records, covered_share, lag <= allowed AS within_lag
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag) AS covered_share FROM firsts WHERE lag IS NOT NULL)
GROUP BY ALL
"""
