"""This package's queries restated in DuckDB SQL, as a second opinion for the tests.

They take the plain route, one join per borough figure and no stored state, where the jobs take a faster one.
"""

from collections.abc import Callable

from hearthlake.functions.duckdb_sql import (
    building_age,
    clean_borough,
    complaint_category,
    parse_coordinate,
    expand_borough,
    export_time,
    feed_time,
    landuse_category,
    lot_key,
    normalized_category,
    resolution_days,
    normalize_text,
    validation_category,
    parse_integer,
    parse_zip_code,
)
from hearthlake.sources.duckdb_sql import PAGE_RECORDS
from hearthlake.sources.feeds import COMPLAINTS, INSPECTIONS, Feed
from hearthlake.sources.schemas import COMPLAINT_FEED_FIELDS, INSPECTION_FEED_FIELDS


def _fields(names: tuple[str, ...]) -> str:
    return ", ".join(f"record ->> '{name}' AS {name}" for name in names)


BRONZE_RECORDS = f"""
SELECT *, record_at::DATE AS data_date FROM ({PAGE_RECORDS})
WHERE feed = 'inspections' OR feed = 'complaints' AND (record ->> 'agency') = 'HPD'
"""

DAILY_COMPLAINTS = f"""
SELECT data_date, {_fields(COMPLAINT_FEED_FIELDS)} FROM ({BRONZE_RECORDS})
WHERE feed = 'complaints' AND data_date = DATE '2025-11-11'
"""

DAILY_INSPECTIONS = f"""
SELECT data_date, {_fields(INSPECTION_FEED_FIELDS)} FROM ({BRONZE_RECORDS})
WHERE feed = 'inspections' AND data_date = DATE '2025-11-10'
"""

BACKFILL_COVERAGE = f"""
WITH runs AS (
    SELECT feed, run::DATE AS run_date, run::DATE - lag AS data_date
    FROM (VALUES ('complaints', 1), ('inspections', 2)) feeds(feed, lag),
         generate_series(DATE '2025-11-02', DATE '2025-11-16', INTERVAL 1 DAY) days(run)
)
SELECT feed, run_date, data_date, count(page_id) AS records, count(DISTINCT record ->> 'unique_key') AS distinct_keys
FROM runs LEFT JOIN ({BRONZE_RECORDS}) USING (feed, data_date)
GROUP BY ALL
"""

CAPPED_DAILY_ROWS = f"""
SELECT delivery_id, created_at::DATE AS data_date, unique_key,
       row_number() OVER (PARTITION BY data_date ORDER BY created_at, unique_key, delivery_id)::INTEGER AS row_no,
       count(*) OVER (PARTITION BY data_date) AS day_rows, day_rows > 1500 AS truncated
FROM (SELECT *, {feed_time("created_date")} AS created_at FROM complaint_feed WHERE agency = 'HPD')
WHERE created_at IS NOT NULL
QUALIFY row_no <= 1500
"""

VALIDATED_COMPLAINTS = f"""
SELECT c.unique_key, i.problem_id, i.bbl, (i.unique_key IS NOT NULL)::INTEGER AS validation,
       {validation_category("validation")} AS validation_category
FROM complaints c LEFT JOIN (FROM inspections WHERE unique_key <> '') i ON c.unique_key = i.unique_key
"""

MASTER = f"""
SELECT c.unique_key, created_date, closed_date, {export_time("created_date")} AS created_date_stand,
       {export_time("closed_date")} AS closed_date_stand, complaint_type, descriptor,
       {complaint_category("complaint_type")} AS complaint_category, status,
       (i.unique_key IS NOT NULL)::INTEGER AS validation, {expand_borough("c.borough")} AS borough,
       incident_zip, city, c.latitude, c.longitude, {lot_key("i.bbl")} AS bbl, tax_block, tax_lot, landuse,
       CASE WHEN l.bbl IS NOT NULL THEN {landuse_category("landuse")} END AS landuse_category,
       bldgclass, ownertype, ownername, lotarea, bldgarea, resarea, comarea, unitsres, unitstotal, numfloors,
       yearbuilt, yearalter1, yearalter2, zonedist1, overlay1,
       l.latitude AS latitude_pluto, l.longitude AS longitude_pluto
FROM (SELECT nullif(COLUMNS('.*'), '') AS "\\0" FROM complaints) c
LEFT JOIN (SELECT nullif(COLUMNS('.*'), '') AS "\\0" FROM inspections) i ON c.unique_key = i.unique_key
LEFT JOIN (SELECT nullif(COLUMNS('.*'), '') AS "\\0" FROM lots) l ON {lot_key("i.bbl")} = {lot_key("l.bbl")}
"""

MEASURED = f"""
SELECT * REPLACE ({parse_integer("yearbuilt")} AS yearbuilt), yearbuilt AS written_year,
       upper(borough) AS upper_borough,
       {resolution_days("created_date_stand", "closed_date_stand")} AS resolution_time,
       {building_age(parse_integer("master.yearbuilt"))} AS building_age
FROM ({MASTER}) master
"""

BOROUGH_VOLUME = f"""
SELECT borough, count(*) AS total_complaints, sum(validation)::BIGINT AS validated_complaints,
       avg(validation) AS validation_rate
FROM ({MASTER}) GROUP BY borough
"""

AFFORDABLE_SUPPLY = f"""
SELECT borough, count(*) AS total_projects, sum(units)::BIGINT AS total_affordable_units,
       avg(units) AS avg_units_per_project, row_number() OVER (ORDER BY borough NULLS FIRST)::INTEGER AS sort_no
FROM (SELECT nullif(borough, '') AS borough, {parse_integer("total_units")} AS units FROM affordable)
GROUP BY borough
"""

AVG_RESOLUTION = f"""
SELECT upper_borough AS borough, count(*) AS resolved_rows, avg(resolution_time) AS avg_resolution_time
FROM ({MEASURED}) WHERE resolution_time IS NOT NULL GROUP BY upper_borough
"""

AVG_BUILDING_AGE = f"""
SELECT upper_borough AS borough, count(building_age) AS rows_with_age, avg(building_age) AS avg_building_age
FROM ({MEASURED}) GROUP BY upper_borough
"""

TOP_CATEGORIES = f"""
SELECT upper_borough AS borough, complaint_category, count(*) AS row_count,
       row_number() OVER (PARTITION BY upper_borough ORDER BY row_count DESC, complaint_category)::INTEGER
           AS category_rank
FROM ({MEASURED}) GROUP BY upper_borough, complaint_category
QUALIFY category_rank <= 5
"""

SILVER = f"""
WITH supplied AS (
    SELECT m.* REPLACE (m.upper_borough AS borough), v.* EXCLUDE (borough), a.* EXCLUDE (borough)
    FROM ({MEASURED}) m
    LEFT JOIN ({BOROUGH_VOLUME}) v ON m.borough = v.borough
    LEFT JOIN ({AFFORDABLE_SUPPLY}) a ON m.upper_borough = upper(a.borough)
), means AS (
    SELECT borough, avg(resolution_time) AS avg_resolution_time, avg(building_age) AS avg_building_age
    FROM supplied GROUP BY borough
), ranks AS (
    SELECT borough, complaint_category,
           row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, complaint_category) AS place
    FROM supplied GROUP BY borough, complaint_category
)
SELECT borough, complaint_category, unique_key, created_date_stand AS created_date, closed_date_stand AS closed_date,
       complaint_type, status, validation, incident_zip, city, latitude, longitude, bbl, tax_block, tax_lot, landuse,
       landuse_category, bldgclass, lotarea, bldgarea, resarea, comarea, unitsres, unitstotal, numfloors, yearbuilt,
       yearalter1, yearalter2, total_complaints, validated_complaints, validation_rate, total_projects,
       total_affordable_units, avg_units_per_project, resolution_time, building_age, avg_resolution_time,
       CASE WHEN place <= 5 THEN 'Yes' ELSE 'No' END AS top5_complaint_in_borough, avg_building_age
FROM supplied LEFT JOIN means USING (borough) LEFT JOIN ranks USING (borough, complaint_category)
"""

GOLD = f"""
SELECT * REPLACE (
    coalesce(borough, 'Unknown') AS borough, coalesce(complaint_type, 'Unknown') AS complaint_type,
    coalesce(status, 'Unknown') AS status, coalesce(incident_zip, 'Unknown') AS incident_zip,
    coalesce(city, 'Unknown') AS city, coalesce(landuse, 'Unknown') AS landuse,
    coalesce(landuse_category, 'Unknown') AS landuse_category, coalesce(bldgclass, 'Unknown') AS bldgclass,
    coalesce(total_projects, 0) AS total_projects, coalesce(total_affordable_units, 0) AS total_affordable_units,
    coalesce(avg_units_per_project, 0) AS avg_units_per_project, coalesce(total_complaints, 0) AS total_complaints,
    coalesce(validated_complaints, 0) AS validated_complaints, coalesce(resolution_time, 0) AS resolution_time,
    coalesce(building_age, 0) AS building_age, coalesce(avg_resolution_time, 0) AS avg_resolution_time,
    coalesce(avg_building_age, 0) AS avg_building_age
), {validation_category("validation")} AS validation_category
FROM ({SILVER})
"""

LAYER_TOTALS = f"""
SELECT layer, borough, count(*) AS row_count, count(DISTINCT unique_key) AS requests,
       sum(validation)::BIGINT AS validated_rows, sum(resolution_time)::BIGINT AS resolution_days_sum,
       sum(building_age)::BIGINT AS building_age_sum
FROM (SELECT 'silver' AS layer, * FROM ({SILVER}) UNION ALL BY NAME SELECT 'gold' AS layer, * FROM ({GOLD}))
GROUP BY ALL
"""

PUBLISHED_COLUMNS = f"""
WITH silver AS ({SILVER}),
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM silver) ON COLUMNS(*) INTO NAME column_name VALUE non_null_rows),
described AS (SELECT row_number() OVER ()::INTEGER AS column_no, * FROM (DESCRIBE FROM ({SILVER})))
SELECT 'transformed_transformed_data' AS table_name, column_no, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM silver) AS row_count, non_null_rows
FROM described JOIN filled USING (column_name)
"""

YEARLY_REPORT = f"""
SELECT borough, landuse_category, year(created_date)::INTEGER AS created_year, count(*) AS row_count,
       sum(validation)::BIGINT AS validated_rows, count(resolution_time) AS resolved_rows,
       avg(resolution_time) AS mean_resolution_time
FROM ({SILVER}) GROUP BY ALL
"""

SINGLE_FILE_TOTALS = f"""
SELECT borough, validation_category, count(*) AS row_count, count(DISTINCT unique_key) AS requests,
       1::BIGINT AS data_files
FROM ({GOLD}) GROUP BY ALL
"""

WAREHOUSE_TOTALS = f"""
SELECT borough, validation_category, count(*) AS row_count, count(DISTINCT unique_key) AS requests,
       sum(resolution_time)::BIGINT AS resolution_days_sum
FROM ({GOLD}) GROUP BY ALL
"""

KPI_CUBE = f"""
SELECT borough, complaint_category, landuse_category, count(*) AS row_count, count(DISTINCT unique_key) AS requests,
       avg(validation) AS validation_rate, avg(resolution_time) AS mean_resolution_time
FROM ({GOLD}) GROUP BY CUBE (borough, complaint_category, landuse_category) HAVING count(*) > 0
"""

DASHBOARD_EXTRACTS = f"""
SELECT CASE WHEN grouping(zip) = 1 THEN 'complaint_overview' ELSE 'building_conditions' END AS dashboard,
       borough, complaint_category, month_start, count(*) AS row_count, sum(validation)::BIGINT AS validated_rows,
       count(days) AS resolved_rows, coalesce(sum(days), 0)::BIGINT AS resolution_days_sum,
       zip, landuse_category, age_from
FROM (
    SELECT *, date_trunc('month', created_date)::DATE AS month_start,
           coalesce({parse_zip_code("incident_zip")}, 'Unknown') AS zip,
           CASE WHEN yearbuilt BETWEEN 1600 AND 2025 THEN building_age // 25 * 25 END AS age_from,
           {resolution_days("created_date", "closed_date")} AS days
    FROM ({GOLD})
)
GROUP BY GROUPING SETS ((borough, complaint_category, month_start), (borough, zip, landuse_category, age_from))
"""

COMPLAINT_FACTS = f"""
SELECT unique_key, created_at, closed_at, {resolution_days("created_at", "closed_at")} AS resolution_time,
       complaint_category, borough, zip, address, latitude, longitude, coalesce(validation, 0) AS validation, lot_key
FROM (
    SELECT DISTINCT unique_key, {export_time("created_date")} AS created_at, {export_time("closed_date")} AS closed_at,
           {normalized_category("complaint_type")} AS complaint_category, {clean_borough("borough")} AS borough,
           {parse_zip_code("incident_zip")} AS zip, {normalize_text("incident_address")} AS address,
           {parse_coordinate("latitude")} AS latitude, {parse_coordinate("longitude")} AS longitude
    FROM complaints
)
LEFT JOIN (
    SELECT unique_key, 1 AS validation, min({lot_key("bbl")}) AS lot_key FROM inspections GROUP BY unique_key
) USING (unique_key)
"""

LOT_DIMENSION = f"""
SELECT * FROM (
    SELECT {lot_key("bbl")} AS lot_key, {clean_borough("borough")} AS borough, {parse_zip_code("postcode")} AS zip,
           {normalize_text("address")} AS address,
           {normalize_text("replace(replace(ownername, '.', ''), ',', '')")} AS owner_name,
           {landuse_category("landuse")} AS landuse_category, CASE WHEN homes >= 0 THEN homes END AS units,
           CASE WHEN built BETWEEN 1600 AND 2025 THEN built END AS yearbuilt,
           {parse_coordinate("latitude")} AS latitude, {parse_coordinate("longitude")} AS longitude
    FROM (SELECT *, {parse_integer("unitsres")} AS homes, {parse_integer("yearbuilt")} AS built FROM lots)
)
QUALIFY row_number() OVER (
    PARTITION BY lot_key
    ORDER BY borough, zip, address, owner_name, landuse_category, units, yearbuilt, latitude, longitude
) = 1
"""

CORRECTED_GOLD = f"""
WITH joined AS (
    SELECT f.*, landuse_category, units, {building_age("yearbuilt")} AS building_age
    FROM ({COMPLAINT_FACTS}) f LEFT JOIN ({LOT_DIMENSION}) USING (lot_key)
), figures AS (
    SELECT borough, count(*) AS total, avg(validation) AS rate, avg(resolution_time) AS days, avg(building_age) AS age
    FROM joined GROUP BY borough
), ranks AS (
    SELECT borough, complaint_category,
           row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, complaint_category) AS place
    FROM joined GROUP BY borough, complaint_category
), supply AS (
    SELECT {clean_borough("borough")} AS borough, count(*) AS projects, sum({parse_integer("total_units")}) AS homes
    FROM affordable GROUP BY 1
)
SELECT unique_key, coalesce(borough, 'Unknown') AS borough, complaint_category, validation,
       coalesce(resolution_time, 0) AS resolution_time, coalesce(landuse_category, 'Unknown') AS landuse_category,
       coalesce(units, 0) AS units, coalesce(building_age, 0) AS building_age, coalesce(total, 0) AS total_complaints,
       coalesce(rate, 0) AS validation_rate, coalesce(days, 0) AS avg_resolution_time,
       coalesce(age, 0) AS avg_building_age, CASE WHEN place <= 5 THEN 'Yes' ELSE 'No' END AS top5_complaint_in_borough,
       coalesce(projects, 0) AS total_projects, coalesce(homes, 0)::BIGINT AS total_affordable_units,
       {validation_category("validation")} AS validation_category
FROM joined LEFT JOIN figures USING (borough) LEFT JOIN supply USING (borough)
LEFT JOIN ranks USING (borough, complaint_category)
"""

MASTER_FROM_FEEDS = f"""
WITH requests AS (
    FROM complaint_feed QUALIFY row_number() OVER (
        PARTITION BY unique_key
        ORDER BY {feed_time("resolution_action_updated_date")} DESC NULLS LAST, fetched_at DESC, delivery_id DESC
    ) = 1
), problems AS (
    FROM inspection_feed QUALIFY row_number() OVER (
        PARTITION BY problem_id
        ORDER BY {feed_time("problem_status_date")} DESC NULLS LAST, fetched_at DESC, delivery_id DESC
    ) = 1
)
SELECT unique_key, problem_id, {feed_time("created_date")} AS created_at, {feed_time("closed_date")} AS closed_at,
       {complaint_category("complaint_type")} AS complaint_category, {expand_borough("requests.borough")} AS borough,
       (problem_id IS NOT NULL)::INTEGER AS validation, {lot_key("problems.bbl")} AS bbl,
       CASE WHEN lots.bbl IS NOT NULL THEN {landuse_category("landuse")} END AS landuse_category,
       {parse_integer("yearbuilt")} AS yearbuilt
FROM requests LEFT JOIN problems USING (unique_key) LEFT JOIN lots ON {lot_key("problems.bbl")} = {lot_key("lots.bbl")}
"""

CURRENT_COMPLAINTS = f"""
WITH versions AS (
    SELECT unique_key, {export_time("created_date")} AS created_at, {export_time("closed_date")} AS closed_at,
           {export_time("resolution_action_updated_date")} AS updated_at, status, complaint_type, borough,
           false AS from_feed, NULL::TIMESTAMP AS fetched_at, NULL::BIGINT AS delivery_id
    FROM complaints
    UNION ALL
    SELECT unique_key, {feed_time("created_date")}, {feed_time("closed_date")},
           {feed_time("resolution_action_updated_date")}, status, complaint_type, borough, true, fetched_at, delivery_id
    FROM complaint_feed
)
SELECT unique_key, created_at, closed_at, updated_at, status, complaint_type, borough,
       CASE WHEN NOT from_feed THEN 'kept' WHEN unique_key IN (SELECT unique_key FROM complaints) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY unique_key ORDER BY updated_at DESC NULLS LAST, from_feed DESC, fetched_at DESC, delivery_id DESC
) = 1
"""

CURRENT_BOROUGH_PROFILE = f"""
SELECT borough, count(*) AS total_complaints, sum(validation)::BIGINT AS validated_complaints,
       avg(validation) AS validation_rate, count(days) AS resolved_complaints, avg(days) AS avg_resolution_time
FROM (
    SELECT {clean_borough("borough")} AS borough, {resolution_days("created_at", "closed_at")} AS days,
           (seen.unique_key IS NOT NULL)::INTEGER AS validation
    FROM ({CURRENT_COMPLAINTS}) requests
    LEFT JOIN (SELECT unique_key FROM inspections UNION SELECT unique_key FROM inspection_feed) seen
        ON requests.unique_key = seen.unique_key
)
GROUP BY borough
"""

STATUS_HISTORY = f"""
WITH versions AS (
    SELECT unique_key, upper(status) AS status, valid_from
    FROM (SELECT *, {feed_time("resolution_action_updated_date")} AS valid_from FROM complaint_feed)
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, valid_from ORDER BY fetched_at DESC, delivery_id DESC) = 1
), changes AS (
    FROM versions WINDOW in_order AS (PARTITION BY unique_key ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT unique_key, (row_number() OVER in_order)::INTEGER AS version_no, status, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY unique_key ORDER BY valid_from)
"""

STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS changes,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) / 3.6e9) AS mean_hours
FROM (
    SELECT *, status AS from_status, lead(status) OVER (PARTITION BY unique_key ORDER BY version_no) AS to_status
    FROM ({STATUS_HISTORY})
)
WHERE NOT is_current GROUP BY ALL
"""


def _merged(feed: Feed, deliveries: str, times: tuple[str, ...]) -> str:
    """An export with the winning version of each record, and each of its `times` read as `<time>_read`."""

    def versions(read_time: Callable[[str], str]) -> str:
        return ", ".join(
            [*feed.fields, *(f"{read_time(name)} AS {name}_read" for name in times)]
        )

    return f"""
    FROM (
        SELECT {versions(export_time)}, NULL AS fetched_at, NULL AS delivery_id FROM main.{feed.name}
        UNION ALL SELECT {versions(feed_time)}, fetched_at, delivery_id FROM {deliveries}
    )
    QUALIFY row_number() OVER (
        PARTITION BY {feed.key_field}
        ORDER BY {feed.version_field}_read DESC NULLS LAST, fetched_at DESC NULLS LAST, delivery_id DESC
    ) = 1
    """


_GOLD_FROM_PARSED_TIMES = GOLD.replace(
    export_time("created_date"), "created_date_read::TIMESTAMP"
).replace(export_time("closed_date"), "closed_date_read::TIMESTAMP")

DAILY_GOLD = f"""
WITH complaints AS (
    SELECT COLUMNS('.*')::VARCHAR AS "\\0"
    FROM ({_merged(COMPLAINTS, "complaint_feed", ("created_date", "closed_date", COMPLAINTS.version_field))})
), inspections AS (
    SELECT unique_key, bbl FROM ({_merged(INSPECTIONS, "inspection_feed", (INSPECTIONS.version_field,))})
)
FROM ({_GOLD_FROM_PARSED_TIMES})
"""

CORE_TOTALS = f"""
SELECT f.borough, landuse_category, count(*) AS requests, sum(validation)::BIGINT AS validated_requests,
       sum(resolution_time)::BIGINT AS resolution_days_sum, count(DISTINCT l.lot_key) AS lot_count,
       coalesce(sum(m.n), 0)::BIGINT AS master_rows, coalesce(sum(h.n), 0)::BIGINT AS status_periods
FROM ({COMPLAINT_FACTS}) f
LEFT JOIN ({LOT_DIMENSION}) l ON f.lot_key = l.lot_key
LEFT JOIN (SELECT unique_key, count(*) AS n FROM ({MASTER}) GROUP BY ALL) m ON m.unique_key = f.unique_key
LEFT JOIN (SELECT unique_key, count(*) AS n FROM ({STATUS_HISTORY}) GROUP BY ALL) h
    ON h.unique_key = nullif(f.unique_key, '')
GROUP BY ALL
"""

CATALOG_TOTALS = f"""
SELECT table_name, NULL::DATE AS data_date, count(*) AS row_count, count(DISTINCT unique_key) AS distinct_keys
FROM (SELECT unnest(['transformed_transformed_data', 'gold']) AS table_name, unique_key FROM ({SILVER})) GROUP BY ALL
UNION ALL SELECT 'bronze_' || feed, data_date, records, distinct_keys FROM ({BACKFILL_COVERAGE}) WHERE records > 0
"""
