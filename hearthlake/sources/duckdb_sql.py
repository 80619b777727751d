"""DuckDB SQL equivalents of this package's queries, used as reference implementations in tests."""

from hearthlake.functions.duckdb_sql import feed_time

VALID_PAGES = """
SELECT * FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
              THEN json_extract(body, '$[*]') END END AS records
    FROM feed_pages WHERE http_status = 200
)
WHERE len(list_filter(records, lambda record: json_type(record) IS DISTINCT FROM 'OBJECT')) = 0
"""

PAGE_RECORDS = f"""
SELECT *, {feed_time("dated_by")} AS record_at
FROM (
    SELECT *, CASE feed WHEN 'complaints' THEN record ->> 'created_date'
                        WHEN 'inspections' THEN record ->> 'received_date' END AS dated_by
    FROM (
        SELECT page_id, feed, fetched_at, unnest(records) AS record,
               generate_subscripts(records, 1)::INTEGER AS record_no
        FROM ({VALID_PAGES})
    )
)
"""

SCANNED_FEED = f"""
SELECT page_id, record_no, feed, record_at, record ->> 'unique_key' AS unique_key,
       record ->> 'problem_id' AS problem_id, record ->> 'agency' AS agency,
       record ->> 'complaint_type' AS complaint_type, record ->> 'descriptor' AS descriptor,
       record ->> 'incident_zip' AS incident_zip, record ->> 'borough' AS borough, record ->> 'bbl' AS bbl
FROM ({PAGE_RECORDS})
"""
