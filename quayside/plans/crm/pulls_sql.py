"""DuckDB reference queries for the jobs in ``pulls``."""

from quayside.plans.shared_sql import PAGES_CTE, json_field_sql

PAGINATION_CTE = f"""RECURSIVE {PAGES_CTE}, answers AS (
    SELECT pull_id, page_id, start_offset, has_data, is_empty, json_array_length(doc, '$.data') AS size,
           has_data AND {json_field_sql("doc", "additional_data.pagination.more_items_in_collection", "boolean")} IS TRUE
               AS goes_on,
           {json_field_sql("doc", "additional_data.pagination.next_start", "bigint")} AS next_start
    FROM landed_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, start_offset)
), walked AS (
    SELECT * FROM answers WHERE start_offset = 0
    UNION
    SELECT a.* FROM walked w JOIN answers a ON a.pull_id = w.pull_id AND a.start_offset = w.next_start WHERE w.goes_on
)"""

REST_PAGED_SCAN_SQL = f"""
WITH {PAGINATION_CTE}, outcomes AS (
    SELECT w.pull_id, count(*) AS pages_read, CAST(sum(w.size) AS BIGINT) AS size, CASE
        WHEN bool_or(w.is_empty) THEN 'EMPTY' WHEN bool_or(NOT w.has_data) THEN 'BROKEN'
        WHEN bool_or(NOT w.goes_on) THEN 'COMPLETE' WHEN bool_or(a.page_id IS NULL) THEN 'MISSING' ELSE 'LOOP'
    END AS outcome
    FROM walked w LEFT JOIN answers a ON a.pull_id = w.pull_id AND a.start_offset = w.next_start GROUP BY w.pull_id
)
SELECT pull_id, coalesce(outcome, 'MISSING') AS outcome, coalesce(o.pages_read, 0) AS pages_read,
       offsets - coalesce(o.pages_read, 0) AS unreached_offsets,
       CASE WHEN o.outcome = 'COMPLETE' THEN size ELSE 0 END AS records
FROM (SELECT pull_id, count(*) AS offsets FROM answers GROUP BY pull_id) LEFT JOIN outcomes o USING (pull_id)
"""
