"""DuckDB reference queries for the jobs in ``arrivals``, assuming an empty warehouse."""

from quayside.plans.shared_sql import (
    PAGES_CTE,
    json_field_sql,
    is_feed_enabled_sql,
    latest_record_sql,
)

_PULL_OUTCOMES_CTE = f"""RECURSIVE {PAGES_CTE}, numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY entity, region, slice, status_filter, pull_id) AS pull
    FROM landed_pages p WHERE entity IN ('DEALS', 'ORGANIZATIONS', 'PERSONS', 'PRODUCTS') AND {is_feed_enabled_sql("p")}
), answers AS (
    SELECT pull, page_id, start_offset, has_data OR is_empty AS is_sound,
           has_data AND {json_field_sql("doc", "additional_data.pagination.more_items_in_collection", "boolean")} IS TRUE
               AS goes_on,
           {json_field_sql("doc", "additional_data.pagination.next_start", "bigint")} AS next_start
    FROM numbered QUALIFY page_id = max(page_id) OVER (PARTITION BY pull, start_offset)
), walked AS (
    SELECT * FROM answers WHERE start_offset = 0
    UNION
    SELECT a.* FROM walked w JOIN answers a ON a.pull = w.pull AND a.start_offset = w.next_start WHERE w.goes_on
), judged AS (
    SELECT pull, entity, region, slice, status_filter, max(page_id) AS last_page, max(fetched_at) AS last_time,
           pull IN (SELECT pull FROM walked WHERE is_sound AND NOT goes_on) AS is_whole
    FROM numbered GROUP BY pull, entity, region, slice, status_filter
)"""

FEED_ARRIVAL_CHECK_SQL = f"""
WITH {_PULL_OUTCOMES_CTE}, planned AS (
    SELECT *, unnest(if(entity = 'DEALS', ['deleted', 'all_not_deleted'], [NULL])) AS status_filter
    FROM unnest(['DEALS', 'ORGANIZATIONS', 'PERSONS', 'PRODUCTS']) e(entity), unnest(['US', 'CANADA']) r(region),
         unnest(['HIST', 'ACTIVE', 'INACTIVE']) s(slice)
    WHERE NOT (entity = 'PRODUCTS' AND slice = 'INACTIVE')
)
SELECT p.entity, p.region, p.slice, p.status_filter, count(pull) AS pulls,
       count(*) FILTER (WHERE is_whole) AS whole_pulls,
       CASE arg_max(is_whole, last_page) WHEN true THEN 'WHOLE' WHEN false THEN 'FAILED' ELSE 'ABSENT' END AS state,
       max(last_time) FILTER (WHERE is_whole) AS last_whole_at
FROM planned p LEFT JOIN judged j ON j.entity = p.entity AND j.region = p.region AND j.slice = p.slice
    AND j.status_filter IS NOT DISTINCT FROM p.status_filter
WHERE {is_feed_enabled_sql("p")} GROUP BY p.entity, p.region, p.slice, p.status_filter
"""

FETCH_AND_SYNC_SQL = f"""
WITH {_PULL_OUTCOMES_CTE}, arrived AS (
    SELECT entity, region, slice FROM judged WHERE is_whole GROUP BY entity, region, slice
    HAVING entity <> 'DEALS' OR bool_or(status_filter = 'deleted') AND bool_or(status_filter = 'all_not_deleted')
)
SELECT entity, region, slice, record_id AS id, record_time AS update_time, pull_id, page_id, position
FROM page_records JOIN arrived USING (entity, region, slice)
WHERE page_id IN (SELECT page_id FROM walked JOIN judged USING (pull) WHERE is_whole)
    AND {latest_record_sql("entity, region, slice")}
"""
