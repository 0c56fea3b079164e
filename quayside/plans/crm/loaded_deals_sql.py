"""DuckDB reference queries for the jobs in ``loaded_deals``."""

from quayside.plans.shared_sql import PAGES_CTE, latest_record_sql, record_fields_sql
from quayside.schemas.crm import DEALS

REFRESH_DEAL_SLICES_SQL = f"""
WITH {PAGES_CTE}, sound AS (
    SELECT region, slice FROM landed_pages WHERE entity = 'DEALS' GROUP BY ALL HAVING bool_and(has_data OR is_empty)
)
SELECT region, slice, 'KEPT' AS origin, id, title, value, status, org_id, update_time
FROM wh_deals ANTI JOIN sound USING (region, slice)
UNION ALL
SELECT region, slice, 'FETCHED', {record_fields_sql(DEALS, ["id", "title", "value", "status", "org_id", "update_time"])}
FROM page_records SEMI JOIN sound USING (region, slice) WHERE entity = 'DEALS' AND {latest_record_sql("region, slice")}
"""

APPEND_NEW_DEALS_SQL = f"""
WITH {PAGES_CTE}, fetched AS (
    SELECT region, slice,
           {record_fields_sql(DEALS, ["id", "title", "value", "currency", "status", "org_id", "user_id", "update_time"])}
    FROM pull_records WHERE entity = 'DEALS' AND {latest_record_sql("region, slice")}
)
SELECT * FROM fetched ANTI JOIN wh_deals USING (region, slice, id)
"""

HISTORY_PURGE_SQL = """
SELECT load_row_id, region, id, title, value, update_time FROM wh_deals h
WHERE slice = 'HIST' AND NOT EXISTS (FROM wh_deals a WHERE a.slice = 'ACTIVE' AND a.region = h.region AND a.id = h.id)
"""

DEDUPLICATE_DEALS_SQL = """
SELECT * FROM wh_deals
QUALIFY id IS NULL
     OR 1 = row_number() OVER (PARTITION BY region, slice, id ORDER BY update_time DESC NULLS LAST, load_row_id DESC)
"""

DUPLICATE_KEYS_SQL = """
SELECT region, slice, id, count(*) AS row_count, count(*) - 1 AS surplus_rows, min(update_time) AS oldest_update,
       max(update_time) AS newest_update, count(*) - count(update_time) AS undated_rows,
       count(*) FILTER (WHERE update_time = newest) AS rows_at_newest
FROM (SELECT *, max(update_time) OVER (PARTITION BY region, slice, id) AS newest FROM wh_deals WHERE id IS NOT NULL)
GROUP BY region, slice, id HAVING count(*) > 1
"""

DEAL_STATUS_SPLIT_SQL = """
SELECT load_row_id, if(deleted, 'deleted', 'all_not_deleted') AS status_feed, region, slice, id, status, update_time
FROM wh_deals WHERE deleted IS NOT NULL
"""

LIFECYCLE_SLICE_SQL = """
SELECT load_row_id, new_slice, region, id, update_time
FROM wh_deals JOIN (
    VALUES ('HIST', DATE '-infinity', DATE '2023-12-31'), ('ACTIVE', DATE '2024-01-01', DATE '2024-03-10'),
           ('INACTIVE', DATE '2023-12-11', DATE '2024-03-10')
) slices(new_slice, first_day, last_day) ON CAST(update_time AS DATE) BETWEEN first_day AND last_day
"""
