"""DuckDB SQL equivalents of the jobs in ``sync``."""

from quayside.plans.shared_sql import (
    PAGES_CTE,
    normalize_json_sql,
    json_field_sql,
    is_feed_enabled_sql,
    latest_record_sql,
    record_fields_sql,
)
from quayside.schemas.crm import DEALS, ORGANIZATIONS, PERSONS, PRODUCTS, Entity


def _latest_records_sql(entity: Entity) -> str:
    return f"""(
        SELECT * FROM pull_records r
        WHERE entity = '{entity.name}' AND {is_feed_enabled_sql("r")} AND {latest_record_sql("region, slice")}
    )"""


SYNC_DEALS_SQL = f"WITH {PAGES_CTE} SELECT region, slice, {record_fields_sql(DEALS)} FROM {_latest_records_sql(DEALS)}"

SYNC_ORGANIZATIONS_SQL = f"""
WITH {PAGES_CTE} SELECT region, slice, {record_fields_sql(ORGANIZATIONS)} FROM {_latest_records_sql(ORGANIZATIONS)}
"""

SYNC_PERSONS_SQL = f"""
WITH {PAGES_CTE}, pictured AS (
    SELECT *, CASE
        WHEN json_type(record, '$.picture_id') = 'OBJECT' AND (record ->> '$.picture_id.file_size') IS NULL
        THEN json_merge_patch(json_extract(record, '$.picture_id'), '{{"file_size": 0}}')
        ELSE json_extract(record, '$.picture_id')
    END AS picture
    FROM {_latest_records_sql(PERSONS)}
)
SELECT region, slice, {record_fields_sql(PERSONS, picture_id=f"nullif({normalize_json_sql('picture')}, 'null')")},
       {json_field_sql("picture", "file_size", "bigint")} AS picture_file_size
FROM pictured
"""

SYNC_PRODUCTS_SQL = f"""
WITH {PAGES_CTE}, history AS (
    SELECT region, slice, {record_fields_sql(PRODUCTS)}, CASE
        WHEN json_type(record, '$.prices') = 'ARRAY' THEN CAST(json_array_length(record, '$.prices') AS INTEGER)
    END AS price_count
    FROM {_latest_records_sql(PRODUCTS)} WHERE slice = 'HIST'
)
SELECT * FROM history
UNION ALL SELECT * REPLACE ('ACTIVE' AS slice) FROM history WHERE active_flag
UNION ALL SELECT * REPLACE ('INACTIVE' AS slice) FROM history WHERE NOT active_flag
"""

SYNC_ALL_FEEDS_SQL = f"""
WITH {PAGES_CTE}, feeds AS (
    SELECT *, {is_feed_enabled_sql("feed")} AS enabled FROM (
        SELECT entity, region, slice, count(DISTINCT pull_id) AS pulled,
               count(DISTINCT pull_id) FILTER (WHERE NOT has_data AND NOT is_empty) AS broken
        FROM landed_pages GROUP BY ALL
    ) feed
), counts AS (
    SELECT entity, region, slice, true AS enabled, count(*) AS staged, count(DISTINCT record_id) AS loaded
    FROM pull_records GROUP BY ALL
)
SELECT entity, region, slice, enabled, if(enabled, pulled, 0) AS pulls, if(enabled, broken, 0) AS broken_pulls,
       coalesce(staged, 0) AS staged_rows, coalesce(loaded, 0) AS loaded_rows
FROM feeds LEFT JOIN counts USING (entity, region, slice, enabled)
"""
