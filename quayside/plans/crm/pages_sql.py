"""DuckDB reference queries for the jobs in ``pages``."""

from quayside.plans.shared_sql import PAGES_CTE, normalize_json_sql
from quayside.schemas.crm import ENTITIES

PAGE_EXPLODE_SQL = f"""
WITH {PAGES_CTE}
SELECT page_id, position, entity, region, slice, record_id AS id, record_time AS update_time,
       {normalize_json_sql("record")} AS record
FROM page_items
"""

_MEMBERS_CTE = """
members AS (
    SELECT page_id, position, entity, member.key AS field, member.type AS kind, member.value
    FROM page_records, json_each(record) AS member
)"""

JSON_ENCODE_STRUCTS_SQL = f"""
WITH {PAGES_CTE}, {_MEMBERS_CTE}, encoded AS (
    SELECT page_id, position, string_agg(field, ',' ORDER BY field) FILTER (WHERE kind = 'OBJECT') AS names,
           json_group_object(field, CASE WHEN kind = 'OBJECT' THEN to_json({normalize_json_sql("value")}) ELSE value END)
               AS flat
    FROM members GROUP BY ALL
)
SELECT page_id, position, entity, coalesce(names, '') AS encoded_fields,
       coalesce({normalize_json_sql("flat")}, '{{}}') AS record
FROM page_records LEFT JOIN encoded USING (page_id, position)
"""

_MANIFESTS = " UNION ALL ".join(
    f"SELECT '{name}', unnest({list(entity.manifest)})"
    for name, entity in ENTITIES.items()
)

MANIFEST_DRIFT_SQL = f"""
WITH {PAGES_CTE}, {_MEMBERS_CTE}, manifests(entity, field) AS ({_MANIFESTS}), totals AS (
    SELECT entity, count(*) AS total FROM page_records WHERE entity IN (SELECT entity FROM manifests) GROUP BY entity
)
SELECT entity, field, bool_or(kind IS NULL) AS in_manifest, count(*) FILTER (WHERE kind <> 'NULL') AS filled_records,
       count(*) FILTER (WHERE kind = 'NULL') AS null_records, total - count(kind) AS missing_records
FROM (SELECT entity, field, kind FROM members UNION ALL SELECT *, NULL FROM manifests) JOIN totals USING (entity)
GROUP BY entity, field, total
"""
