"""DuckDB SQL queries that reproduce the results of the jobs in ``load``."""

from quayside.plans.shared_sql import LINES_CTE, column_list_sql, typed_lines_cte
from quayside.schemas.erp import ACCOUNTS, AGING_LINES, SourceTable


def _is_latest_version_sql(table: SourceTable) -> str:
    return f"""1 = row_number() OVER (
        PARTITION BY {table.key}
        ORDER BY last_update_date DESC NULLS LAST, modified_at DESC NULLS LAST, file_name DESC, line_no DESC
    )"""


LOAD_LANDED_INCREMENTAL_SQL = f"""
WITH {LINES_CTE}, {typed_lines_cte(AGING_LINES, "aging")}
SELECT {column_list_sql(AGING_LINES)}, file_name AS source_file
FROM (SELECT * FROM aging WHERE verdict = 'valid' UNION ALL BY NAME SELECT * FROM ods_aging_period_lines)
QUALIFY {_is_latest_version_sql(AGING_LINES)}
"""

LOAD_LANDED_ACCOUNTS_SQL = f"""
WITH {LINES_CTE}, {typed_lines_cte(ACCOUNTS, "accounts")}
SELECT {column_list_sql(ACCOUNTS)}, file_name AS source_file FROM accounts WHERE verdict = 'valid'
QUALIFY {_is_latest_version_sql(ACCOUNTS)}
"""

KEY_RECONCILIATION_SQL = f"""
WITH {LINES_CTE}, {typed_lines_cte(AGING_LINES.keys_only(), "key_lines")}, live AS (
    SELECT aging_period_line_id FROM key_lines WHERE verdict = 'valid'
)
SELECT aging_period_line_id, aging_period_id, last_update_date,
       EXISTS (FROM live) AND aging_period_line_id NOT IN (FROM live) AS is_deleted
FROM ods_aging_period_lines
"""

MERGE_UPSERT_SQL = """
SELECT *, if(aging_period_line_id IN (SELECT aging_period_line_id FROM ods_aging_period_lines), 'UPDATED', 'INSERTED')
    AS action
FROM ap_aging_period_lines
UNION ALL
SELECT *, 'KEPT' FROM ods_aging_period_lines ANTI JOIN ap_aging_period_lines USING (aging_period_line_id)
"""

MERGE_INSERT_ONLY_SQL = """
SELECT *, false AS inserted FROM ods_aging_period_lines
UNION ALL
SELECT *, true FROM ap_aging_period_lines ANTI JOIN ods_aging_period_lines USING (aging_period_line_id)
"""

_TRUNCATE_TIMESTAMPS = """* REPLACE (
    date_trunc('second', last_update_date) AS last_update_date, date_trunc('second', creation_date) AS creation_date
)"""
_MISMATCHED_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in AGING_LINES.columns
)

SOURCE_TARGET_AUDIT_SQL = f"""
SELECT aging_period_line_id, CASE
           WHEN t.aging_period_line_id IS NULL THEN 'MISSING' WHEN s.aging_period_line_id IS NULL THEN 'DELETED'
           WHEN coalesce(s.last_update_date, '-infinity') > coalesce(t.last_update_date, '-infinity') THEN 'STALE'
           WHEN coalesce(s.last_update_date, '-infinity') < coalesce(t.last_update_date, '-infinity') THEN 'AHEAD'
           ELSE 'CHANGED'
       END AS finding,
       if(finding IN ('MISSING', 'DELETED'), NULL, concat_ws(',', {_MISMATCHED_COLUMNS})) AS differing_columns,
       s.last_update_date AS source_time, t.last_update_date AS target_time
FROM (SELECT {_TRUNCATE_TIMESTAMPS} FROM ap_aging_period_lines) s
FULL JOIN (SELECT {_TRUNCATE_TIMESTAMPS} FROM ods_aging_period_lines) t USING (aging_period_line_id)
WHERE differing_columns IS DISTINCT FROM ''
"""
