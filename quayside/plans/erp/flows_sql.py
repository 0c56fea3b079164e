"""DuckDB reference SQL for the jobs in ``flows``."""

from quayside.plans.shared_sql import SETTINGS_CTE, in_window_sql
from quayside.schemas.erp import AGING_LINES, SOURCE_TABLES, SourceTable

_CSV_ROUND_TRIP_EXPRS = {
    "string": "nullif({}, '')",
    "timestamp_ntz": "date_trunc('second', {})",
}


def csv_round_trip_sql(table: SourceTable) -> str:
    """Build a select list over the alias ``t`` that simulates a round trip through a CSV extract file."""
    select_exprs = (
        f"{_CSV_ROUND_TRIP_EXPRS.get(sql_type, '{}').format(f't.{name}')} AS {name}"
        for name, sql_type in table.columns.items()
    )
    return ", ".join(select_exprs)


def extracted_rows_sql(table: SourceTable, flow: str) -> str:
    return f"SELECT {csv_round_trip_sql(table)} FROM {table.name.lower()} t WHERE t.{in_window_sql(flow)} AND {table.key} <> -1"


_IS_DELETED = """EXISTS (FROM ap_aging_period_lines)
    AND aging_period_line_id NOT IN (SELECT aging_period_line_id FROM ap_aging_period_lines) AS is_deleted"""

INCREMENTAL_LOAD_SQL = f"""
WITH {SETTINGS_CTE}, applied AS (
    SELECT s.*, if(t.aging_period_line_id IS NULL, 'INSERTED', 'UPDATED') AS action
    FROM ({extracted_rows_sql(AGING_LINES, "MAIN_INCR")}) s LEFT JOIN ods_aging_period_lines t USING (aging_period_line_id)
    WHERE NOT coalesce(t.last_update_date > s.last_update_date, false)
)
SELECT *, {_IS_DELETED} FROM (
    SELECT * FROM applied
    UNION ALL SELECT *, 'KEPT' FROM ods_aging_period_lines ANTI JOIN applied USING (aging_period_line_id)
)
"""

FULL_LOAD_SQL = f"WITH {SETTINGS_CTE} " + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.key} AS row_id, last_update_date, last_updated_by, creation_date,
           object_version_number, attribute1, attribute2
    FROM ({extracted_rows_sql(table, "MAIN_HIST")})
    """ for table in SOURCE_TABLES)

RECONCILE_FROM_SOURCE_SQL = f"SELECT aging_period_line_id, last_update_date, {_IS_DELETED} FROM ods_aging_period_lines"
