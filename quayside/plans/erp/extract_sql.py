"""DuckDB reference SQL for the jobs in ``extract``."""

from quayside.plans.shared_sql import (
    BULK_ROWS,
    NOW,
    SETTINGS_CTE,
    SOURCE_JOBS_CTE,
    WINDOW_END,
    chunk_size,
    in_window_sql,
    format_timestamp_sql,
)
from quayside.schemas.erp import ACCOUNTS, AGING_LINES, SourceTable


def extracted_lines_sql(table: SourceTable, since: str = "2024-02-28") -> str:
    select_exprs, sentinel_exprs = [], []
    for name, sql_type in table.columns.items():
        if sql_type == "timestamp_ntz":
            sentinel_timestamp = (
                NOW
                if name in ("last_update_date", "creation_date")
                else "TIMESTAMP '1900-01-01'"
            )
            select_exprs.append(
                f"{format_timestamp_sql(name, table.time_layout)} AS {name}"
            )
            sentinel_exprs.append(
                format_timestamp_sql(sentinel_timestamp, table.time_layout)
            )
        else:
            select_exprs.append(f'"{name}"')
            sentinel_exprs.append("'X'" if sql_type == "string" else "-1")
    return f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (ORDER BY {table.key}) AS row_num FROM {table.name.lower()}
        WHERE last_update_date BETWEEN TIMESTAMP '{since}' AND {WINDOW_END}
    ), lines AS (
        SELECT (row_num - 1) // {chunk_size(f"'{table.name}'")} + 1 AS chunk_no, row_num, {", ".join(select_exprs)}
        FROM numbered
    )
    SELECT * FROM lines
    UNION ALL SELECT chunk_no, 0, {", ".join(sentinel_exprs)} FROM (SELECT chunk_no FROM lines UNION SELECT 1)
    """


EXTRACT_AGING_LINES_SQL = extracted_lines_sql(AGING_LINES)

EXTRACT_ACCOUNTS_SQL = extracted_lines_sql(ACCOUNTS)

_SOURCE_KEYS_CTE = """source_keys AS (
    SELECT 'AP_AGING_PERIOD_LINES' AS table_name, aging_period_line_id AS id, last_update_date
    FROM ap_aging_period_lines
    UNION ALL SELECT 'GL_CODE_COMBINATIONS', code_combination_id, last_update_date FROM gl_code_combinations
)"""

EXTRACT_RUN_SQL = f"""
WITH {SETTINGS_CTE}, {SOURCE_JOBS_CTE}, {_SOURCE_KEYS_CTE}, changed AS (
    SELECT table_name, id, count(*) OVER (PARTITION BY table_name) > {BULK_ROWS} AS is_large,
           (row_number() OVER (PARTITION BY table_name ORDER BY id) - 1) // {chunk_size("table_name")} AS full_chunks
    FROM source_keys WHERE {in_window_sql("MAIN_INCR")}
)
SELECT table_name, if(is_large, full_chunks + 1, 1) AS chunk_no, coalesce(is_large, false) AS is_bulk,
       count(id) AS data_rows, min(id) AS first_id, max(id) AS last_id
FROM (SELECT unnest(['AP_AGING_PERIOD_LINES', 'GL_CODE_COMBINATIONS']) AS table_name)
LEFT JOIN changed USING (table_name)
WHERE table_name IN (SELECT job_name FROM source_jobs) GROUP BY ALL
"""

EXTRACT_KEY_SNAPSHOT_SQL = f"""
WITH {_SOURCE_KEYS_CTE}
SELECT table_name || '_PE' AS job_name, id AS key_id,
       (row_number() OVER (PARTITION BY table_name ORDER BY id) - 1) // {chunk_size("table_name || '_PE'")} + 1
           AS chunk_no
FROM source_keys
"""

GLOBAL_ROW_NUMBER_SQL = f"""
SELECT code_combination_id, last_update_date, row_number() OVER (ORDER BY code_combination_id) AS row_num
FROM gl_code_combinations WHERE last_update_date BETWEEN TIMESTAMP '2019-01-01' AND {WINDOW_END}
"""
