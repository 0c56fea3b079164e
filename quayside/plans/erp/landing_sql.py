"""DuckDB SQL queries that reproduce the results of the jobs in ``landing``."""

from quayside.plans.shared_sql import LINES_CTE, SOURCE_JOBS_CTE, typed_lines_cte
from quayside.schemas.erp import ACCOUNTS, AGING_LINES, SOURCE_TABLES

ROUTE_LANDED_FILES_SQL = rf"""
WITH {LINES_CTE}, {SOURCE_JOBS_CTE}, files AS (
    SELECT file_name, table_name, max(modified_at) AS landed_at,
           (SELECT count(*) FROM source_jobs WHERE job_name = table_name) AS jobs
    FROM split_lines GROUP BY file_name, table_name
)
SELECT file_name, table_name,
       if(table_name IS NULL, 'IGNORED', CASE jobs WHEN 0 THEN 'UNKNOWN' WHEN 1 THEN 'ROUTED' ELSE 'AMBIGUOUS' END)
           AS route,
       if(tgt_table LIKE '%.%', split_part(tgt_table, '.', 1), NULL) AS tgt_schema,
       regexp_replace(tgt_table, '^[^.]*\.', '') AS tgt_name, stg_table, merge_condition,
       if(table_name IS NULL, NULL, row_number() OVER (PARTITION BY table_name ORDER BY landed_at, file_name))
           AS load_order
FROM files LEFT JOIN source_jobs ON job_name = table_name AND jobs = 1
"""

_HEADERS = ", ".join(
    f"('{table.name}', '{','.join(table.columns).upper()}')" for table in SOURCE_TABLES
)

VALIDATE_LANDED_FILES_SQL = f"""
WITH {LINES_CTE}, {typed_lines_cte(AGING_LINES, "aging")}, {typed_lines_cte(ACCOUNTS, "accounts")}, verdicts AS (
    SELECT file_name, line_no, verdict FROM aging UNION ALL SELECT file_name, line_no, verdict FROM accounts
)
SELECT file_name, table_name, bool_or(line_no = 1 AND line = first_line) AS header_ok,
       count(*) FILTER (WHERE verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (WHERE verdict = 'bad_key') AS bad_key,
       count(*) FILTER (WHERE verdict = 'sentinel') AS sentinels,
       count(*) FILTER (WHERE verdict = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE verdict = 'valid') AS valid_lines,
       coalesce(last(verdict ORDER BY line_no) = 'sentinel', false) AS is_complete
FROM split_lines JOIN (VALUES {_HEADERS}) headers(table_name, first_line) USING (table_name)
LEFT JOIN verdicts USING (file_name, line_no)
GROUP BY file_name, table_name
"""

OVERLAP_AND_LATE_ROWS_SQL = f"""
WITH {LINES_CTE}, {typed_lines_cte(AGING_LINES, "aging")}, landings AS (
    SELECT CAST(modified_at AS DATE) AS landing_day, aging_period_line_id AS id, last_update_date AS changed_at,
           count(*) AS copies
    FROM aging WHERE verdict = 'valid' GROUP BY ALL
), judged AS (
    SELECT *, CAST(landing_day - CAST(changed_at AS DATE) AS INTEGER) AS lag_days, EXISTS (
        FROM landings e WHERE e.id = l.id AND e.changed_at = l.changed_at AND e.landing_day < l.landing_day
    ) AS is_reread
    FROM landings l
)
SELECT landing_day, CAST(sum(copies) AS BIGINT) AS valid_lines,
       count(changed_at) FILTER (WHERE NOT is_reread) AS new_versions,
       count(*) FILTER (WHERE is_reread) AS reread_versions,
       count(*) FILTER (WHERE NOT is_reread AND lag_days > 3) AS late_versions,
       max(lag_days) FILTER (WHERE NOT is_reread) AS max_lag_days
FROM judged GROUP BY landing_day
"""

_RAW_FIELD = r'(?:"(?:[^"]|"")*"|[^",\n]*)'

RAW_FILE_RECORDS_SQL = rf"""
SELECT file_name, line_no, modified_at, regexp_replace(record, '\r?\n$', '') AS line
FROM (
    SELECT file_name, modified_at, unnest(records) AS record, generate_subscripts(records, 1) AS line_no
    FROM (
        SELECT file_name, max(modified_at) AS modified_at, regexp_extract_all(
            regexp_replace(string_agg(content, '' ORDER BY piece_no), '^\x{{FEFF}}', ''),
            '{_RAW_FIELD}(?:,{_RAW_FIELD})*(?:\r?\n|$)|[^\n]*\n?'
        ) AS records
        FROM raw_files GROUP BY file_name
    )
)
WHERE record <> ''
"""
