"""DuckDB reference queries for the jobs in ``sizing``."""

from quayside.plans.shared_sql import (
    BULK_ROWS,
    LINES_CTE,
    SETTINGS_CTE,
    SOURCE_JOBS_CTE,
    WINDOW_END,
    chunk_size,
    cast_text_sql,
)

TABLE_ROW_COUNTS_SQL = f"""
WITH {SETTINGS_CTE}, changes AS (
    SELECT 'AP_AGING_PERIOD_LINES' AS table_name, last_update_date FROM ap_aging_period_lines
    UNION ALL SELECT 'GL_CODE_COMBINATIONS', last_update_date FROM gl_code_combinations
), asked AS (
    SELECT flow, unnest(['AP_AGING_PERIOD_LINES', 'GL_CODE_COMBINATIONS']) AS table_name,
           CAST(CAST(src_extract_start_date AS DATE) AS TIMESTAMP) AS window_start
    FROM settings
)
SELECT *, (
    SELECT count(*) FROM changes c
    WHERE c.table_name = asked.table_name AND last_update_date BETWEEN window_start AND {WINDOW_END}
) AS row_count
FROM asked
"""

_REPORTS_CTE = f"""{LINES_CTE}, {SOURCE_JOBS_CTE}, report_lines AS (
    SELECT * EXCLUDE (table_name) FROM split_lines WHERE table_name = 'ERP_TABLE_ROW_CNT'
), newest AS (
    SELECT file_name FROM report_lines ORDER BY modified_at DESC, file_name DESC LIMIT 1
), entries AS (
    SELECT file_name, fields[1] AS table_name, max({cast_text_sql("fields[2]", "bigint")}) AS row_count
    FROM report_lines WHERE line_no > 1 AND len(fields) = 2 AND fields[1] IS NOT NULL
    GROUP BY ALL HAVING row_count >= 0
), configured AS (
    SELECT * FROM entries WHERE table_name IN (SELECT job_name FROM source_jobs)
)"""

LOAD_ROW_COUNT_REPORT_SQL = f"""
WITH {_REPORTS_CTE}, named AS (
    SELECT l.file_name, l.line_no, l.fields[list_position(h.fields, 'TABLE_NAME')] AS table_name,
           {cast_text_sql("l.fields[list_position(h.fields, 'ROW_COUNT')]", "bigint")} AS row_count
    FROM newest JOIN report_lines h USING (file_name) JOIN report_lines l USING (file_name)
    WHERE h.line_no = 1 AND l.line_no > 1 AND len(l.fields) = len(h.fields) AND list_contains(h.fields, 'ROW_COUNT')
)
SELECT * FROM named WHERE table_name IN (SELECT job_name FROM source_jobs)
"""

TABLES_BY_SIZE_SQL = f"""
WITH {_REPORTS_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY row_count DESC, table_name) AS INTEGER) AS size_rank
FROM entries
"""

LOAD_SUMMARY_SQL = f"""
WITH {_REPORTS_CTE}
SELECT file_name, count(*) FILTER (WHERE row_count > 0) AS tables_with_rows,
       count(*) FILTER (WHERE row_count = 0) AS tables_without_rows,
       CAST(sum(row_count) AS DECIMAL(38, 0)) AS total_rows,
       coalesce(string_agg(table_name, ',' ORDER BY row_count DESC, table_name) FILTER (WHERE row_count > 0), '')
           AS loaded_tables,
       coalesce(string_agg(table_name, ',' ORDER BY table_name) FILTER (WHERE row_count = 0), '') AS empty_tables
FROM configured GROUP BY file_name
"""

CHUNK_RANGES_SQL = f"""
WITH {_REPORTS_CTE}, {SETTINGS_CTE}, sized AS (
    SELECT *, if(row_count > {BULK_ROWS}, {chunk_size("table_name")}, {BULK_ROWS}) AS size FROM configured
)
SELECT file_name, table_name, (row_from - 1) // size + 1 AS chunk_no, row_from, row_from + size AS row_to
FROM (SELECT *, unnest(generate_series(1, greatest(row_count, 1), size)) AS row_from FROM sized)
"""

_FLAGGED_JOBS = f"""
WITH {_REPORTS_CTE}, {SETTINGS_CTE}
SELECT job_name, job_name IN (SELECT job_name FROM source_jobs) AS is_source,
       job_name IN (SELECT job_name FROM source_jobs) AND ends_with(job_name, '_PE') AS is_key_extract, row_count,
       job_name IN (SELECT job_name FROM source_jobs) AND coalesce(row_count > {BULK_ROWS}, false) AS is_bulk
FROM (SELECT DISTINCT job_name FROM job_catalog WHERE batch_name = 'DWH_LOAD')
LEFT JOIN (SELECT * FROM entries SEMI JOIN newest USING (file_name)) ON table_name = job_name
"""

CLASSIFY_JOBS_SQL = f"""
SELECT *, concat_ws(',', if(is_bulk, 'BULK', NULL), if(is_key_extract, 'KEYS', NULL),
                    if(job_name = 'DELETE_REC_UPD', 'DELETE', NULL)) AS excluded_for,
       is_source AND excluded_for = '' AS is_regular
FROM ({_FLAGGED_JOBS})
"""

CONTROL_EXTREMES_SQL = f"""
WITH {_REPORTS_CTE}, limits AS (
    SELECT (SELECT max(depth) FROM job_catalog WHERE batch_name = 'DWH_LOAD') AS max_depth,
           (SELECT min(tbl_max_records) FROM source_jobs WHERE tbl_max_records > 0) AS min_chunk_size,
           (SELECT max(row_count) FROM entries SEMI JOIN newest USING (file_name)) AS largest
)
SELECT flow, batch_name, max(batch_id) AS max_batch_id, max(job_id) AS max_job_id, max(start_date) AS max_start_date,
       max_depth, min_chunk_size, (largest + min_chunk_size - 1) // min_chunk_size AS max_chunks
FROM run_ledger, limits GROUP BY ALL
"""
