"""DuckDB reference SQL for the jobs in ``catalog_runs``, assuming an empty warehouse."""

from quayside.plans.erp.flows_sql import INCREMENTAL_LOAD_SQL, extracted_rows_sql
from quayside.plans.erp.landing_sql import RAW_FILE_RECORDS_SQL
from quayside.plans.shared_sql import (
    LINES_CTE,
    SETTINGS_CTE,
    SOURCE_JOBS_CTE,
    split_lines,
)
from quayside.schemas.erp import ACCOUNTS


def source_job_reports_sql(num_runs: int, run_no_expr: str) -> str:
    """Build the SQL that reports on the depth-0 jobs across several load runs.

    ``run_no_expr`` derives a file's run number from its modification time.
    """
    return rf"""
    WITH {LINES_CTE}, {SOURCE_JOBS_CTE}, jobs AS (
        SELECT job_name, count(*) > 1 AS is_ambiguous,
               coalesce(regexp_extract_all(max(merge_condition), 'SRC\.(\w+)', 1), []) AS key_names
        FROM source_jobs GROUP BY job_name
    ), taken AS (
        SELECT job_name, key_names, file_name, {run_no_expr} AS run_no
        FROM jobs JOIN (SELECT file_name, table_name, max(modified_at) AS modified_at FROM split_lines GROUP BY ALL)
            ON table_name = job_name
        WHERE NOT is_ambiguous AND len(key_names) > 0
    ), keyed AS (
        SELECT job_name, run_no,
               list_transform(key_names, lambda name: l.fields[list_position(h.fields, name)]) AS key_values,
               coalesce(len(l.fields) = len(h.fields), false) AS fits
        FROM taken JOIN split_lines l USING (file_name)
        LEFT JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 1
        WHERE l.line_no > 1
    ), arrived AS (
        SELECT DISTINCT job_name, run_no, key_values FROM keyed
        WHERE fits AND list_count(key_values) = len(key_values) AND key_values[1] <> '-1'
    ), job_runs AS (
        SELECT *, CAST(unnest(range(1, {num_runs} + 1)) AS INTEGER) AS run_no FROM jobs
    ), held AS (
        SELECT r.job_name, r.run_no, key_values, min(a.run_no) AS first_run, max(a.run_no) AS last_run
        FROM job_runs r JOIN arrived a ON a.job_name = r.job_name AND a.run_no <= r.run_no
        WHERE NOT ends_with(r.job_name, '_PE') OR NOT EXISTS (
            FROM taken t WHERE t.job_name = r.job_name AND t.run_no > a.run_no AND t.run_no <= r.run_no
        )
        GROUP BY ALL
    ), snapshots AS (
        SELECT job_name[:-4] AS job_name, run_no, key_values, true AS is_live FROM held WHERE ends_with(job_name, '_PE')
    ), totals AS (
        SELECT job_name, run_no, count(*) FILTER (WHERE first_run = run_no) AS inserted,
               count(*) FILTER (WHERE first_run < run_no AND last_run = run_no) AS updated, count(*) AS target_rows,
               count(*) FILTER (WHERE has_snapshot AND is_live IS NULL) AS flagged
        FROM held LEFT JOIN snapshots USING (job_name, run_no, key_values)
        LEFT JOIN (SELECT DISTINCT job_name, run_no, true AS has_snapshot FROM snapshots) USING (job_name, run_no)
        GROUP BY ALL
    )
    SELECT run_no, job_name, CASE WHEN is_ambiguous THEN 'AMBIGUOUS' WHEN len(key_names) = 0 THEN 'NO_KEY'
                                  WHEN file_count IS NULL THEN 'NO_FILES' ELSE 'LOADED' END AS outcome,
           coalesce(file_count, 0) AS files, coalesce(rejected, 0) AS rejected, coalesce(inserted, 0) AS inserted,
           coalesce(updated, 0) AS updated, coalesce(target_rows, 0) AS target_rows, coalesce(flagged, 0) AS flagged
    FROM job_runs LEFT JOIN totals USING (job_name, run_no)
    LEFT JOIN (SELECT job_name, run_no, count(*) AS file_count FROM taken GROUP BY ALL) USING (job_name, run_no)
    LEFT JOIN (
        SELECT job_name, run_no, count(*) AS rejected FROM keyed
        WHERE NOT fits OR list_count(key_values) < len(key_values) GROUP BY ALL
    ) USING (job_name, run_no)
    """


LOAD_RUN_SQL = f"""
SELECT job_name, 0 AS depth, * EXCLUDE (job_name, run_no) FROM ({source_job_reports_sql(1, "1")})
UNION ALL
SELECT job_name, depth, CASE WHEN job_name = 'DELETE_REC_UPD' THEN 'FLAGGED' WHEN depth IS NULL THEN 'NO_DEPTH'
                             ELSE 'NO_SQL' END, 0, 0, 0, 0, 0, 0
FROM (
    SELECT job_name, max(depth) FILTER (WHERE depth > 0) AS depth FROM job_catalog
    WHERE batch_name = 'DWH_LOAD' AND depth IS DISTINCT FROM 0 GROUP BY job_name
)
"""

# Assumes the flow's LOAD_TYPE is INCR.
NIGHTLY_RUN_SQL = f"""
WITH {SETTINGS_CTE}, landed AS ({LOAD_RUN_SQL}), extracted AS (
    FROM (
        SELECT 'AP_AGING_PERIOD_LINES' AS job_name, count(*) FILTER (WHERE action = 'INSERTED'),
               count(*) FILTER (WHERE action = 'UPDATED'), count(*), count(*) FILTER (WHERE is_deleted)
        FROM ({INCREMENTAL_LOAD_SQL})
        UNION ALL
        SELECT 'GL_CODE_COMBINATIONS', count(*), 0, count(*), 0 FROM ({extracted_rows_sql(ACCOUNTS, "MAIN_INCR")})
    )
    WHERE job_name IN (SELECT job_name FROM landed WHERE depth = 0)
), otherwise AS (
    SELECT job_name, 0 AS depth, 'EXTRACTED', 0, 0, * EXCLUDE (job_name) FROM extracted
    UNION ALL SELECT job_name, depth, 'KEYS_FROM_SOURCE', 0, 0, 0, 0, 0, 0 FROM landed
    WHERE depth = 0 AND job_name IN (SELECT job_name || '_PE' FROM extracted)
    UNION ALL SELECT job_name, depth, 'BUILT', 0, 0, 0, 0, 0, 0 FROM landed
    WHERE depth > 0 AND CASE job_name WHEN 'ACCOUNT_DIM' THEN 'GL_CODE_COMBINATIONS'
        WHEN 'AGING_BUCKET_DIM' THEN 'AP_AGING_PERIOD_LINES' END IN (SELECT job_name FROM extracted)
)
SELECT * FROM landed ANTI JOIN otherwise USING (job_name, depth) UNION ALL SELECT * FROM otherwise
"""

_LANDED_AND_RAW_LINES = f"(SELECT *, false AS is_raw FROM landed_lines UNION ALL SELECT *, true FROM ({RAW_FILE_RECORDS_SQL}))"

RECONCILE_ALL_TABLES_SQL = rf"""
WITH {split_lines(_LANDED_AND_RAW_LINES)}, {SOURCE_JOBS_CTE}, jobs AS (
    SELECT job_name, regexp_extract_all(merge_condition, 'SRC\.(\w+)', 1) AS key_names FROM source_jobs
    QUALIFY count(*) OVER (PARTITION BY job_name) = 1
), keyed AS (
    FROM (
        SELECT job_name, l.is_raw, l.modified_at, l.file_name, l.line_no,
               list_transform(key_names, lambda name: l.fields[list_position(h.fields, name)]) AS key_values
        FROM jobs JOIN split_lines l ON l.table_name = job_name || if(l.is_raw, '_PE', '')
        JOIN split_lines h ON h.file_name = l.file_name AND h.is_raw = l.is_raw
        WHERE job_name || '_PE' IN (SELECT job_name FROM jobs) AND len(key_names) > 0
            AND h.line_no = 1 AND l.line_no > 1 AND len(l.fields) = len(h.fields)
    )
    WHERE list_count(key_values) = len(key_values) AND key_values[1] <> '-1'
), live AS (
    SELECT DISTINCT job_name, key_values, true AS is_live FROM keyed WHERE is_raw
)
SELECT job_name AS table_name, array_to_string(key_values, '|') AS key_text, file_name AS source_file, line_no,
       job_name IN (SELECT job_name FROM live) AS has_snapshot,
       job_name IN (SELECT job_name FROM live) AND is_live IS NULL AS is_deleted
FROM keyed LEFT JOIN live USING (job_name, key_values) WHERE NOT is_raw
QUALIFY 1 = row_number() OVER (
    PARTITION BY job_name, key_values ORDER BY modified_at DESC, file_name DESC, line_no DESC
)
"""
