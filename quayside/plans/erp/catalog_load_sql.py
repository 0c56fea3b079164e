"""DuckDB SQL equivalents of the jobs in ``catalog_load``."""

from quayside.plans.shared_sql import LINES_CTE, SOURCE_JOBS_CTE

LOAD_ALL_LANDED_TABLES_SQL = rf"""
WITH {LINES_CTE}, {SOURCE_JOBS_CTE}, jobs AS (
    SELECT job_name, tgt_table, regexp_extract_all(merge_condition, 'SRC\.(\w+)', 1) AS key_names FROM source_jobs
    QUALIFY count(*) OVER (PARTITION BY job_name) = 1 AND NOT ends_with(job_name, '_PE') AND len(key_names) > 0
), keyed AS (
    SELECT job_name, tgt_table, l.modified_at, l.file_name, l.line_no,
           list_transform(key_names, lambda name: l.fields[list_position(h.fields, name)]) AS key_values
    FROM jobs JOIN split_lines l ON l.table_name = job_name JOIN split_lines h ON h.file_name = l.file_name
    WHERE h.line_no = 1 AND l.line_no > 1 AND len(l.fields) = len(h.fields)
)
SELECT job_name, tgt_table, array_to_string(key_values, '|') AS key_text, count(*) AS versions,
       last(file_name ORDER BY modified_at, file_name, line_no) AS source_file,
       last(keyed.line_no ORDER BY modified_at, file_name, keyed.line_no) AS line_no
FROM keyed WHERE list_count(key_values) = len(key_values) AND key_values[1] <> '-1'
GROUP BY job_name, tgt_table, key_values
"""
