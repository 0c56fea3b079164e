"""DuckDB SQL queries that reproduce the results of the jobs in ``recovery``."""

from quayside.plans.shared_sql import LINES_CTE, typed_lines_cte
from quayside.schemas.erp import AGING_LINES

RESUME_STOPPED_LOAD_SQL = f"""
WITH {LINES_CTE}, {typed_lines_cte(AGING_LINES, "aging")}, files AS (
    SELECT file_name, row_number() OVER (ORDER BY max(modified_at), file_name) AS load_order
    FROM split_lines WHERE table_name = 'AP_AGING_PERIOD_LINES' GROUP BY file_name
), ranked AS (
    SELECT file_name, row_number() OVER (
        PARTITION BY aging_period_line_id ORDER BY last_update_date DESC NULLS LAST, load_order DESC, line_no DESC
    ) AS place
    FROM aging JOIN files USING (file_name) WHERE verdict = 'valid'
)
SELECT file_name, load_order, if(load_order <= (SELECT count(*) // 2 FROM files), 1, 2) AS run_no,
       count(place) AS valid_lines, count(*) FILTER (WHERE place = 1) AS rows_in_target
FROM files LEFT JOIN ranked USING (file_name) GROUP BY file_name, load_order
"""

CATCH_UP_DAILY_LOADS_SQL = f"""
WITH {LINES_CTE}, {typed_lines_cte(AGING_LINES, "aging")}, arrivals AS (
    SELECT CAST(modified_at AS DATE) AS load_day, aging_period_line_id AS id,
           coalesce(max(last_update_date), '-infinity') AS changed_at
    FROM aging WHERE verdict = 'valid' GROUP BY ALL
), known AS (
    SELECT * FROM arrivals
    UNION ALL
    SELECT DATE '-infinity', aging_period_line_id, coalesce(last_update_date, '-infinity') FROM ods_aging_period_lines
), judged AS (
    SELECT *, (SELECT max(k.changed_at) FROM known k WHERE k.id = a.id AND k.load_day < a.load_day) AS held
    FROM arrivals a
)
SELECT load_day, count(*) - count(held) AS inserted, count(*) FILTER (WHERE held <= changed_at) AS updated,
       count(*) FILTER (WHERE held > changed_at) AS stale,
       (SELECT count(DISTINCT k.id) FROM known k WHERE k.load_day <= judged.load_day) AS target_rows
FROM judged GROUP BY load_day
"""
