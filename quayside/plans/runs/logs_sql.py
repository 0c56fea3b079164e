"""DuckDB reference queries for the jobs in ``logs``."""

from quayside.plans.shared_sql import ERROR_LINES_CTE

NEWEST_LOG_FILE_SQL = """
SELECT flow, batch_name, task_id, attempt_id, execution_date, modified_at, state, log_path
FROM task_logs WHERE log_path IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY flow, batch_name, task_id ORDER BY execution_date DESC, modified_at DESC NULLS LAST, attempt_id DESC
)
"""

ERROR_CONTEXT_SQL = f"WITH {ERROR_LINES_CTE} SELECT * FROM error_lines"

ERROR_SUMMARY_TEXT_SQL = f"WITH {ERROR_LINES_CTE} SELECT * FROM error_summaries"

RECURRING_ERRORS_SQL = f"""
WITH {ERROR_LINES_CTE}, messages AS (
    SELECT attempt_id, coalesce(nullif(second_next_line, ''), nullif(next_line, ''), line) AS message
    FROM error_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY attempt_id)
)
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS signature, count(*) AS attempts, count(DISTINCT flow) AS flows,
       min(execution_date) AS first_run, max(execution_date) AS last_run
FROM messages JOIN task_logs USING (attempt_id) WHERE state = 'failed' GROUP BY signature
"""
