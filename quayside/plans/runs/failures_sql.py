"""DuckDB reference queries for the jobs in ``failures``."""

from quayside.plans.shared_sql import ERROR_LINES_CTE

FAILURE_LOG_SQL = f"""
WITH {ERROR_LINES_CTE}, failures AS (
    SELECT flow, batch_name, attempt_id, task_id FROM task_logs WHERE state = 'failed'
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY flow, batch_name)
), newest_logs AS (
    SELECT flow, batch_name, task_id,
           last(error_summary ORDER BY execution_date, modified_at NULLS FIRST, attempt_id) AS error_summary
    FROM task_logs JOIN error_summaries USING (attempt_id) GROUP BY ALL
), running AS (
    SELECT * FROM run_ledger
    QUALIFY status = 'RUNNING' AND event_seq = max(event_seq) OVER (PARTITION BY flow, batch_name, batch_id, job_id)
), tied AS (
    SELECT flow, batch_name, attempt_id, task_id, error_summary,
           max(r.batch_id) FILTER (WHERE job_id IS NULL) AS batch_id,
           max(job_id) FILTER (WHERE batch_name <> 'LOAD' OR job_target = task_id) AS running_job_id
    FROM failures LEFT JOIN newest_logs USING (flow, batch_name, task_id) LEFT JOIN running r USING (flow, batch_name)
    GROUP BY flow, batch_name, attempt_id, task_id, error_summary
)
SELECT *, coalesce(running_job_id, (SELECT coalesce(max(job_id), 0) FROM run_ledger)
    + row_number() OVER (PARTITION BY running_job_id IS NULL ORDER BY flow, batch_name)) AS job_id
FROM tied
"""
