"""DuckDB reference queries for the jobs in ``opening``."""

from quayside.plans.shared_sql import BATCHES_CTE, NOW, SETTINGS_CTE

OPEN_EXTRACT_BATCHES_SQL = f"""
WITH {BATCHES_CTE}, {SETTINGS_CTE}
SELECT flow, 'EXTRACT' AS batch_name,
       (SELECT coalesce(max(batch_id), 0) FROM run_ledger) + row_number() OVER (ORDER BY flow) AS batch_id,
       'RUNNING' AS status, {NOW} AS start_date, load_type,
       coalesce(if(load_type = 'INCR', extracted_to - to_days(prune_days), NULL), src_extract_start_date)
           AS src_extr_start_date,
       {NOW} + INTERVAL 1 DAY AS src_extr_end_date, prune_days, source_app_id
FROM settings LEFT JOIN extracted USING (flow)
"""

OPEN_LOAD_BATCHES_SQL = f"""
WITH {BATCHES_CTE}, {SETTINGS_CTE}, extracts AS (SELECT * FROM batches WHERE batch_name = 'EXTRACT')
SELECT flow, 'LOAD' AS batch_name, batch_id, 'RUNNING' AS status, {NOW} AS start_date,
       coalesce(s.load_type, 'INCR') AS load_type, src_extr_start_date, (
           SELECT c.src_extr_end_date FROM extracts c WHERE c.flow = e.flow AND c.status = 'COMPLETED'
           ORDER BY c.batch_id DESC LIMIT 1
       ) AS src_extr_end_date, s.prune_days, s.source_app_id
FROM extracts e LEFT JOIN settings s USING (flow)
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY flow)
"""

OPEN_JOBS_SQL = f"""
WITH {BATCHES_CTE}, jobs AS (
    SELECT flow, unnest(['BIP_ON_DEMAND', 'UCM_EXTRACT']) AS job_source, unnest(['UCM', 'VM']) AS job_target
    FROM (SELECT DISTINCT flow FROM run_ledger)
)
SELECT *, (SELECT coalesce(max(job_id), 0) FROM run_ledger) + row_number() OVER (ORDER BY flow, job_source) AS job_id, (
           SELECT b.batch_id FROM batches b
           WHERE b.flow = jobs.flow AND batch_name = 'EXTRACT' AND b.status IN ('RUNNING', 'FAILED')
           ORDER BY b.start_date DESC, b.batch_id DESC LIMIT 1
       ) AS batch_id,
       'BASH_SCRIPTS' AS job_type, 'RUNNING' AS status, {NOW} AS start_date, CAST(NULL AS TIMESTAMP) AS end_date
FROM jobs
"""
