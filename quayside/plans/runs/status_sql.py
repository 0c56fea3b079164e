"""DuckDB reference queries for the jobs in ``status``."""

from quayside.plans.shared_sql import BATCHES_CTE

LATEST_BATCHES_SQL = f"""
WITH {BATCHES_CTE}
SELECT flow, batch_name, last(batch_id ORDER BY start_date, batch_id) AS recent_batch_id,
       last(status ORDER BY start_date, batch_id) AS recent_status,
       last(batch_id ORDER BY start_date, batch_id) FILTER (WHERE status IN ('RUNNING', 'FAILED')) AS open_batch_id,
       last(batch_id ORDER BY src_extr_end_date, batch_id)
           FILTER (WHERE status = 'COMPLETED' AND src_extr_end_date IS NOT NULL) AS completed_batch_id,
       max(src_extr_end_date) FILTER (WHERE status = 'COMPLETED') AS completed_window_end
FROM batches GROUP BY flow, batch_name
"""

CURRENT_RUN_STATUS_SQL = """
SELECT flow, batch_name, batch_id, job_id, status, start_date, end_date, event_seq AS last_event_seq,
       count(*) OVER run AS events, count(*) FILTER (WHERE status = 'FAILED') OVER run AS failures
FROM (SELECT DISTINCT * FROM run_ledger)
WINDOW run AS (PARTITION BY flow, batch_name, batch_id, job_id)
QUALIFY event_seq = max(event_seq) OVER run
"""

DAILY_RUN_REPORT_SQL = f"""
WITH {BATCHES_CTE}, described AS (
    SELECT *, if(status = 'COMPLETED' AND end_date >= start_date,
                 (epoch_us(end_date) - epoch_us(start_date)) // 1000000, NULL) AS duration,
           EXISTS (
               FROM run_ledger f JOIN run_ledger r USING (flow, batch_name, batch_id)
               WHERE f.flow = b.flow AND f.batch_name = b.batch_name AND f.batch_id = b.batch_id
                 AND f.job_id IS NULL AND r.job_id IS NULL
                 AND f.status = 'FAILED' AND r.status = 'RUNNING' AND r.event_seq > f.event_seq
           ) AS was_rerun
    FROM batches b
)
SELECT flow, batch_name, CAST(start_date AS DATE) AS run_day, count(*) AS batches,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running, count(*) FILTER (WHERE was_rerun) AS reruns,
       avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM described GROUP BY ALL
"""

WINDOW_GAPS_SQL = f"""
WITH {BATCHES_CTE}, covered AS (
    SELECT flow, src_extr_start_date AS opens, src_extr_end_date AS closes FROM batches
    WHERE batch_name = 'EXTRACT' AND status = 'COMPLETED' AND src_extr_start_date <= src_extr_end_date
)
SELECT a.flow, a.closes AS gap_start, min(b.opens) AS gap_end
FROM covered a JOIN covered b ON b.flow = a.flow AND b.opens > a.closes
WHERE NOT EXISTS (FROM covered c WHERE c.flow = a.flow AND c.opens <= a.closes AND c.closes > a.closes)
GROUP BY ALL
"""
