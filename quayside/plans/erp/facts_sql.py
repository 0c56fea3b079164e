"""DuckDB reference SQL for the jobs in ``facts``, assuming an empty warehouse."""

LAST_EXTRACT_DAY = """(
    SELECT CAST(src_extr_start_date AS DATE) FROM run_ledger
    WHERE flow = 'MAIN_INCR' AND batch_name = 'EXTRACT' AND job_id IS NULL
    ORDER BY start_date DESC, event_seq DESC LIMIT 1
)"""

REFRESH_AGING_FACT_SQL = f"""
SELECT CAST(creation_date AS DATE) AS fact_date, type, count(*) AS line_count,
       count(DISTINCT aging_period_id) AS periods, true AS refreshed
FROM ap_aging_period_lines WHERE fact_date BETWEEN {LAST_EXTRACT_DAY} AND DATE '2024-03-10' GROUP BY ALL
"""
