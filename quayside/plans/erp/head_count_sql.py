"""DuckDB reference SQL for the jobs in ``head_count``, assuming an empty warehouse.

The query expands assignments to one row per worker, department and day.
"""

HEAD_COUNT_FACT_SQL = """
WITH steps AS (
    SELECT worker_id, coalesce(nullif(upper(trim(department)), ''), 'UNKNOWN') AS department, start_date, end_date
    FROM hr_postings QUALIFY 1 = row_number() OVER (
        PARTITION BY posting_id, sequence_no ORDER BY last_update_date DESC NULLS LAST, load_row_id DESC
    ) AND worker_id IS NOT NULL AND start_date <= coalesce(end_date, start_date)
), present AS (
    SELECT DISTINCT worker_id, department, CAST(unnest(generate_series(
        greatest(start_date, DATE '2021-03-09'), least(end_date, DATE '2024-03-10'), INTERVAL 1 DAY
    )) AS DATE) AS fact_date
    FROM steps
), compared AS (
    SELECT department, fact_date, count(today) AS head_count, count(*) - count(yesterday) AS joined,
           count(*) - count(today) AS departed
    FROM (SELECT *, true AS today FROM present)
    FULL JOIN (SELECT worker_id, department, fact_date + 1 AS fact_date, true AS yesterday FROM present)
        USING (worker_id, department, fact_date)
    GROUP BY department, fact_date
), calendar AS (
    SELECT department,
           CAST(unnest(generate_series(DATE '2021-03-10', DATE '2024-03-10', INTERVAL 1 DAY)) AS DATE) AS fact_date
    FROM (SELECT DISTINCT department FROM steps)
)
SELECT fact_date, department, coalesce(joined, 0) AS joined, coalesce(departed, 0) AS departed,
       coalesce(head_count, 0) AS head_count, true AS refreshed
FROM calendar LEFT JOIN compared USING (department, fact_date)
"""
